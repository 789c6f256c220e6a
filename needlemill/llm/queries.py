"""Queries that run the corpus operators on warehouse tables with production parameters.

Texts and token ids are reported as digests, which is enough to audit a run or compare two runs.
"""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_min,
    array_repeat,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    floor,
    get,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    sha2,
    struct,
    transform,
    trim,
    try_add,
    try_multiply,
    try_subtract,
    when,
    zip_with,
)

from needlemill.functions.strings import count_disjoint, null_to_empty
from needlemill.llm.chat_format import (
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from needlemill.llm.fingerprints import (
    EntropyRanks,
    fingerprint,
    fingerprint_similarity,
)
from needlemill.llm.jaccard_join import near_duplicate_classes
from needlemill.llm.line_dedup import remove_repeated_lines
from needlemill.llm.mixing import cyclic_weights, plan_mix, word_count
from needlemill.llm.neighbouring import DocumentRing
from needlemill.llm.neighbours import build_index, nearest_neighbours
from needlemill.llm.packing import split_into_pieces, pack_pieces
from needlemill.llm.periodic_runs import RUN_FIELDS, collapse_runs
from needlemill.llm.sentence_dedup import remove_repeated_sentences
from needlemill.llm.suffix_dedup import remove_repeated_bytes
from needlemill.llm.tokenizing import tokenizer_path
from needlemill.llm.toxicity import fit_toxicity, score_toxicity
from needlemill.llm.whitening import (
    fit_whitening,
    identity_error,
    is_valid_vector,
    whiten,
)
from needlemill.plans.storage import checkpointed
from needlemill.sources.tables import read_table

TOKENIZER = "word_bpe_49k"
END_OF_DOCUMENT = 0
SEQUENCE_TOKENS = 2_048
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MOST_REPEATS = 2
TOXIC_FROM = 0.3
PART_TURNS = 256
REPEAT_BYTES = 100
N_NEIGHBOURS = 10
PRUNING_FACTOR = 2.0
QUERY_EVERY = 100
GRID_STEPS = 256
N_COMPONENTS = 4
LINE_DOCUMENTS = 3
LINE_CHARS = 20


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    pieces = document_pieces(read_table(spark, data_dir, "documents"))
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def sentence_deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with duplicate sentence spans removed, along with removal counts."""
    deduplicated = remove_repeated_sentences(
        read_table(spark, data_dir, "documents", "doc_id", "text")
    )
    return deduplicated.select("doc_id", "text", *_removal_sizes())


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the data mix."""
    plan = mix_plan(read_table(spark, data_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    scored = with_toxicity(
        read_table(spark, data_dir, "documents", "doc_id", "text"), data_dir
    )
    predicted = (col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def repeated_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removal counts after deduplicating 100-byte substrings."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    deduplicated = remove_repeated_bytes(docs, REPEAT_BYTES)
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes")
    digest = sha2("kept", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", n_bytes, *_removal_sizes(), digest)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.where(col("vec_id") % QUERY_EVERY == 0)
    return nearest_neighbours(
        build_index(vectors), queries, N_NEIGHBOURS, factor=PRUNING_FACTOR
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top four whitened components of each embedding; see :func:`whitening_report`."""
    return whitening_report(read_table(spark, data_dir, "embeddings"))


def repeated_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removal counts after line deduplication.

    A long line that appears in three or more documents is kept only in the last one.
    """
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    text = null_to_empty(col("text"))
    with_line_counts = docs.withColumn("n_lines", count_disjoint(text, lit("\n")) + 1)
    return remove_repeated_lines(with_line_counts, LINE_DOCUMENTS, LINE_CHARS).select(
        "doc_id",
        "n_lines",
        F.size("dropped").cast("long").alias("n_dropped"),
        sha2(text, 256).alias("kept_sha256"),
    )


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Report each document's periodic run count and longest run.

    Also includes digests of the full run list and of the collapsed text. Ties for the longest run
    are broken by smallest start, then smallest period.
    """
    sort_keys = transform("runs", lambda run: struct(-run.length, run.alias("run")))
    longest_run = array_min(sort_keys)["run"]
    run_strings = transform(
        "runs", lambda run: concat_ws(",", run.start, run.length, run.period)
    )
    serialized_runs = array_join(array_append(run_strings, ""), "\n")
    normalized_text = trim(
        regexp_replace(null_to_empty(col("text")), r"\s{2,}|[\x09-\x0D]", " ")
    )
    return collapse_runs(docs.select("doc_id", "text")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(longest_run[name].alias(name) for name in RUN_FIELDS),
        call_function("div", 1_000 * longest_run.length, longest_run.period).alias(
            "exponent_milli"
        ),
        sha2(serialized_runs, 256).alias("runs_sha256"),
        sha2(normalized_text, 256).alias("collapsed_sha256"),
    )


def whitening_report(vectors: DataFrame) -> DataFrame:
    """Floor-quantize embeddings, fit a whitening model on the distinct points, and whiten all rows.

    Returns:
        One row per valid vector and 1-based ``component``, with the ``whitened`` coordinate, the
        ``explained`` variance ratio, the distinct point count ``n`` and the model's
        ``identity_error``. ``deviation`` is the squared distance from the mean times ``n`` squared,
        computed as an exact integer; it is null on 64-bit overflow.
    """
    valid_vectors = vectors.where(is_valid_vector(col("embedding")))
    point = col("point")
    n_dims = valid_vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    quantized = transform("embedding", lambda x: floor(GRID_STEPS * x.cast("double")))
    padding = array_repeat(lit(0).cast("long"), n_dims - F.size("embedding"))
    points = valid_vectors.select("vec_id", concat(quantized, padding).alias("point"))
    distinct_points = checkpointed(points.select(point).distinct())
    model = fit_whitening(distinct_points, N_COMPONENTS, "point")

    n_points = lit(model.n_vectors).cast("long")
    with_deviation = points.withColumn(
        "deviation", _scaled_deviation(distinct_points, n_points)
    )
    return with_deviation.select("*", posexplode(whiten(point, model))).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        n_points.alias("n"),
        "deviation",
        col("col").alias("whitened"),
        get(lit(model.explained).cast("array<double>"), "pos").alias("explained"),
        lit(identity_error(distinct_points, model, "point")).alias("identity_error"),
    )


def document_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents and split those that exceed the sequence length."""
    tokenizer_file = tokenizer_path(f"{TOKENIZER}.json")
    return split_into_pieces(docs, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT)


def mix_plan(docs: DataFrame) -> DataFrame:
    """Plan a data mix with a budget of 150% of the corpus word count.

    Source weights cycle through 5, 2, 1, and each source is used at most twice.
    """
    size = word_count(col("text"))
    weights = cyclic_weights(docs, SOURCE_WEIGHTS)
    return plan_mix(docs, size, weights, budget=MIX_BUDGET, most_repeats=MOST_REPEATS)


def with_toxicity(docs: DataFrame, data_dir: str) -> DataFrame:
    """Score documents with a toxicity model trained on a 75% split of the warehouse's labels."""
    train_labels = read_table(docs.sparkSession, data_dir, "labels").where(
        ~_is_held_out()
    )
    return score_toxicity(docs, fit_toxicity(docs, train_labels))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and hash their turns and loss-span text.

    Single-part conversations are hashed in the JVM. Multi-part conversations are hashed
    incrementally, one part at a time, in order.
    """
    text = col("text")
    parts = format_conversations(turns, part_turns=PART_TURNS).withColumn(
        "turns", parse_turns(text)
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    loss_text = extract_loss_text(text, col("loss_spans"))
    parsed = parts.withColumns(
        {"lines": array_join(lines, ""), "masked": array_join(loss_text, "")}
    )
    may_be_multipart = (col("part") > 0) | (F.size("turns") == PART_TURNS)
    part_digests = parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        sha2("lines", 256).alias("turns_sha256"),
        length("masked").cast("long").alias("loss_chars"),
        sha2("masked", 256).alias("loss_sha256"),
        length(text).cast("long").alias("formatted_chars"),
        when(may_be_multipart, struct("part", "lines", "masked")).alias("content"),
    )
    sorted_parts = part_digests.repartition("conv_id").sortWithinPartitions(
        "conv_id", "content.part"
    )
    return sorted_parts.mapInArrow(
        _digest_conversations, part_digests.drop("content").schema
    )


def revision_similarity(
    ring: DocumentRing, edited_text: Column, entropy_ranks: EntropyRanks
) -> DataFrame:
    """Compute each document's fingerprint similarity to its ``edited_text`` and the next document."""
    fingerprinted = ring.rows.withColumn("edited", edited_text).withColumns(
        {
            "n_chars": length("text").cast("long"),
            "edited_sha256": sha2("edited", 256),
            "own": fingerprint(col("text"), entropy_ranks),
            "revised": fingerprint(col("edited"), entropy_ranks),
        }
    )
    paired = fingerprinted.withColumn("next", ring.of_next("own")).where(
        ~col("is_guest")
    )
    return paired.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        F.hex("own").alias("fingerprint"),
        F.hex("revised").alias("edited_fingerprint"),
        fingerprint_similarity(col("own"), col("revised")).alias("near_edited"),
        fingerprint_similarity(col("own"), col("next")).alias("near_next"),
    )


def _is_held_out() -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def _scaled_deviation(points: DataFrame, n_points: Column) -> Column:
    """Sum ``(n_points * x - s) ** 2`` over a row's ``point``, where ``s`` is the dimension total."""
    by_dimension = points.select(posexplode("point")).groupBy("pos")
    totals = by_dimension.agg(
        F.sum(col("col").cast("decimal(38, 0)")).try_cast("long")
    ).collect()
    sums = lit([total for _, total in sorted(totals)]).cast("array<long>")
    diffs = zip_with(
        "point", sums, lambda x, s: try_subtract(try_multiply(n_points, x), s)
    )
    zero = lit(0).cast("long")
    return aggregate(
        diffs, zero, lambda acc, diff: try_add(acc, try_multiply(diff, diff))
    )


def _removal_sizes() -> tuple[Column, Column]:
    zero = lit(0).cast("long")
    n_removed = aggregate(
        "removed", zero, lambda acc, span: acc + span.end - span.start
    )
    return n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans")


def _digest_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate rows with ``content`` into one row per conversation; pass other rows through."""
    merged_rows = []
    for batch in batches:
        single_part_batch = batch.filter(batch["content"].is_null()).drop_columns(
            "content"
        )
        yield single_part_batch
        for part in batch.filter(batch["content"].is_valid()).to_pylist():
            content = part.pop("content")
            if content["part"] == 0:
                turns_hash = hashlib.sha256()
                loss_hash = hashlib.sha256()
                merged_rows.append(part)
            else:
                for name in ("n_turns", "loss_chars", "formatted_chars"):
                    merged_rows[-1][name] += part[name]
            turns_hash.update(content["lines"].encode())
            loss_hash.update(content["masked"].encode())
            merged_rows[-1].update(
                turns_sha256=turns_hash.hexdigest(), loss_sha256=loss_hash.hexdigest()
            )
    if merged_rows:
        yield pa.RecordBatch.from_pylist(merged_rows, single_part_batch.schema)
