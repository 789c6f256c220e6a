"""Remove boilerplate lines shared by many documents, such as menus, notices and licences.

There is no line-level self-join. Each document probes the arrays of a :mod:`line_index` with its
line hashes. An index that fits in ``broadcast_bytes`` is broadcast to avoid shuffling documents.
A larger one stays sharded, and the hashes are shuffled to the shards. Both give the same rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    get,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from needlemill.functions.ragged import list_array
from needlemill.functions.strings import null_to_empty
from needlemill.functions.values import evaluate_once
from needlemill.llm.frames import (
    select_id_and_text,
    deduplicate_by_id,
    scratch_tables,
    split_batches,
    text_slices,
)
from needlemill.llm.line_index import (
    SLICE_BYTES,
    LineIndex,
    Lines,
    Shard,
    extract_hashes,
    index_lines,
)
from needlemill.plans.joins import prepare_lookup_table
from needlemill.plans.limits import get_limits
from needlemill.plans.partitioning import repartition_if_small
from needlemill.plans.storage import checkpointed

COPY_KEY = ["shard", "copy"]


def remove_repeated_lines(
    docs: DataFrame,
    least_documents: int = 3,
    least_chars: int = 20,
    index: LineIndex | None = None,
) -> DataFrame:
    """Drop lines whose key is in at least ``least_documents`` documents, except from the max id.

    Texts are split on newlines. A line's key is the line trimmed of ASCII whitespace and
    ASCII-lowercased; keys shorter than ``least_chars`` code points are never dropped. A key counts
    once per document, and the document with the maximum id keeps all its occurrences.

    Args:
        index: an index of another corpus, such as an earlier crawl, whose counts, ids and minimum
            length are used instead. By default, ``docs`` is indexed.

    Returns:
        The columns of ``docs``, with the remaining lines in ``text`` and the zero-based numbers of
        the removed lines in ``dropped``, replacing any column of that name. Null and empty texts
        count as one empty line, and nulls are preserved. Rows with a null id are dropped, and the
        rest are deduplicated by id. Empty input gives an empty result.
    """
    if least_documents < 1:
        raise ValueError(f"least_documents must be at least 1, not {least_documents}")
    docs = deduplicate_by_id(docs)
    index = index or index_lines(docs, least_chars)
    can_broadcast = index.n_bytes() <= get_limits(docs.sparkSession).broadcast_bytes
    probed = (_probe_broadcast if can_broadcast else _probe_by_shard)(
        docs, index, least_documents
    )
    text = col("text").cast("string")
    dropped = col("dropped")
    cleaned_text = when(size(dropped) > 0, _drop_lines(text, dropped)).otherwise(text)
    return probed.withColumn("text", cleaned_text)


def _probe_broadcast(
    docs: DataFrame, index: LineIndex, least_documents: int
) -> DataFrame:
    """Add the ``dropped`` column by broadcasting the full index to every worker."""
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        index.shards.toArrow().to_pylist()
    )
    n_shards = index.n_shards
    least_chars = index.least_chars

    def find_duplicates(
        shards: dict[int, Shard], doc_ids: pa.Array, texts: pa.Array
    ) -> pa.Array:
        lines = Lines.of(texts, least_chars)
        line_doc_ids = doc_ids.to_numpy()[lines.rows]
        shard_ids = lines.hashes.view("<i8")[:, 0] % n_shards
        drop_mask = np.zeros(len(shard_ids), bool)
        for shard_id, shard in shards.items():
            indices = np.flatnonzero(shard_ids == shard_id)
            drop_mask[indices] = _is_duplicate(
                shard, lines.hashes[indices], line_doc_ids[indices], least_documents
            )
        return list_array(
            lines.numbers[drop_mask].astype(np.int32), lines.rows[drop_mask], len(texts)
        )

    @arrow_udf("array<int>")
    def probe(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        shards = {row["shard"]: Shard(row) for row in broadcast_index.value}
        for doc_ids, texts in batches:
            for rows in text_slices(texts, SLICE_BYTES):
                yield find_duplicates(shards, doc_ids[rows], texts[rows])

    dropped = probe(
        col("doc_id").cast("long"), null_to_empty(col("text").cast("string"))
    )
    # Wrap the UDF in a generator so that a downstream filter does not evaluate it a second time.
    return repartition_if_small(docs).withColumn(
        "dropped", explode_outer(array(dropped))
    )


def _probe_by_shard(
    docs: DataFrame, index: LineIndex, least_documents: int
) -> DataFrame:
    """Add ``dropped``, with each task loading one shard and about ``group_rows`` probes at a time.

    Probes are salted and shards replicated to match, so very frequent lines do not cause skew.
    """
    spark = docs.sparkSession
    least_chars = index.least_chars

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, SLICE_BYTES):
            yield Lines.of(batch["text"], least_chars).as_batch(batch["doc_id"])

    def probe(lines: pa.Table, replicas: pa.Table) -> pa.Table:
        drop_mask = np.zeros(len(lines), bool)
        for shard in map(Shard, replicas.to_pylist()):
            drop_mask = _is_duplicate(
                shard,
                extract_hashes(lines),
                lines["doc_id"].to_numpy(),
                least_documents,
            )
        return lines.select(["doc_id", "line"]).filter(pa.array(drop_mask))

    schema = "doc_id long, line int, high long, low long"
    line_hashes = repartition_if_small(select_id_and_text(docs)).mapInArrow(
        hash_lines, schema
    )
    with scratch_tables(spark, "line-probes") as store:
        probes = store(
            line_hashes.withColumn("shard", pmod("high", lit(index.n_shards)))
        )
        n_copies = ceil(count("*") / get_limits(spark).group_rows).alias("n_copies")
        replica_counts = prepare_lookup_table(probes.groupBy("shard").agg(n_copies))
        salt = pmod(xxhash64("doc_id", "line"), "n_copies")
        all_salts = explode(sequence(lit(0), col("n_copies") - 1))
        salted_probes = (
            probes.join(replica_counts, "shard")
            .withColumn("copy", salt)
            .groupBy(COPY_KEY)
        )
        replicas = (
            index.shards.join(replica_counts, "shard")
            .withColumn("copy", all_salts)
            .groupBy(COPY_KEY)
        )
        duplicates = salted_probes.cogroup(replicas).applyInArrow(
            probe, "doc_id long, line int"
        )
        dropped = sort_array(collect_list("line")).alias("dropped")
        dropped_by_doc = checkpointed(duplicates.groupBy("doc_id").agg(dropped))
    joined = docs.drop("dropped").join(dropped_by_doc.hint("merge"), "doc_id", "left")
    return joined.withColumn("dropped", coalesce("dropped", array()))


def _is_duplicate(
    shard: Shard, hashes: np.ndarray, doc_ids: np.ndarray, min_docs: int
) -> np.ndarray:
    counts, last_ids = shard.probe(hashes)
    return (counts >= min_docs) & (last_ids != doc_ids)


def _drop_lines(text: Column, dropped: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        keep_indices = array_except(sequence(lit(0), size(lines) - 1), dropped)
        return array_join(transform(keep_indices, lambda i: get(lines, i)), "\n")

    return evaluate_once(split(text, "\n"), join_remaining_lines)
