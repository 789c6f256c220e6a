"""Search whole texts and files as they arrive, appending to ``<folder>/matches``."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, nullif, when
from pyspark.sql.streaming import StreamingQuery

from needlemill.dictionary.store import load_search
from needlemill.operators.alphabets import with_first_violation
from needlemill.operators.history import PatternHistory
from needlemill.operators.pieces import find_in_pieces
from needlemill.operators.search import PatternSearch
from needlemill.plans.concurrency import run_concurrently
from needlemill.plans.joins import hint_join_by_size
from needlemill.plans.partitioning import repartition_if_small
from needlemill.plans.storage import checkpointed, exists
from needlemill.sinks.tables import read_batches, store_batch
from needlemill.sources.folders import batch_file_names, watch_folder
from needlemill.sources.large_files import load_named_files
from needlemill.sources.text_files import OK
from needlemill.streaming.runner import checkpoint_path, start, start_batches

SEARCHED = "searched"
FILE_SINK_LOG = "_spark_metadata"
FILE_LOG_SCHEMA = "file_name string, status string, n_chars bigint, n_matches bigint"


def start_text_search(
    texts: DataFrame, dictionary_folder: str, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Search ``(doc_id, text)`` rows with a saved dictionary, which is loaded once at startup.

    The query is stateless, so Spark's file sink alone guarantees exactly-once output.
    """
    search = load_search(texts.sparkSession, dictionary_folder)
    writer = search.matches(texts.select("doc_id", "text")).writeStream.format(
        "parquet"
    )
    return start(writer.option("path", f"{folder}/matches"), folder, interval)


def start_historic_search(
    texts: DataFrame, history: PatternHistory, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Match each text against its pattern list as of the text's ``received_at``."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        store_batch(history.matches(batch, "received_at"), folder, "matches", batch_id)

    stream = texts.select("doc_id", "set_id", "received_at", "text")
    return start_batches(stream, process_batch, folder, interval)


def read_text_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``(doc_id, position, pattern)`` rows that a text search has appended so far."""
    schema = "doc_id bigint, position int, pattern string"
    if exists(spark, f"{folder}/matches/{FILE_SINK_LOG}"):
        return spark.read.schema(schema).parquet(f"{folder}/matches")
    return read_batches(spark, folder, "matches", schema)


def start_checked_search(
    texts: DataFrame,
    sets: DataFrame,
    search: PatternSearch,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Search texts that are valid for their list's explicit alphabet, and quarantine the rest.

    Every text's route is logged for :func:`read_routes`: no_set, refused or searched.

    Args:
        sets: ``(set_id, alphabet)``; a null or empty alphabet allows every character.
        search: a prepared search keyed by ``set_id``.
    """
    alphabet = nullif("alphabet", lit("")).alias("alphabet")
    alphabets = hint_join_by_size(
        sets.select("set_id", alphabet, lit(True).alias("is_known"))
    )
    route = (
        when(col("is_known").isNull(), "no_set")
        .when(col("bad_symbol").isNotNull(), "refused")
        .otherwise(SEARCHED)
    )
    is_searched = col("route") == SEARCHED

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        validated = with_first_violation(
            repartition_if_small(batch).join(alphabets, "set_id", "left")
        )
        routed = checkpointed(
            validated.withColumn("route", route).drop("alphabet", "is_known")
        )
        valid_texts = routed.where(is_searched).select("doc_id", "set_id", "text")
        matches, _ = run_concurrently(
            batch.sparkSession,
            partial(
                store_batch, search.matches(valid_texts), folder, "matches", batch_id
            ),
            partial(
                store_batch, routed.where(~is_searched), folder, "quarantine", batch_id
            ),
        )
        route_log = _with_match_counts(
            routed.drop("text"), matches, "doc_id", is_searched
        )
        store_batch(route_log, folder, "routes", batch_id)

    return start_batches(
        texts.select("doc_id", "set_id", "text"), process_batch, folder, interval
    )


def read_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(doc_id, route, bad_position, n_matches)`` for every ingested text."""
    schema = "doc_id bigint, route string, bad_position int, n_matches bigint"
    return read_batches(spark, folder, "routes", schema)


def start_folder_search(
    spark: SparkSession,
    inbox: str,
    search: PatternSearch,
    folder: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Search each file moved into ``inbox`` once, and log it for :func:`read_file_log`.

    Files of any size are supported, since tasks read byte ranges in parallel. Files that are not
    valid UTF-8 are written to ``<folder>/quarantine`` in pieces. A file removed before its batch
    runs is logged as missing.
    """
    is_searched = col("status") == OK

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        file_names = batch_file_names(
            batch.sparkSession, inbox, checkpoint_path(folder), batch_id
        )
        files, pieces, undecodable = load_named_files(inbox, file_names)
        file_matches = find_in_pieces(pieces, "file_name", search).drop(
            "end_seq", "crosses_pieces"
        )
        matches, _ = run_concurrently(
            batch.sparkSession,
            partial(store_batch, file_matches, folder, "matches", batch_id),
            partial(store_batch, undecodable, folder, "quarantine", batch_id),
        )
        lengths = pieces.groupBy("file_name").agg(
            F.sum(length("text")).alias("n_chars")
        )
        n_chars = when(is_searched, coalesce("n_chars", lit(0)))
        with_lengths = files.join(lengths, "file_name", "left").withColumn(
            "n_chars", n_chars
        )
        file_log = _with_match_counts(with_lengths, matches, "file_name", is_searched)
        store_batch(file_log.replace(OK, SEARCHED, "status"), folder, "files", batch_id)

    return start_batches(
        watch_folder(spark, inbox, files_per_batch), process_batch, folder, interval
    )


def read_file_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(file_name, status, n_chars, n_matches)`` for every ingested file."""
    return read_batches(spark, folder, "files", FILE_LOG_SCHEMA)


def _with_match_counts(
    texts: DataFrame, matches: DataFrame, key: str, is_searched: Column
) -> DataFrame:
    with_counts = texts.join(matches.groupBy(key).count(), key, "left")
    n_matches = when(is_searched, coalesce("count", lit(0)))
    return with_counts.withColumn("n_matches", n_matches).drop("count")
