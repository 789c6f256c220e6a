"""Search pipes using Spark's state store, emitting each match as soon as its pieces have arrived.

Unlike :mod:`needlemill.streaming.pipes`, a missing piece does not block later ones, full text is
not buffered, and a batch reads only the state of its own keys. The trade-off is that match offsets
are relative to the match's last piece, since the absolute position may never be known.

State is keyed by pipe and range of ``bucket_rows`` sequence numbers, which distributes a skewed
pipe across the cluster. A second stateful query finds matches that span ranges, and receives only a
few characters from each end of a range. Spark allows one ``applyInPandasWithState`` per query, so
the two are chained through a file sink; each has its own checkpoint and may stop at any time.
"""

from collections.abc import Callable, Iterator
from datetime import timedelta
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col, get, inline_outer, pmod, struct, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from needlemill.functions.strings import match_end, null_to_empty
from needlemill.operators.pieces import last_piece_before
from needlemill.operators.row_search import RowSearch
from needlemill.plans.limits import get_limits
from needlemill.plans.partitioning import range_bucket_id
from needlemill.sources.folders import file_stream_reader
from needlemill.streaming.runner import start
from needlemill.streaming.stitching import (
    BORDERS_SCHEMA,
    ROW_TYPES,
    RUNS_SCHEMA,
    BorderStitcher,
    RangeStitcher,
)

MATCH_SCHEMA = "stream_id bigint, end_seq bigint, end_offset int, pattern string"
MATCH_COLUMNS = ["stream_id", "end_seq", "end_offset", "pattern"]
BORDER_UPDATE_COLUMNS = [
    "border",
    "head",
    "piece_seqs",
    "piece_starts",
    "lead",
    "is_whole",
]


class BoundarySearch(NamedTuple):
    """The within-range and cross-range queries started by :func:`find_in_stream`."""

    ranges: StreamingQuery
    borders: StreamingQuery


def find_in_stream(
    pieces: DataFrame,
    search: RowSearch,
    folder: str,
    interval: str | None = None,
    forget_after: timedelta | None = None,
) -> BoundarySearch:
    """Search ``(stream_id, seq, text)`` pieces that may be late, duplicated or out of order.

    Null text is treated as empty, rows with a null ``stream_id`` or ``seq`` are dropped, and no
    match spans a missing piece. A restart requires the same search and the same ``bucket_rows``.
    Without an ``interval``, this blocks until the first query terminates.

    Args:
        forget_after: state TTL for an idle range or pipe. Pieces that arrive after the state
            expires are searched as if they were the first for that key. By default state never
            expires.

    Raises:
        ValueError: if ``forget_after`` is set without an ``interval``; the query would never end.
    """
    if forget_after and not interval:
        raise ValueError(
            "Only a search that runs at an interval can forget silent pipes"
        )
    matches = _find_boundary_matches(
        _stitch_within_ranges(pieces, search.overlap, forget_after), search
    )
    border_update = when(col("is_news"), struct(*BORDER_UPDATE_COLUMNS)).alias("news")
    range_output = matches.select(*MATCH_COLUMNS, border_update, "is_news")
    writer = range_output.writeStream.partitionBy("is_news").option(
        "path", f"{folder}/ranges/rows"
    )
    range_query = start(writer.format("parquet"), f"{folder}/ranges", interval)
    if not interval:
        range_query.awaitTermination()

    reader = file_stream_reader(pieces.sparkSession, None).schema(range_output.schema)
    updates = (
        reader.parquet(f"{folder}/ranges/rows")
        .where("is_news")
        .select("stream_id", "news.*")
    )
    matches = _find_boundary_matches(
        _stitch_across_ranges(updates, search.overlap, forget_after), search
    )
    writer = matches.select(*MATCH_COLUMNS).writeStream.option(
        "path", f"{folder}/borders/rows"
    )
    return BoundarySearch(
        range_query, start(writer.format("parquet"), f"{folder}/borders", interval)
    )


def read_boundary_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the matches so far; each ends ``end_offset`` characters into piece ``end_seq``."""
    ranges = spark.read.schema(f"{MATCH_SCHEMA}, is_news boolean").parquet(
        f"{folder}/ranges/rows"
    )
    borders = spark.read.schema(MATCH_SCHEMA).parquet(f"{folder}/borders/rows")
    return ranges.where(~col("is_news")).drop("is_news").union(borders)


def _stitch_within_ranges(
    pieces: DataFrame, overlap: int, forget_after: timedelta | None
) -> DataFrame:
    """Stitch pieces per range. Ranges start at ``n * width - 1``, so short pipes hit no border."""
    limits = get_limits(pieces.sparkSession)
    width = limits.bucket_rows
    max_pieces = limits.segment_pieces
    seq = col("seq").cast("long")

    def restore_stitcher(key: tuple, saved_state: list) -> RangeStitcher:
        range_id = int(key[1])
        seqs = range(range_id * width - 1, (range_id + 1) * width - 1)
        return RangeStitcher(saved_state, range_id, seqs, overlap, max_pieces)

    range_id = range_bucket_id(seq, width) + (pmod(seq, width) == width - 1).cast(
        "long"
    )
    bucketed = pieces.dropna(subset=["stream_id", "seq"]).select(
        col("stream_id").cast("long"),
        range_id.alias("range"),
        seq,
        null_to_empty(col("text")).alias("text"),
    )
    return _stitch_with_state(
        bucketed.groupBy("stream_id", "range"),
        restore_stitcher,
        RUNS_SCHEMA,
        forget_after,
    )


def _stitch_across_ranges(
    updates: DataFrame, overlap: int, forget_after: timedelta | None
) -> DataFrame:
    def restore_stitcher(key: tuple, saved_state: list) -> BorderStitcher:
        return BorderStitcher(saved_state, overlap)

    return _stitch_with_state(
        updates.groupBy("stream_id"), restore_stitcher, BORDERS_SCHEMA, forget_after
    )


def _stitch_with_state(
    groups: GroupedData,
    restore_stitcher: Callable[[tuple, list], RangeStitcher | BorderStitcher],
    state_schema: str,
    forget_after: timedelta | None,
) -> DataFrame:
    def stitch_group(
        key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        stitcher = restore_stitcher(
            key, state.get[0] if state.exists and not state.hasTimedOut else []
        )
        for pdf in () if state.hasTimedOut else pdfs:
            if rows := [(key[0], *row) for row in stitcher.take(pdf)]:
                yield pd.DataFrame(rows, columns=["stream_id", *ROW_TYPES])
        if not (new_state := stitcher.saved()):
            state.remove()
            return
        state.update((new_state,))
        if forget_after:
            state.setTimeoutDuration(forget_after // timedelta(milliseconds=1))

    schema = ", ".join(f"{name} {dtype}" for name, dtype in ROW_TYPES.items())
    timeout_modes = GroupStateTimeout
    timeout = (
        timeout_modes.ProcessingTimeTimeout if forget_after else timeout_modes.NoTimeout
    )
    return groups.applyInPandasWithState(
        stitch_group, f"stream_id bigint, {schema}", state_schema, "append", timeout
    )


def _find_boundary_matches(stitched: DataFrame, search: RowSearch) -> DataFrame:
    """Explode each segment into its new matches. Border updates are kept, flagged ``is_news``."""
    end = match_end()
    max_pieces = get_limits(stitched.sparkSession).segment_pieces + search.overlap
    is_new_match = (end > col("ends_after")) & (col("position") < col("starts_before"))
    position_cols = {
        "end_seq": get("piece_seqs", "piece"),
        "end_offset": end - get("piece_starts", "piece"),
    }
    return (
        stitched.withColumn("is_news", col("text").isNull())
        .select("*", inline_outer(search.matches("text")))
        .where(is_new_match | col("is_news"))
        .withColumn("piece", last_piece_before(end, max_pieces))
        .withColumns(position_cols)
    )
