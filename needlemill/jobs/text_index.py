"""Index a corpus once so that later pattern searches can avoid a full scan.

Texts are stored as Parquet alongside the posting bitmaps of :mod:`needlemill.functions.grams`,
which address each text by file and row. A search reads only the bitmaps for its own n-grams,
intersects them per shard, and opens only the files that contain candidates. Building the index
requires no shuffle.

Removed or replaced texts stay in their files and bitmaps. Their addresses are recorded as
tombstones and filtered out of the candidates before any file is opened. Deletes and upserts
therefore read the key columns of the stored rows, but never the text column.

On disk: ``<folder>/text_index/v<n>/layout``, plus ``segments/v<m>/texts``, ``postings`` and
optionally ``removed`` for each change. A segment is committed atomically once its postings are
fully written.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import count, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, left, lit, max_by, struct, substring_index
from pyspark.sql.types import StructType

from needlemill.functions.grams import ROWS, GramLayout, find_candidate_rows
from needlemill.functions.ragged import bounded_slices
from needlemill.functions.strings import null_to_empty
from needlemill.operators.columns import PassthroughColumns
from needlemill.operators.patterns import distinct_patterns
from needlemill.operators.search import find_matches
from needlemill.plans.joins import hint_join_by_size, prepare_lookup_table
from needlemill.plans.pruning import build_in_predicate
from needlemill.plans.sieve import BloomFilteredTable
from needlemill.plans.storage import checkpointed, exists, written
from needlemill.sinks.versions import (
    SUCCESS_MARKER,
    list_complete_versions,
    latest_version_path,
    next_version_path,
)
from needlemill.sources.literals import patterns_from_values

FILE_ROWS = 65_536
SLICE_BYTES = 4 * 1024 * 1024
PAGE_BYTES = 64 * 1024
ADDRESS = ["_file", "_row"]
ADDRESS_SCHEMA = "_file string, _row bigint"


@dataclass(frozen=True)
class TextIndex:
    """An indexed corpus with a ``text`` column and any others. Supports one writer at a time."""

    spark: SparkSession
    path: str
    layout: GramLayout
    schema: StructType

    @classmethod
    def build(
        cls,
        texts_df: DataFrame,
        folder: str,
        layout: GramLayout = GramLayout(),
        file_rows: int = FILE_ROWS,
    ) -> Self:
        """Create or replace the index in ``folder``. Smaller files improve data skipping."""
        spark = texts_df.sparkSession
        schema = texts_df.schema.toNullable()
        index = cls(
            spark, next_version_path(spark, f"{folder}/text_index"), layout, schema
        )
        index.add(texts_df, file_rows)
        metadata_json = json.dumps([asdict(layout), schema.jsonValue()])
        spark.range(0, 1, 1, 1).select(lit(metadata_json)).write.text(
            f"{index.path}/layout"
        )
        return index

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the latest complete version of the index in ``folder``.

        Raises:
            FileNotFoundError: if the folder contains no index.
        """
        path = latest_version_path(
            spark, f"{folder}/text_index", f"layout/{SUCCESS_MARKER}"
        )
        layout, schema = json.loads(spark.read.text(f"{path}/layout").first()[0])
        return cls(spark, path, GramLayout(**layout), StructType.fromJson(schema))

    def add(self, texts_df: DataFrame, file_rows: int = FILE_ROWS) -> None:
        """Append and index texts with the same columns; existing data is not read or rewritten."""
        self._write_segment(texts_df, file_rows)

    def remove(self, keys: DataFrame) -> None:
        """Delete the texts that match a row of ``keys`` on all of its columns.

        Matching is null-safe, and duplicate or unknown keys are ignored. Texts added later are
        not affected.
        """
        key_col = self._key(keys.columns)
        delete_keys_df = prepare_lookup_table(keys.select(key_col).distinct())
        removed_df = self._addressed(key_col).join(delete_keys_df, "key", "left_semi")
        self._write_segment(
            self.spark.createDataFrame([], self.schema).limit(0), removed=removed_df
        )

    def merge(
        self,
        texts_df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        file_rows: int = FILE_ROWS,
    ) -> None:
        """Atomically upsert the latest text for each key, replacing older stored versions.

        A row that is no newer than a stored one is ignored, so the merge is idempotent and
        tolerates late or duplicate records. Prefer sending deletes as a null text, which matches
        nothing but still prevents older versions from being reinserted.

        Args:
            keys: the merge key columns, compared with null-safe equality.
            order: the columns that order versions, ascending with nulls first. Ties between rows
                with the same key and version are broken arbitrarily.
        """
        key_col = self._key(keys)
        version_col = struct(*order).alias("version")
        source_df = texts_df.to(self.schema).select(
            key_col, version_col, struct("*").alias("row")
        )
        latest_aggs = F.max("version").alias("offered"), max_by("row", "version").alias(
            "row"
        )
        latest_df = written(source_df.groupBy("key").agg(*latest_aggs))
        source_versions_df = hint_join_by_size(latest_df.drop("row"))
        matched_df = written(
            self._addressed(key_col, version_col).join(source_versions_df, "key")
        )
        is_superseded = col("version") < col("offered")
        up_to_date_keys_df = prepare_lookup_table(
            matched_df.where(~is_superseded).select("key").distinct()
        )
        upserts_df = latest_df.join(up_to_date_keys_df, "key", "left_anti").select(
            "row.*"
        )
        self._write_segment(
            upserts_df, file_rows, removed=matched_df.where(is_superseded)
        )

    def compacted(self, file_rows: int = FILE_ROWS) -> Self:
        """Compact the current texts into a new index version with one segment and no tombstones.

        This version remains searchable, but further writes should go to the returned index.
        """
        folder = self.path.rpartition("/text_index/")[0]
        return self.build(self.texts(), folder, self.layout, file_rows)

    def texts(self) -> DataFrame:
        """Return the stored rows that were neither removed nor replaced."""
        return self._addressed(struct("*").alias("row")).select("row.*")

    def search(
        self, patterns: DataFrame | Sequence[str], most_probes: int = 10_000
    ) -> DataFrame:
        """Search the index, returning the same rows as :func:`find_matches` on all stored texts.

        Raises:
            ValueError: if no patterns are given, or a literal pattern is empty.
        """
        return find_matches(self.candidates(patterns, most_probes), patterns)

    def candidates(
        self, patterns: DataFrame | Sequence[str], most_probes: int = 10_000
    ) -> DataFrame:
        """Return the stored texts that may contain a match according to the index.

        Args:
            most_probes: the maximum number of distinct pattern prefixes to probe. Above this,
                probing a slot costs more than scanning it, so all texts are returned.
        """
        if not isinstance(patterns, DataFrame):
            patterns = patterns_from_values(self.spark, patterns)
        prefix_col = left("pattern", lit(self.layout.probe_chars)).alias("pattern")
        prefixes = (
            distinct_patterns(patterns.select(prefix_col))
            .limit(most_probes + 1)
            .toArrow()[0]
        )
        if not len(prefixes):
            raise ValueError("At least one pattern is needed")
        if len(prefixes) > most_probes:
            return self.texts()

        segments = self._segments()
        probes = self.layout.probes(prefixes.combine_chunks())
        addresses_df = checkpointed(
            self._without_removed(self._places(segments, probes), segments)
        )
        if not (files := addresses_df.select("_file").distinct().collect()):
            return self._read([f"{segments[0]}/texts"]).limit(0)
        passthrough = PassthroughColumns(
            self._read([f"{self.path}/segments/{row[0]}" for row in files])
        )
        candidates_df = BloomFilteredTable.of(addresses_df, addresses_df.columns).join(
            passthrough.texts.select("*", *_address_columns())
        )
        return passthrough.restored(candidates_df.select(passthrough.texts.columns))

    def _write_segment(
        self,
        texts_df: DataFrame,
        file_rows: int = FILE_ROWS,
        removed: DataFrame | None = None,
    ) -> None:
        segment = next_version_path(self.spark, f"{self.path}/segments")
        layout = self.layout
        writer = texts_df.to(self.schema).write.option("maxRecordsPerFile", file_rows)
        writer.parquet(f"{segment}/texts")
        if removed is not None:
            removed.select(ADDRESS).hint("rebalance").write.parquet(
                f"{segment}/removed"
            )

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _build_postings(batches, layout)

        text_col = null_to_empty(col("text")).alias("text")
        stored_df = self._read([f"{segment}/texts"]).select(
            *_address_columns(), text_col
        )
        postings_df = stored_df.mapInArrow(
            index_partition, "gram int, bitmap binary, shard bigint, _file string"
        )
        writer = postings_df.sortWithinPartitions("gram").write.option(
            "parquet.page.size", PAGE_BYTES
        )
        writer.parquet(f"{segment}/postings", compression="zstd")

    def _segments(self) -> list[str]:
        return list_complete_versions(
            self.spark, f"{self.path}/segments", f"postings/{SUCCESS_MARKER}"
        )

    def _key(self, names: Sequence[str]) -> Column:
        """Build a null-safe struct join key from the named columns, cast to their stored types."""
        if not names or not set(names) <= set(self.schema.names):
            raise ValueError(
                f"A key needs some of the columns {self.schema.names}, not {names}"
            )
        key_cols = (
            col(name).cast(self.schema[name].dataType).alias(name) for name in names
        )
        return struct(*key_cols).alias("key")

    def _addressed(self, *columns: Column) -> DataFrame:
        """Select ``columns`` and the ``(_file, _row)`` address of each current text."""
        segments = self._segments()
        stored_df = self._read([f"{segment}/texts" for segment in segments])
        return self._without_removed(
            stored_df.select(*columns, *_address_columns()), segments
        )

    def _without_removed(self, df: DataFrame, segments: list[str]) -> DataFrame:
        paths = (f"{segment}/removed" for segment in segments)
        if not (paths := [path for path in paths if exists(self.spark, path)]):
            return df
        tombstones_df = self.spark.read.schema(ADDRESS_SCHEMA).parquet(*paths)
        return df.join(hint_join_by_size(tombstones_df), ADDRESS, "left_anti")

    def _places(self, segments: list[str], probes: np.ndarray) -> DataFrame:
        """Return the ``(_file, _row)`` addresses of the candidate texts."""

        def intersect_postings(shard: pa.Table) -> pa.Table:
            rows = find_candidate_rows(shard, probes)
            return pa.table(
                {"_file": pa.repeat(shard["_file"][0], len(rows)), "_row": rows}
            )

        postings_df = self.spark.read.parquet(
            *(f"{segment}/postings" for segment in segments)
        )
        probed_df = postings_df.where(
            build_in_predicate("gram", [ROWS, *np.unique(probes).tolist()])
        )
        shards = probed_df.groupBy("_file", "shard")
        return shards.applyInArrow(intersect_postings, ADDRESS_SCHEMA).distinct()

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths)


def _address_columns() -> tuple[Column, Column]:
    """Return columns for a text's file path (relative to the segments folder) and row index."""
    relative_path = substring_index("_metadata.file_path", "/", -3)
    return relative_path.alias("_file"), col("_metadata.row_index").alias("_row")


def _build_postings(
    batches: Iterator[pa.RecordBatch], layout: GramLayout
) -> Iterator[pa.RecordBatch]:
    """Build postings from ``(_file, _row, text)`` batches. A shard never spans multiple files."""
    shard_ids = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        for start, end in pairwise(
            [0, *pc.run_end_encode(batch["_file"]).run_ends.to_pylist()]
        ):
            file_batch = batch[start:end]
            for row_slice in bounded_slices(
                pc.binary_length(file_batch["text"]).to_numpy(), SLICE_BYTES
            ):
                for shard in layout.postings(
                    file_batch["text"][row_slice],
                    file_batch["_row"][row_slice].to_numpy(),
                ):
                    shard_with_id = shard.append_column(
                        "shard", pa.repeat(next(shard_ids), len(shard))
                    )
                    yield shard_with_id.append_column(
                        "_file", pa.repeat(file_batch["_file"][0], len(shard))
                    )
