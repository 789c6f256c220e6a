"""Distributed reader for JSON files of any size and layout, returning one row per value.

Spark's built-in reader requires each document to fit in one task. This reader makes two passes. The
first counts the quotes and brackets in each byte range; prefix sums of those counts give each
range's initial nesting depth and whether it starts inside a string. The second parses each range's
values. Only containers that span ranges need a shuffle to be resolved.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, struct

from needlemill.plans.joins import hint_join_by_size, prepare_lookup_table
from needlemill.plans.limits import get_limits
from needlemill.plans.ordered import with_preceding_aggregates
from needlemill.plans.partitioning import range_bucket_id
from needlemill.plans.storage import checkpointed, new_work_folder
from needlemill.sinks.tables import store_table
from needlemill.sources.json_tokens import END, ERROR, count_marks, list_values
from needlemill.sources.ranges import RANGE_KEY, FileRanges

COUNTS_SCHEMA = "n_quotes bigint, n_openings array<bigint>, n_closings array<bigint>"
ROWS_SCHEMA = (
    "offset bigint, depth bigint, parent bigint, in_object boolean, key string, kind string, "
    "text string, is_open boolean"
)
LEVEL_KEY = [*RANGE_KEY, "depth"]


class JsonFiles(NamedTuple):
    """The result of parsing a folder of JSON files.

    Attributes:
        files: ``(file_name, bad_offset)``. The offset is null if the file holds exactly one valid
            UTF-8 JSON value; otherwise it points at or before the first invalid byte.
        values: ``(file_name, offset, depth, parent, key, kind, text)`` for the valid files. A value
            is identified by its start offset, and ``parent`` is the offset of its container.
            ``kind`` is object, array, string, number, boolean or null, and scalars have a ``text``.
            Duplicate keys are preserved.
    """

    files: DataFrame
    values: DataFrame


def read_json_values(spark: SparkSession, path: str) -> JsonFiles:
    """Parse every file under a folder, or a single file, as JSON.

    Raises:
        FileNotFoundError: if the folder or file does not exist.
    """
    limits = get_limits(spark)
    ranges = FileRanges.of(spark, path, limits.piece_bytes * limits.segment_pieces)
    bucket = range_bucket_id(col("seq"), limits.bucket_rows)
    kind = col("kind")
    parsed = ranges.read(list_values, ROWS_SCHEMA, _with_starting_state(ranges, bucket))
    parsed = store_table(parsed, new_work_folder(spark, "json"), "rows")

    inherited = checkpointed(_inherited_containers(parsed, bucket))
    errors = parsed.where(kind == ERROR).unionByName(
        inherited.where("is_mismatched"), True
    )
    errors = prepare_lookup_table(
        errors.groupBy("file_name").agg(F.min("offset").alias("bad_offset"))
    )
    values = (
        parsed.where(kind != END)
        .join(errors, "file_name", "left_anti")
        .join(
            hint_join_by_size(inherited.select(*LEVEL_KEY, "container")),
            LEVEL_KEY,
            "left",
        )
        .withColumn("parent", coalesce("parent", "container"))
    )
    return JsonFiles(
        ranges.files.select("file_name").join(errors, "file_name", "left"),
        values.select("file_name", "offset", "depth", "parent", "key", "kind", "text"),
    )


def _with_starting_state(ranges: FileRanges, bucket: Column) -> DataFrame:
    """Return the ranges with their initial parser state: ``in_string`` and ``depth``."""

    def with_prefix_sums(df: DataFrame, **sums: Column) -> DataFrame:
        return with_preceding_aggregates(
            checkpointed(df), ["file_name"], ["seq"], bucket=bucket, sums=sums
        )

    quote_sums = with_prefix_sums(
        ranges.read(count_marks, COUNTS_SCHEMA), quotes_before=col("n_quotes")
    )
    in_string = (col("quotes_before") % 2).cast("int")
    bracket_sums = with_prefix_sums(
        quote_sums,
        opened=get("n_openings", in_string),
        closed=get("n_closings", in_string),
    )
    return bracket_sums.select(
        *RANGE_KEY,
        (col("seq") * ranges.range_bytes).alias("start"),
        in_string.alias("in_string"),
        (col("opened") - col("closed")).alias("depth"),
    )


def _inherited_containers(parsed: DataFrame, bucket: Column) -> DataFrame:
    """Resolve parents across sections, using the latest container left open at each depth."""
    depth, latest = col("depth"), col("latest")
    orphans = parsed.where(col("parent").isNull() & (depth > 0))
    lookups = orphans.groupBy(*LEVEL_KEY, "in_object").agg(
        F.min("offset").alias("offset")
    )
    opening = struct("offset", (col("kind") == "object").alias("is_object")).alias(
        "opening"
    )
    open_containers = parsed.where("is_open").withColumn("depth", depth + 1)
    events = lookups.unionByName(
        open_containers.select(*LEVEL_KEY, "offset", opening), True
    )
    keys = ["file_name", "depth"]
    maxima = {"latest": col("opening")}
    matched = with_preceding_aggregates(
        events, keys, ["offset"], bucket=bucket, maxima=maxima
    )
    return matched.where(col("opening").isNull()).select(
        *LEVEL_KEY,
        "offset",
        latest["offset"].alias("container"),
        (~latest["is_object"].eqNullSafe(col("in_object"))).alias("is_mismatched"),
    )
