"""Measure the patterns and route each to one of three matching strategies.

* Broadcast: each worker compiles the patterns into automata, and the texts are not shuffled. All
  patterns are broadcast if they fit in ``broadcast_chars``. Otherwise the shortest are, as they
  match most often. Patterns too short for a selective anchor would produce too many join
  candidates, so with a single list these may exceed the limit several times over; workers then
  sort them instead of compiling them.
* Array join: small lists, when there are too many to broadcast, are joined to texts as arrays.
* Anchor join: the remaining patterns are matched by :mod:`needlemill.operators.anchors`.
"""

import json
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    length,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType

from needlemill.functions import scanning
from needlemill.functions.strings import is_filled
from needlemill.operators.anchors import (
    SELECTIVE_GRAM,
    JoinedPatterns,
    LengthClass,
    length_classes,
    with_rarest_anchors,
)
from needlemill.plans.joins import hint_join_by_size, prepare_lookup_table
from needlemill.plans.limits import Limits, get_limits
from needlemill.plans.storage import checkpointed, exists
from needlemill.sinks.versions import (
    SUCCESS_MARKER,
    latest_version_path,
    next_version_path,
)

SHORT_PATTERN_CHARS = 512
MAX_LARGEST_LISTS = 10_000
# Memory ratio of a compiled character to a sorted one, and the overhead per sorted pattern.
SORTED_PER_COMPILED = 12
SORTED_PATTERN_BYTES = 32


@dataclass(frozen=True)
class Routes:
    """Every usable pattern is in exactly one of ``shipped``, ``small_lists`` and ``joined``.

    Attributes:
        shipped: the broadcast lists, as ``(key, _patterns, _automaton)``; the automaton is null
            unless it was saved.
        small_lists: the same schema, keyed on ``by`` and prepared as a lookup table.
        largest_lists: the keys of the largest remaining lists, up to ``MAX_LARGEST_LISTS``.
    """

    by: str | None
    longest: int
    shipped: pa.Table | None
    small_lists: DataFrame | None = None
    largest_lists: DataFrame | None = None
    joined: JoinedPatterns | None = None

    def attach_small_lists(self, blocks: DataFrame) -> DataFrame:
        """Left join each block to its small pattern list.

        Blocks with a null key or a large list never match, so they are salted to avoid skew if the
        join shuffles. The salt includes their ids, so duplicate texts are spread out as well.
        """
        largest_keys = broadcast(self.largest_lists.withColumn("_salt", lit(1)))
        is_unmatched = col(self.by).isNull() | col("_salt").isNotNull()
        salt_types = IntegralType, StringType
        salt_cols = (
            field.name
            for field in blocks.schema
            if isinstance(field.dataType, salt_types)
        )
        salt = when(is_unmatched, xxhash64(*salt_cols)).otherwise(xxhash64(self.by))
        salted_blocks = blocks.join(largest_keys, self.by, "left").withColumn(
            "_salt", salt
        )
        salted_lists = self.small_lists.withColumn("_salt", xxhash64(self.by))
        return salted_blocks.join(salted_lists, [self.by, "_salt"], "left").drop(
            "_salt"
        )


def list_key(by: str | None) -> Column:
    """Return the lookup key of a row's broadcast pattern list."""
    return col(by) if by else lit(0)


def route_patterns(
    patterns: DataFrame, by: str | None, sample_texts: DataFrame | None = None
) -> Routes:
    """Route the ``pattern`` values as a single list, or as one list per value of ``by``."""
    limits = get_limits(patterns.sparkSession)
    keys = [by] if by else []
    patterns = (
        patterns.where(is_filled(col("pattern"))).select(*keys, "pattern").dropna()
    )
    if (collected := _collect_if_small(patterns, by, limits)) is not None:
        max_length = max(map(len, collected["pattern"].to_pylist()), default=0)
        return Routes(by, max_length, _to_pattern_lists(collected))

    small_lists = largest_lists = joined = None
    classes = length_classes(patterns)
    if _classes_over_broadcast_limit(classes, limits):
        patterns = checkpointed(patterns.distinct())
        if by:
            small_lists, largest_lists, patterns = _pack_small_lists(
                patterns, by, limits
            )
        remaining_classes = length_classes(patterns)
        join_classes = _classes_over_broadcast_limit(remaining_classes, limits)
        if not by:
            join_classes = min(
                join_classes,
                _classes_over_sort_limit(remaining_classes, limits),
                key=len,
            )
        if join_classes:
            needs_join = length("pattern") >= join_classes[0].shortest
            join_patterns = patterns.where(needs_join)
            if sample_texts is not None:
                join_patterns = with_rarest_anchors(
                    join_patterns, sample_texts, keys, join_classes
                )
            joined = JoinedPatterns.of(join_patterns, keys, join_classes)
            patterns = patterns.where(~needs_join)
    broadcast_lists = _to_pattern_lists(
        patterns.select(list_key(by).alias("key"), "pattern").toArrow()
    )
    return Routes(
        by, classes[-1].longest, broadcast_lists, small_lists, largest_lists, joined
    )


def is_bisected(routes: Routes, limits: Limits) -> bool:
    """Return whether a single broadcast list is too large to compile and needs binary search."""
    if routes.by or routes.shipped is None or routes.shipped["_automaton"][0].is_valid:
        return False
    lengths = pc.utf8_length(pc.list_flatten(routes.shipped["_patterns"]))
    return pc.sum(lengths).as_py() > limits.broadcast_chars


def save_routes(spark: SparkSession, routes: Routes, folder: str) -> None:
    """Replace the output in ``folder`` with all routes, compiling lists where possible."""
    path = next_version_path(spark, folder)
    automaton = scanning.compile_automaton(col("_patterns"))
    if routes.shipped is not None:
        broadcast_lists = spark.createDataFrame(
            routes.shipped.drop_columns("_automaton")
        )
        broadcast_automaton = automaton
        if is_bisected(routes, get_limits(spark)):
            broadcast_automaton = lit(None).cast(scanning.COMPILED_TYPE)
        broadcast_lists.withColumn("_automaton", broadcast_automaton).write.parquet(
            f"{path}/shipped"
        )
    if routes.small_lists is not None:
        routes.small_lists.withColumn("_automaton", automaton).write.parquet(
            f"{path}/small_lists"
        )
        routes.largest_lists.write.parquet(f"{path}/largest_lists")
    if routes.joined is not None:
        routes.joined.save(f"{path}/joined")
    classes = routes.joined.index.classes if routes.joined else []
    metadata = json.dumps([routes.by, routes.longest, classes, scanning.COMPILER])
    spark.range(0, 1, 1, 1).select(lit(metadata)).write.text(f"{path}/facts")


def load_routes(spark: SparkSession, folder: str) -> Routes:
    """Load saved routes, discarding automata built by a different compiler version."""
    path = latest_version_path(spark, folder, f"facts/{SUCCESS_MARKER}")
    by, max_length, classes, compiler = json.loads(
        spark.read.text(f"{path}/facts").first()[0]
    )

    def read_lists(name: str) -> DataFrame:
        automaton = when(lit(compiler == scanning.COMPILER), col("_automaton"))
        return spark.read.parquet(f"{path}/{name}").withColumn("_automaton", automaton)

    broadcast_lists = small_lists = largest_lists = joined = None
    if exists(spark, f"{path}/shipped"):
        broadcast_lists = read_lists("shipped").toArrow()
    if exists(spark, f"{path}/small_lists"):
        small_lists = hint_join_by_size(read_lists("small_lists"))
        largest_lists = spark.read.parquet(f"{path}/largest_lists")
    if classes := [LengthClass(*fields) for fields in classes]:
        joined = JoinedPatterns.load(
            spark, f"{path}/joined", [by] if by else [], classes
        )
    return Routes(by, max_length, broadcast_lists, small_lists, largest_lists, joined)


def _collect_if_small(
    patterns: DataFrame, by: str | None, limits: Limits
) -> pa.Table | None:
    """Return all patterns if a bounded ``take`` shows that they are few and short, else None.

    This avoids a Spark job to measure the patterns in the common case of a small list.
    """
    max_patterns = limits.broadcast_chars // SHORT_PATTERN_CHARS
    short_pattern = when(length("pattern") <= SHORT_PATTERN_CHARS, col("pattern"))
    rows = patterns.select(list_key(by), short_pattern).take(max_patterns + 1)
    keys = [row[0] for row in rows]
    values = [row[1] for row in rows]
    if len(rows) > max_patterns or None in values:
        return None
    return pa.table({"key": keys, "pattern": pa.array(values, pa.string())})


def _classes_over_broadcast_limit(
    classes: list[LengthClass], limits: Limits
) -> list[LengthClass]:
    running_totals = accumulate(length_class.n_chars for length_class in classes)
    return [
        length_class
        for length_class, total in zip(classes, running_totals)
        if total > limits.broadcast_chars
        or length_class.longest > scanning.LONGEST_SCANNED_PATTERN
    ]


def _classes_over_sort_limit(
    classes: list[LengthClass], limits: Limits
) -> list[LengthClass]:
    """Return the classes to join, excluding the short ones if they all fit in a sorted list.

    Excluding only some of the short classes would save the joins little work.
    """
    short_classes = [c for c in classes if c.shortest < SELECTIVE_GRAM]
    n_chars = sum(c.n_chars for c in short_classes)
    n_bytes = n_chars + SORTED_PATTERN_BYTES * sum(
        c.n_chars // c.shortest for c in short_classes
    )
    fits = (
        n_chars <= SORTED_PER_COMPILED * limits.broadcast_chars
        and n_bytes <= limits.index_bytes
    )
    return classes[len(short_classes) :] if fits else classes


def _pack_small_lists(
    patterns: DataFrame, by: str, limits: Limits
) -> tuple[DataFrame, ...]:
    """Return the small lists as arrays, the largest lists' keys, and the remaining patterns."""
    max_chars = min(limits.list_chars, scanning.LONGEST_SCANNED_PATTERN)
    sizes = patterns.groupBy(by).agg(F.sum(length("pattern")).alias("n_chars"))
    sizes = checkpointed(sizes.where(col("n_chars") > max_chars))
    largest_keys = sizes.sort(desc("n_chars"), by).limit(MAX_LARGEST_LISTS).select(by)
    oversized_keys = hint_join_by_size(sizes.select(by))
    small_groups = patterns.join(oversized_keys, by, "left_anti").groupBy(by)
    null_automaton = lit(None).cast(scanning.COMPILED_TYPE).alias("_automaton")
    small_lists = small_groups.agg(
        collect_list("pattern").alias("_patterns"), null_automaton
    )
    return (
        prepare_lookup_table(small_lists),
        largest_keys,
        checkpointed(patterns.join(oversized_keys, by, "left_semi")),
    )


def _to_pattern_lists(patterns: pa.Table) -> pa.Table | None:
    if not patterns.num_rows:
        return None
    lists = patterns.group_by("key").aggregate([("pattern", "distinct")])
    columns = lists["key"], lists["pattern_distinct"], pa.nulls(len(lists))
    return pa.table(columns, ["key", "_patterns", "_automaton"])
