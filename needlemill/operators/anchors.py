"""Join-based exact search, for pattern lists too large to fit on a single machine.

Patterns are grouped into classes whose lengths differ by less than a factor of two. For each class
the text is sampled every ``stride`` symbols, and each pattern is indexed by its anchors: the
n-grams at ``stride`` consecutive offsets. Every occurrence therefore covers exactly one sampled
anchor. Anchors default to the pattern's first offsets. Given representative texts, the offsets with
the rarest n-grams are used instead, so a pattern that starts with a common repeat does not generate
candidates throughout every such repeat.

An anchor maps to the distinct (offset, length) shapes of its patterns, not to the patterns.
Substrings with those shapes are extracted and equi-joined to the patterns. Both joins are
many-to-one, so millions of patterns with the same prefix cost no more than one.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_prepend,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    shiftleft,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from needlemill.functions.fixed_width import (
    slice_fixed_width,
    context_columns,
    to_fixed_width,
)
from needlemill.operators.blocks import Blocks, passthrough_columns, split_blocks
from needlemill.operators.columns import PassthroughColumns
from needlemill.operators.patterns import distinct_patterns
from needlemill.plans.joins import (
    hint_join_by_size,
    prepare_lookup_table,
    hint_sort_merge,
)
from needlemill.plans.limits import get_limits
from needlemill.plans.sieve import BloomFilteredTable
from needlemill.plans.sketch import CountMinSketch
from needlemill.plans.storage import checkpointed

# A 16-gram is selective even in DNA; classes with shorter patterns use their minimum length.
SELECTIVE_GRAM = 16
CLASS_BITS = 5
# Anchors of several patterns may yield the same substring; joining on _first avoids duplicates.
SUBSTRING_JOIN_KEY = ["symbols", "_first"]


class LengthClass(NamedTuple):
    """Statistics for the patterns whose lengths have the same most significant bit."""

    shortest: int
    longest: int
    n_chars: int

    @property
    def gram(self) -> int:
        """The length of an anchor n-gram."""
        return max(min(self.shortest, SELECTIVE_GRAM), self.shortest // 2 + 1)

    @property
    def stride(self) -> int:
        """The largest sampling step at which the shortest pattern still contains a full anchor."""
        return self.shortest - self.gram + 1


def length_classes(patterns: DataFrame) -> list[LengthClass]:
    """Group non-empty patterns into at most 31 length classes, shortest first."""
    length = F.length("pattern")
    summary = patterns.groupBy(F.length(F.bin(length))).agg(
        F.min(length), F.max(length), F.sum(length)
    )
    return sorted(LengthClass(*row[1:]) for row in summary.collect())


@dataclass(frozen=True)
class AnchorIndex:
    """An index for finding candidate substrings that share an anchor and length with a pattern."""

    anchors: BloomFilteredTable
    list_key: list[str]
    classes: list[LengthClass]

    @classmethod
    def of(
        cls, patterns: DataFrame, list_key: list[str], classes: list[LengthClass]
    ) -> Self:
        """Index non-empty patterns, keyed by the ``list_key`` columns if there are multiple lists.

        The patterns may come from :func:`with_rarest_anchors`.
        """
        first_offset = col("_first")
        anchors = checkpointed(
            _with_length_class(_with_default_anchor_offset(patterns), classes)
            .withColumn(
                "_shift",
                explode(sequence(first_offset, first_offset + col("_stride") - 1)),
            )
            .groupBy(_anchor_at(col("_shift"), list_key).alias("_anchor"))
            .agg(
                collect_set(struct("_shift", "_length", first_offset)).alias("_shapes")
            )
        )
        return cls(BloomFilteredTable.of(anchors, ["_anchor"]), list_key, classes)

    def candidates(self, blocks: Blocks, context: int = 0) -> DataFrame:
        """Return candidates that end in a block's non-overlap region, with its passthrough columns.

        ``position`` is relative to the block's start. The candidate's ``symbols`` and, with
        ``context``, those ``before`` and ``after`` it are fixed-width encoded.
        """
        # A streaming self-join is stateful, so streams carry the text through the anchor join.
        if self.anchors.is_shuffled and not blocks.rows.isStreaming:
            hits = self._hits_then_text(blocks)
        else:
            hits = self._hits_with_text(blocks, context)
        offset = col("_start") - col("_window_start")
        length = col("_length")
        candidate_cols = {
            "position": col("_start"),
            "symbols": slice_fixed_width("_window", offset, length),
            **context_columns("_window", offset, offset + length, context),
        }
        retained_cols = (
            *passthrough_columns(blocks.rows),
            "block_start",
            "is_split",
            "_first",
        )
        return hits.withColumns(candidate_cols).select(*retained_cols, *candidate_cols)

    def _hits_with_text(self, blocks: Blocks, context: int) -> DataFrame:
        """Join probes to anchors, carrying the text window that covers any possible match."""
        probes = _build_probes(blocks, self.list_key, self.classes)
        max_shift = col("_longest") - col("_gram")
        start = greatest(col("_at") - max_shift - context, lit(0))
        window = slice_fixed_width(
            "_symbols", start, max_shift + col("_longest") + 2 * context
        )
        return self._hits(
            probes.withColumns({"_window_start": start, "_window": window})
        )

    def _hits_then_text(self, blocks: Blocks) -> DataFrame:
        """Shuffle only a few numeric columns per probe, then join the hits back to their blocks.

        Blocks are keyed by a hash. Identical blocks have identical hits, and a hash collision only
        adds candidates, which are verified like any other.
        """
        rows = blocks.rows
        scalar_cols = (
            name
            for name, dtype in rows.dtypes
            if "<" not in dtype and dtype != "variant"
        )
        keyed_blocks = Blocks(
            rows.withColumn("_block", xxhash64(*scalar_cols)), blocks.own_chars
        )
        probes = _build_probes(keyed_blocks, self.list_key, self.classes)
        probes = probes.select("_anchor", "_block", "_at", "block_lead", "_own_end")
        spans = collect_set(struct("_start", "_length", "_first")).alias("_stretches")
        hits = self._hits(probes).groupBy("_block").agg(spans)
        return (
            keyed_blocks.rows.join(hint_sort_merge(hits), "_block")
            .withColumns({"_window_start": lit(0), "_window": to_fixed_width("text")})
            .select("*", inline("_stretches"))
        )

    def _hits(self, probes: DataFrame) -> DataFrame:
        """Join probes to anchors, adding ``_start`` and ``_length`` for each in-bounds shape."""
        start = col("_start")
        ends_in_block = (start + col("_length")).between(
            col("block_lead") + 1, col("_own_end")
        )
        shapes = self.anchors.join(probes).select("*", inline("_shapes"))
        spans = shapes.withColumn("_start", col("_at") - col("_shift"))
        return spans.where((start >= 0) & ends_in_block)


@dataclass(frozen=True)
class JoinedPatterns:
    """Distinct patterns that are matched using an :class:`AnchorIndex` and an equi-join."""

    index: AnchorIndex
    patterns: BloomFilteredTable
    lists: DataFrame | None

    @classmethod
    def of(
        cls, patterns: DataFrame, list_key: list[str], classes: list[LengthClass]
    ) -> Self:
        """Index materialised patterns. Takes the same arguments as :meth:`AnchorIndex.of`."""
        encoded_df = _with_default_anchor_offset(patterns).withColumn(
            "symbols", to_fixed_width("pattern")
        )
        return cls(
            AnchorIndex.of(patterns, list_key, classes),
            BloomFilteredTable.of(encoded_df, [*list_key, *SUBSTRING_JOIN_KEY]),
            (
                prepare_lookup_table(patterns.select(*list_key).distinct())
                if list_key
                else None
            ),
        )

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        list_key: list[str],
        classes: list[LengthClass],
    ) -> Self:
        """Load the tables written by :meth:`save`."""
        return cls(
            AnchorIndex(
                BloomFilteredTable.load(spark, f"{path}/anchors", ["_anchor"]),
                list_key,
                classes,
            ),
            BloomFilteredTable.load(
                spark, f"{path}/patterns", [*list_key, *SUBSTRING_JOIN_KEY]
            ),
            (
                hint_join_by_size(spark.read.parquet(f"{path}/lists"))
                if list_key
                else None
            ),
        )

    def save(self, path: str) -> None:
        """Write all tables to a new folder."""
        self.index.anchors.save(f"{path}/anchors")
        self.patterns.save(f"{path}/patterns")
        if self.lists is not None:
            self.lists.write.parquet(f"{path}/lists")

    def matches(self, blocks: Blocks, context: int = 0) -> DataFrame:
        """Return verified :meth:`AnchorIndex.candidates`; ``pattern`` replaces ``symbols``."""
        if self.lists is not None:
            filtered_df = blocks.rows.join(self.lists, self.index.list_key, "left_semi")
            blocks = Blocks(filtered_df, blocks.own_chars)
        return self.patterns.join(self.index.candidates(blocks, context)).drop(
            *SUBSTRING_JOIN_KEY
        )


def find_by_rarest_anchors(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return the standard match table using only joins, with anchors that are rare in ``texts``."""
    passthrough = PassthroughColumns(texts)
    patterns = checkpointed(distinct_patterns(patterns))
    classes = length_classes(patterns) or [LengthClass(1, 1, 0)]
    block_size = get_limits(texts.sparkSession).short_block_chars
    matcher = JoinedPatterns.of(
        with_rarest_anchors(patterns, texts, [], classes), [], classes
    )
    matches = matcher.matches(
        split_blocks(passthrough.texts, block_size, classes[-1].longest - 1)
    )
    position = (col("block_start") + col("position")).alias("position")
    return passthrough.restored(
        matches.select(*passthrough_columns(passthrough.texts), position, "pattern")
    )


def with_rarest_anchors(
    patterns: DataFrame,
    texts: DataFrame,
    list_key: list[str],
    classes: list[LengthClass],
) -> DataFrame:
    """Add ``_first``: the offset of the ``stride`` n-grams with the fewest estimated probe hits.

    Patterns are keyed by both hash and length, so a collision cannot produce an invalid offset.
    """
    block_size = get_limits(texts.sparkSession).block_chars
    blocks = split_blocks(texts.select(*list_key, "text"), block_size)
    sketch = CountMinSketch.of(_build_probes(blocks, list_key, classes), "_anchor")
    keyed_df = _with_length_class(patterns, classes).withColumn(
        "_name", xxhash64(*list_key, "pattern")
    )
    key = ["_name", "_length", "_shortest", "_stride"]
    length = col("_length")
    offsets = keyed_df.withColumn(
        "_shift", explode(sequence(lit(0), length - col("_gram")))
    )
    ngrams = offsets.select(
        *key, "_shift", _anchor_at(col("_shift"), list_key).alias("_anchor")
    )
    running_sum = F.sum("_hits").over(Window.partitionBy(key).orderBy("_shift"))
    cumulative_hits = sketch.with_estimate(ngrams, "_anchor", "_hits").withColumn(
        "_hits", running_sum
    )
    prefix_sums = array_prepend(sort_array(collect_list("_hits")), lit(0).cast("long"))

    def score_offset(offset: Column) -> Column:
        cost = get("_sums", offset + col("_stride")) - get("_sums", offset)
        return struct(cost, offset.alias("first"))

    best = array_min(
        transform(sequence(lit(0), length - col("_shortest")), score_offset)
    )
    best_offsets = (
        cumulative_hits.groupBy(key)
        .agg(prefix_sums.alias("_sums"))
        .withColumn("_first", best["first"])
    )
    return checkpointed(
        keyed_df.join(hint_sort_merge(best_offsets), key).select(
            *patterns.columns, "_first"
        )
    )


def _with_default_anchor_offset(patterns: DataFrame) -> DataFrame:
    return (
        patterns
        if "_first" in patterns.columns
        else patterns.withColumn("_first", lit(0))
    )


def _with_length_class(patterns: DataFrame, classes: list[LengthClass]) -> DataFrame:
    length = F.length("pattern")
    return (
        patterns.select("*", _class_rows(classes))
        .where(length.between(col("_shortest"), col("_longest")))
        .withColumns({"_symbols": to_fixed_width("pattern"), "_length": length})
    )


def _build_probes(
    blocks: Blocks, list_key: list[str], classes: list[LengthClass]
) -> DataFrame:
    size = col("_size")
    ngram_size = col("_gram")
    stride = col("_stride")
    return (
        blocks.rows.withColumns(
            {"_symbols": to_fixed_width("text"), "_size": F.length("text")}
        )
        .withColumn("_own_end", least(col("block_lead") + blocks.own_chars, size))
        .select("*", _class_rows(classes))
        .where(size >= col("_shortest"))
        .withColumn("_at", explode(sequence(lit(0), size - ngram_size, stride)))
        .withColumn("_anchor", _anchor_at(col("_at"), list_key))
    )


def _anchor_at(start: Column, list_key: list[str]) -> Column:
    """Hash an n-gram, with the length class in the low bits to prevent cross-class collisions."""
    keys = (col(name).cast("string") for name in list_key)
    ngram_hash = xxhash64(*keys, slice_fixed_width("_symbols", start, col("_gram")))
    return shiftleft(ngram_hash, CLASS_BITS).bitwiseOR(col("_class"))


def _class_rows(classes: list[LengthClass]) -> Column:
    """Return a generator column that emits one row per length class."""
    rows = (
        struct(
            lit(length_class.shortest.bit_length()).alias("_class"),
            lit(length_class.shortest).alias("_shortest"),
            lit(length_class.longest).alias("_longest"),
            lit(length_class.gram).alias("_gram"),
            lit(length_class.stride).alias("_stride"),
        )
        for length_class in classes
    )
    return inline(array(*rows))
