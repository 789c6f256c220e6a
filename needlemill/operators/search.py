"""Find every occurrence of every pattern in a table of texts.

Matching is exact and case-sensitive. Overlapping and nested occurrences all count, and positions
are 0-based code point offsets. Null and empty patterns are ignored, and duplicates count once.
"""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    inline_outer,
    length,
    lit,
    nvl2,
    struct,
    when,
)

from needlemill.functions import scanning
from needlemill.functions.fixed_width import (
    from_fixed_width,
    context_columns,
    to_fixed_width,
)
from needlemill.functions.pooling import compute_partial_counts
from needlemill.functions.strings import match_end
from needlemill.operators.blocks import (
    Blocks,
    empty_blocks,
    passthrough_columns,
    split_blocks,
)
from needlemill.operators.columns import PassthroughColumns
from needlemill.operators.lookahead import MAX_LOOKAHEAD, find_by_lookahead
from needlemill.operators.routing import (
    SHORT_PATTERN_CHARS,
    Routes,
    is_bisected,
    list_key,
    load_routes,
    route_patterns,
    save_routes,
)
from needlemill.plans.limits import get_limits
from needlemill.sources.literals import check_literals, patterns_from_values


class PatternSearch:
    """A pattern table of any size, prepared once for any number of batch or streaming searches.

    The methods take a DataFrame with a ``text`` column and pass its other columns through. Names
    that collide with a result column are prefixed, so ``position`` becomes ``text_position``. For
    the counting methods, the passthrough columns must uniquely identify a text. The matching
    strategy is chosen in :mod:`needlemill.operators.routing` and never affects the result.

    Args:
        patterns: a DataFrame with a ``pattern`` column.
        by: a join key present in both tables, to search each text for its own list only.
        like: texts representative of those to be searched, such as a sample. Patterns matched by
            joins are then anchored on the n-grams that are rarest in these texts, which reduces
            the number of candidates.
    """

    def __init__(
        self, patterns: DataFrame, by: str | None = None, like: DataFrame | None = None
    ):
        self._take_routes(patterns.sparkSession, route_patterns(patterns, by, like))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a saved search without recompiling its automata or rebuilding its index.

        Raises:
            FileNotFoundError: if the folder contains no saved search.
        """
        search = cls.__new__(cls)
        search._take_routes(spark, load_routes(spark, folder))
        return search

    def save(self, folder: str) -> None:
        """Replace the output in ``folder`` with this search, its automata and its anchor index."""
        save_routes(self._spark, self._routes, folder)

    @property
    def by(self) -> str | None:
        """The column that identifies each text's pattern list; None if all texts share one."""
        return self._routes.by

    @property
    def longest(self) -> int:
        """The length of the longest pattern, 0 if there is none."""
        return self._routes.longest

    @property
    def overlap(self) -> int:
        """The maximum number of symbols before a split point in a match that ends after it."""
        return max(self.longest - 1, 0)

    def matches(
        self, texts: DataFrame, context: int = 0, keep_unmatched: bool = False
    ) -> DataFrame:
        """Return one row per match, with its ``position`` and ``pattern``.

        With ``context``, the columns ``before`` and ``after`` hold up to that many symbols on
        either side of the match. With ``keep_unmatched`` each text has at least one row, and a
        null ``pattern`` indicates no match. ``texts`` may be a streaming DataFrame.
        """
        passthrough = PassthroughColumns(texts, self._routes.by)
        context_cols = context_columns(
            "_symbols", col("position"), match_end(), context
        )
        output_cols = [
            *passthrough_columns(passthrough.texts),
            _absolute_position("position"),
            "pattern",
            *(from_fixed_width(name).alias(name) for name in context_cols),
        ]
        scanned = self._scan(passthrough.texts, scanning.MATCHES, context)
        if not keep_unmatched:
            scanned = scanned.dropna(subset="pattern")
        matches = scanned.withColumns(context_cols).select(*output_cols)
        if self._routes.joined is not None:
            matches = matches.union(
                self._joined_matches(passthrough.texts, context).select(*output_cols)
            )
        return passthrough.restored(matches)

    def block_tallies(self, texts: DataFrame) -> DataFrame:
        """Return partial :meth:`tallies`, with multiple per text and pattern only if ``is_split``.

        Each text has at least one row; a null ``pattern`` indicates no match.
        """
        passthrough = PassthroughColumns(texts, self._routes.by)
        return passthrough.restored(self._block_tallies(passthrough.texts))

    def partial_counts(self, texts: DataFrame) -> DataFrame:
        """Return ``(pattern, n_matches)`` rows that sum to each pattern's total.

        Counts are not tracked per text, making this the cheapest way to count very dense matches.
        """
        texts = PassthroughColumns(texts, self._routes.by).texts
        if self._is_pooled:
            scanned = self._pooled_counts(texts, lit(None).cast("int"))
        else:
            scanned = self._scan(texts, scanning.POOLED_COUNTS)
        counts = scanned.select("pattern", "n_matches").dropna(subset="pattern")
        if self._routes.joined is None:
            return counts
        return counts.union(self._joined_matches(texts).select("pattern", lit(1)))

    def tallies(self, texts: DataFrame, keep_unmatched: bool = False) -> DataFrame:
        """Return ``first_position``, ``last_position`` and ``n_matches`` per text and pattern.

        With ``keep_unmatched`` every text has a row, with a null pattern and 0 matches if needed.
        """
        passthrough = PassthroughColumns(texts, self._routes.by)
        block_tallies = self._block_tallies(passthrough.texts)
        if not keep_unmatched:
            block_tallies = block_tallies.dropna(subset="pattern")
        tallies = block_tallies.groupBy(
            *passthrough_columns(passthrough.texts), "pattern"
        ).agg(
            F.min("first_position").alias("first_position"),
            F.max("last_position").alias("last_position"),
            _total_matches(),
        )
        return passthrough.restored(tallies)

    def text_totals(self, texts: DataFrame) -> DataFrame:
        """Return one row per text with its ``n_matches``, 0 if it has none."""
        passthrough = PassthroughColumns(texts, self._routes.by)
        by_text = self._block_tallies(passthrough.texts).groupBy(
            *passthrough_columns(passthrough.texts)
        )
        return passthrough.restored(by_text.agg(_total_matches()))

    def pattern_totals(self, texts: DataFrame, *group_cols: str) -> DataFrame:
        """Return ``n_matches`` and ``n_texts`` per matched pattern and optional ``group_cols``.

        Only split texts carry their keys through the shuffle; the rest are pre-aggregated.
        """
        passthrough = PassthroughColumns(texts, self._routes.by)
        group_cols = [passthrough.name_of(name) for name in group_cols]
        split_text_key = when(
            col("is_split"), struct(*passthrough_columns(passthrough.texts))
        )

        def select_counts(tallies: DataFrame) -> DataFrame:
            n_blocks = lit(1).alias("_n_blocks")
            return tallies.select(
                *group_cols,
                "pattern",
                "n_matches",
                n_blocks,
                split_text_key.alias("_text")
            )

        if (
            group_cols
            or not self._is_pooled
            or not passthrough_columns(passthrough.texts)
        ):
            counts = select_counts(
                self._block_tallies(passthrough.texts).dropna(subset="pattern")
            )
        else:
            counts = self._pooled_counts(passthrough.texts, split_text_key)
            if self._routes.joined is not None:
                counts = counts.union(
                    select_counts(self._joined_tallies(passthrough.texts))
                )
        return passthrough.restored(
            counts.groupBy(*group_cols, "pattern", "_text")
            .agg(_total_matches(), F.sum("_n_blocks").alias("_n_blocks"))
            .groupBy(*group_cols, "pattern")
            .agg(
                _total_matches(),
                F.sum(nvl2("_text", lit(1), "_n_blocks")).alias("n_texts"),
            )
        )

    def longest_by_end(self, texts: DataFrame) -> DataFrame:
        """Return blocks with a ``longest`` array containing the longest match per end position.

        Each element is an ``(end, length)`` within the block's ``text``; other matches may also
        appear. The array is complete from the last symbol of the block's leading overlap onward.
        """
        block_rows, own_chars = split_blocks(
            texts, self._limits.short_block_chars, self.longest
        )
        block_rows = block_rows.withColumns(
            {"_lead": col("block_lead"), "block_lead": lit(0)}
        )
        full_blocks = Blocks(block_rows, own_chars + self.longest)
        longest_matches = col("_found")
        if self._routes.joined is not None:
            join_keys = [*passthrough_columns(texts), "block_start"]
            match = struct(match_end().alias("end"), length("pattern").alias("length"))
            by_block = self._routes.joined.matches(full_blocks).groupBy(join_keys)
            block_rows = block_rows.join(
                by_block.agg(collect_list(match).alias("_joined")), join_keys, "left"
            )
            longest_matches = flatten(array_compact(array("_found", "_joined")))
        scanned = self._with_report(
            Blocks(block_rows, full_blocks.own_chars), scanning.LONGEST_BY_END
        )
        block_lead = col("_lead").alias("block_lead")
        return scanned.select(
            *texts.columns, block_lead, "is_split", longest_matches.alias("longest")
        )

    def _take_routes(self, spark: SparkSession, routes: Routes) -> None:
        self._spark, self._limits = spark, get_limits(spark)
        self._routes, self._shipped = routes, None
        if routes.shipped is not None:
            columns = (column.combine_chunks() for column in routes.shipped.columns)
            pattern_lists = scanning.index_lists(*columns)
            pattern_lists.is_bisected = is_bisected(routes, self._limits)
            self._shipped = spark.sparkContext.broadcast(pattern_lists)

    @property
    def _has_automata(self) -> bool:
        return self._shipped is not None or self._routes.small_lists is not None

    @property
    def _is_pooled(self) -> bool:
        """Whether all texts share enough broadcast patterns to justify per-task pre-aggregation."""
        if self._routes.by or self._shipped is None:
            return False
        n_patterns = len(self._routes.shipped["_patterns"][0])
        return n_patterns > self._limits.broadcast_chars // SHORT_PATTERN_CHARS

    def _pooled_counts(self, texts: DataFrame, group_key: Column) -> DataFrame:
        blocks = split_blocks(texts, self._limits.block_chars, self.overlap)
        return compute_partial_counts(*blocks, self._shipped, group_key)

    def _block_tallies(self, texts: DataFrame) -> DataFrame:
        text_cols = [*passthrough_columns(texts), "is_split"]
        position_cols = map(_absolute_position, ("first_position", "last_position"))
        output_cols = [*text_cols, "pattern", "n_matches", *position_cols]
        tallies = self._scan(texts, scanning.TALLIES).select(*output_cols)
        if self._routes.joined is None:
            return tallies
        return tallies.union(self._joined_tallies(texts).select(*output_cols))

    def _joined_tallies(self, texts: DataFrame) -> DataFrame:
        return (
            self._joined_matches(texts)
            .groupBy(*passthrough_columns(texts), "is_split", "block_start", "pattern")
            .agg(
                count("*").alias("n_matches"),
                F.min("position").alias("first_position"),
                F.max("position").alias("last_position"),
            )
        )

    def _joined_matches(self, texts: DataFrame, context: int = 0) -> DataFrame:
        block_size = self._limits.short_block_chars
        blocks = split_blocks(texts, block_size, self.overlap + context, context)
        return self._routes.joined.matches(blocks, context)

    def _scan(
        self, texts: DataFrame, scan_output: scanning.ScanOutput, context: int = 0
    ) -> DataFrame:
        """Scan texts in blocks and explode the results, keeping unmatched blocks with nulls."""
        blocks = Blocks(empty_blocks(texts), 0)
        if self._has_automata:
            block_size = (
                self._limits.short_block_chars if context else self._limits.block_chars
            )
            blocks = split_blocks(texts, block_size, self.overlap + context, context)
        scanned = self._with_report(blocks, scan_output).withColumn(
            "_symbols", to_fixed_width("text")
        )
        # With a plain inline, the optimizer would add a non-empty filter that repeats the scan.
        return scanned.select("*", inline_outer("_found"))

    def _with_report(
        self, blocks: Blocks, scan_output: scanning.ScanOutput
    ) -> DataFrame:
        block_rows = blocks.rows
        row_patterns = lit(None).cast("array<string>")
        automaton = None
        if not self._has_automata:
            return block_rows.withColumn(
                "_found", lit(None).cast(scan_output.array_type)
            )
        if self._routes.small_lists is not None:
            block_rows = self._routes.attach_small_lists(block_rows)
            row_patterns = col("_patterns")
            automaton = col("_automaton")
        scan_results = scanning.scan(
            scan_output,
            col("text"),
            lead=col("block_lead"),
            own_chars=blocks.own_chars,
            key=list_key(self._routes.by),
            shipped=self._shipped,
            attached=row_patterns,
            compiled=automaton,
        )
        return block_rows.withColumn("_found", scan_results)


def find_matches(
    texts: DataFrame, patterns: DataFrame | Sequence[str], by: str | None = None
) -> DataFrame:
    """Run a one-off search for a pattern table or a list of literals; see :class:`PatternSearch`.

    Raises:
        ValueError: if a list of literals is empty or contains an empty pattern.
    """
    if isinstance(patterns, DataFrame):
        return PatternSearch(patterns, by).matches(texts)
    check_literals(patterns)
    if len(patterns) == 1:
        if len(patterns[0]) <= MAX_LOOKAHEAD:
            return find_by_lookahead(texts, patterns[0])
        texts = texts.where(col("text").contains(patterns[0]))
    return PatternSearch(patterns_from_values(texts.sparkSession, patterns)).matches(
        texts
    )


def find_literal(texts: DataFrame, pattern: str) -> DataFrame:
    """Search for a single pattern.

    Non-matching texts are filtered out at the scan, and a short pattern needs no Python UDF.
    """
    return find_matches(texts, [pattern])


def _absolute_position(position: str) -> Column:
    return (col("block_start") + col(position)).alias(position)


def _total_matches() -> Column:
    return coalesce(F.sum("n_matches"), lit(0)).alias("n_matches")
