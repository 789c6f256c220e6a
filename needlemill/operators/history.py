"""Point-in-time search against pattern lists that change over time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from needlemill.functions.strings import is_filled
from needlemill.operators.patterns import active_entries
from needlemill.operators.search import PatternSearch
from needlemill.plans.ordered import with_preceding_aggregates
from needlemill.plans.sieve import BloomFilteredTable
from needlemill.plans.storage import checkpointed


class PatternHistory:
    """Pattern lists with their full edit history.

    A listed pattern is active until deactivated; an edit takes effect at its timestamp, inclusive.
    Texts are searched once for all patterns that were ever active. Matches are then as-of joined to
    edits by a union and sort, so the cost per pattern is their sum rather than their product.
    """

    def __init__(self, patterns: DataFrame, edits: DataFrame):
        changes = edits.where(is_filled(col("pattern"))).select(
            "set_id", "pattern", "active", col("edited_at").alias("time"), "edit_id"
        )
        # Initial list entries have a null timestamp, so they sort before every edit.
        self._switches = checkpointed(
            changes.distinct().unionByName(
                active_entries(patterns), allowMissingColumns=True
            )
        )
        self._search = PatternSearch(self._switches.where("active"), by="set_id")

    def matches(self, texts: DataFrame, as_of: str) -> DataFrame:
        """Search each text for its list's patterns that are active at its ``as_of`` time."""
        all_matches = checkpointed(self._search.matches(texts))
        keys = ["set_id", "pattern"]
        matched_keys = BloomFilteredTable.of_batch(
            checkpointed(all_matches.select(*keys).distinct())
        )
        changes = matched_keys.join(self._switches, "left_semi")
        events = all_matches.withColumns(
            {"time": col(as_of), "is_match": lit(True)}
        ).unionByName(
            changes.withColumn("is_match", lit(False)), allowMissingColumns=True
        )
        tiebreak_cols = [name for name in all_matches.columns if name not in keys]
        change = when(~col("is_match"), struct("time", "edit_id", "active"))
        as_of_df = with_preceding_aggregates(
            events,
            keys,
            ["time", "is_match", "edit_id", *tiebreak_cols],
            maxima={"last": change},
        )
        return as_of_df.where(col("is_match") & col("last.active")).select(
            *all_matches.columns
        )
