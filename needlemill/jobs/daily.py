"""Search a corpus incrementally by arrival date, so that an interrupted run can be resumed."""

from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    lit,
    regexp_extract,
)

from needlemill.operators.search import PatternSearch
from needlemill.plans.storage import checkpointed
from needlemill.sinks.keyed_table import KeyedTable
from needlemill.sinks.tables import empty_dataframe
from needlemill.sinks.versions import latest_version_paths, next_version_path


class DailySearch:
    """Process days in batches, committing each batch only after its matches are written.

    Each step writes one batch to ``<folder>/matches/<step>``, partitioned by day. A partially
    written batch is never committed, so the next run's first batch replaces it. Committed days are
    never reprocessed, so pass only days that have ended.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self.finished = KeyedTable(
            spark, f"{folder}/finished_days", "day date, n_texts bigint", ["day"]
        )

    def run(
        self,
        texts: DataFrame,
        search: PatternSearch,
        days_per_step: int = 1,
        max_steps: int | None = None,
    ) -> list[date]:
        """Search and return the pending days in ``(doc_id, text, received_at)``, oldest first.

        Args:
            days_per_step: number of days searched and committed per batch. Larger batches improve
                utilization on a large cluster; smaller ones lose less work if interrupted.
            max_steps: maximum number of batches to run, e.g. to fit a maintenance window.
        """
        texts = texts.withColumn("day", col("received_at").cast("date"))
        daily_counts = texts.groupBy("day").agg(count("*").alias("n_texts"))
        pending = checkpointed(
            daily_counts.join(self.finished.read(), "day", "left_anti")
        )
        pending_days = sorted(row["day"] for row in pending.collect())
        batches = list(batched(pending_days, days_per_step))[:max_steps]
        for batch in batches:
            self._search_days(texts, search, batch)
            self.finished.merge(pending.where(col("day").isin(*batch)))
        return [day for batch in batches for day in batch]

    def matches(self) -> DataFrame:
        """Return the matches for all committed days."""
        schema = "doc_id bigint, position int, pattern string"
        n_batches = self.finished.next_number()
        versions = latest_version_paths(self._spark, f"{self._folder}/matches")
        if not (
            paths := [
                path for batch_id, path in versions.items() if batch_id < n_batches
            ]
        ):
            return empty_dataframe(self._spark, f"{schema}, day date")
        day = regexp_extract("_metadata.file_path", r"day=([^/]+)/[^/]+\z", 1).cast(
            "date"
        )
        matches = self._spark.read.schema(schema).parquet(
            *paths, recursiveFileLookup=True
        )
        return matches.withColumn("day", day)

    def summary(self) -> DataFrame:
        """Return ``(day, n_texts, n_texts_matched, n_matches, position_sum)`` per committed day."""
        totals = (
            self.matches()
            .groupBy("day")
            .agg(
                count_distinct("doc_id").alias("n_texts_matched"),
                count("*").alias("n_matches"),
                F.sum("position").alias("position_sum"),
            )
        )
        return self.finished.read().join(totals, "day", "left").fillna(0)

    def _search_days(
        self, texts: DataFrame, search: PatternSearch, days: tuple[date, ...]
    ) -> None:
        # The range predicate is pushed down to Parquet; a filter on the derived day would not be.
        start = lit(days[0]).cast("timestamp_ntz")
        end = date_add(lit(days[-1]), 1).cast("timestamp_ntz")
        in_range = (col("received_at") >= start) & (col("received_at") < end)
        batch = texts.where(in_range & col("day").isin(*days)).select(
            "doc_id", "day", "text"
        )
        path = next_version_path(
            self._spark, f"{self._folder}/matches/{self.finished.next_number()}"
        )
        search.matches(batch).write.partitionBy("day").parquet(path)
