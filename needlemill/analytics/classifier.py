"""Multinomial naive Bayes on match counts, with the model stored as two tables.

Training is an aggregation and scoring is a join, so neither limits the number of patterns. Log
values are stored as decimals to make their sums order-independent, so texts with equal counts get
identical scores on any cluster.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count_distinct,
    exp,
    inline_outer,
    lit,
    log,
    sort_array,
    struct,
)

from needlemill.plans.concurrency import run_concurrently
from needlemill.plans.joins import hint_join_by_size
from needlemill.sinks.tables import read_stored, store_table

LOG_DECIMAL_TYPE = "decimal(16,13)"
CLASSES_SCHEMA = (
    f"label string, log_size {LOG_DECIMAL_TYPE}, log_total {LOG_DECIMAL_TYPE}"
)
WEIGHTS_SCHEMA = f"pattern string, label string, log_count {LOG_DECIMAL_TYPE}"


@dataclass(frozen=True)
class MatchClassifier:
    """A trained multinomial naive Bayes model.

    Attributes:
        classes: the log text count and the log smoothed match count per ``label``.
        weights: ``log(n_matches + 1)`` per ``pattern`` and ``label``. Unseen pairs would have a
            weight of 0 and are omitted.
    """

    classes: DataFrame
    weights: DataFrame

    @classmethod
    def train(
        cls, match_counts: DataFrame, key: str, n_patterns: int
    ) -> "MatchClassifier":
        """Fit the model with add-one smoothing over ``n_patterns`` features.

        Args:
            match_counts: ``(key, label, pattern, n_matches)``, including texts with no matches.
        """
        smoothed_total = F.sum("n_matches") + max(n_patterns, 1)
        classes = match_counts.groupBy("label").agg(
            _log_as_decimal(count_distinct(key)).alias("log_size"),
            _log_as_decimal(smoothed_total).alias("log_total"),
        )
        weights = (
            match_counts.where(col("pattern").isNotNull())
            .groupBy("pattern", "label")
            .agg(_log_as_decimal(F.sum("n_matches") + 1).alias("log_count"))
        )
        return cls(classes, weights)

    def save(self, folder: str) -> None:
        """Write the model tables to ``folder``, overwriting any existing model."""
        run_concurrently(
            self.classes.sparkSession,
            lambda: store_table(self.classes, folder, "classes"),
            lambda: store_table(self.weights, folder, "weights"),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "MatchClassifier":
        """Load a saved model."""
        return cls(
            read_stored(spark, folder, "classes", CLASSES_SCHEMA),
            read_stored(spark, folder, "weights", WEIGHTS_SCHEMA),
        )

    def predict(self, match_counts: DataFrame, key: str) -> DataFrame:
        """Return ``(key, predicted, confidence)`` for each text.

        ``predicted`` and ``confidence`` are null if the model has no classes.

        Args:
            match_counts: ``(key, pattern, n_matches)``, including texts with no matches.
        """
        n_matches = col("n_matches")
        classes = self.classes.agg(collect_list(struct(*self.classes.columns))).scalar()
        base_scores = (
            match_counts.groupBy(key)
            .agg(F.sum(n_matches).alias("n_matches"))
            .withColumn("classes", classes)
            .select(key, n_matches, inline_outer("classes"))
            .select(
                key,
                "label",
                (col("log_size") - n_matches * col("log_total")).alias("score"),
            )
        )
        feature_scores = (
            match_counts.select(key, "pattern", n_matches)
            .join(hint_join_by_size(self.weights), "pattern")
            .select(key, "label", (n_matches * col("log_count")).alias("score"))
        )
        ranking = (
            base_scores.unionByName(feature_scores)
            .groupBy(key, "label")
            .agg((-F.sum("score")).alias("cost"))
            .groupBy(key)
            .agg(sort_array(collect_list(struct("cost", "label"))).alias("ranking"))
        )
        top_class = col("ranking")[0]
        normalizer = aggregate(
            "ranking", lit(0.0), lambda acc, x: acc + exp(top_class["cost"] - x["cost"])
        )
        return ranking.select(
            key,
            top_class["label"].alias("predicted"),
            (1 / normalizer).alias("confidence"),
        )


def _log_as_decimal(count: Column) -> Column:
    return log(count).cast(LOG_DECIMAL_TYPE)
