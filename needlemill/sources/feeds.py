"""Split a stored backlog into ordered batches for incremental processing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, lit, percentile_approx


def split_into_batches(
    feed: DataFrame, order_col: str, n_batches: int
) -> list[DataFrame]:
    """Split a feed into up to ``n_batches`` similarly sized ranges of a non-null column."""
    if n_batches <= 1:
        return [feed]
    probabilities = [i / n_batches for i in range(1, n_batches)]
    quantiles = percentile_approx(order_col, probabilities, 100)
    upper_bounds = (
        feed.agg(array_distinct(quantiles).cast("array<string>")).first()[0] or []
    )
    batches, remaining = [], feed
    for upper_bound in upper_bounds:
        within_bound = col(order_col) <= lit(upper_bound).cast(
            feed.schema[order_col].dataType
        )
        batches.append(remaining.where(within_bound))
        remaining = feed.where(~within_bound)
    return [*batches, remaining]
