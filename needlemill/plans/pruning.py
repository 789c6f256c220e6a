"""Pushdown predicates that enable page skipping in sorted Parquet files."""

import operator
from functools import reduce
from itertools import batched

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

# Page skipping relies on equality predicates. Spark only pushes down short IN lists as equalities,
# and the combined OR expression must stay shallow.
MAX_IN_LIST_SIZE = 10
MAX_EQUALITY_PREDICATES = 500


def build_in_predicate(col_name: str, values: list) -> Column:
    """Build a predicate that tests whether a column's value is in ``values``."""
    batch_size = (
        MAX_IN_LIST_SIZE if len(values) <= MAX_EQUALITY_PREDICATES else len(values)
    )
    predicates = (col(col_name).isin(*batch) for batch in batched(values, batch_size))
    return reduce(operator.or_, predicates, lit(False))
