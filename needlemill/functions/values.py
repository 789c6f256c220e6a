"""Let-bindings for reusing a computed value within a column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, get, transform


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass the result to ``func``.

    The value is not recomputed, even if ``func`` references it repeatedly or inside a loop.
    """
    return get(transform(array(value), func), 0)
