"""Join hints based on measured table sizes, and salting for skewed keys."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    to_json,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from needlemill.plans.limits import get_limits
from needlemill.plans.storage import checkpointed

FIELD_BYTES = 8
ROW_BYTES = 32
# Overhead per string in an array: an offset slot plus half a word of padding on average.
ELEMENT_BYTES = 12


class TableSize(NamedTuple):
    """A table's row count and its approximate size in bytes as a hash table."""

    n_rows: int
    n_bytes: int


def measure_table_size(df: DataFrame) -> TableSize:
    """Run a job to measure a table. Spark's estimates ignore ``explode`` and can be far too low."""
    return TableSize(*df.agg(count("*"), _total_bytes(df)).first())


def hint_join_by_size(df: DataFrame) -> DataFrame:
    """Measure a materialized table and hint a broadcast join if small, else a sort-merge join."""
    return _apply_join_hint(df, measure_table_size(df).n_bytes)


def hint_sort_merge(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that adaptive query execution (AQE) can split skewed partitions.

    If an aggregation on the same key follows the join, AQE only splits them in a session configured
    by :mod:`needlemill.session`.
    """
    return df.hint("merge")


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Checkpoint and hint a DataFrame as the right side of a join whose left side may be skewed.

    AQE splits a skewed partition only if both sides come directly from a shuffle, which is not the
    case after an aggregation on the join key. Checkpointing restores that plan shape, and the size
    is measured while the checkpoint is written.
    """
    observed = df.observe("size", _total_bytes(df))
    lookup = checkpointed(observed)
    size = observed._jdf.queryExecution().observedMetrics().get("size")
    return (
        _apply_join_hint(lookup, size.get().getLong(0))
        if size.isDefined()
        else hint_join_by_size(lookup)
    )


def compute_salt_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return ``(keys, n_salts)``: each key's row count divided by ``salt_rows``, rounded up."""
    rows_per_salt = get_limits(df.sparkSession).salt_rows
    return df.groupBy(*keys).agg(ceil(count("*") / rows_per_salt).alias("n_salts"))


def with_salt(
    df: DataFrame, salt_counts: DataFrame, keys: list[str], salt_by: str
) -> DataFrame:
    """Add a deterministic ``salt`` in ``[0, n_salts)``. Rows with a null key are dropped."""
    salt = pmod(xxhash64(salt_by), col("n_salts"))
    return df.join(salt_counts, keys).withColumn("salt", salt).drop("n_salts")


def salted_join(
    df: DataFrame, payloads: DataFrame, keys: list[str], salt_by: str
) -> DataFrame:
    """Inner-join narrow rows to large payloads, such as requests to the files they reference.

    The skew is in the join output, where AQE cannot detect it. Each payload is therefore replicated
    in proportion to its key's row count, and rows are assigned to replicas by hashing ``salt_by``.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt_counts = prepare_lookup_table(
        compute_salt_counts(df, keys).withColumn(
            "n_salts", least("n_salts", lit(n_partitions))
        )
    )
    replicated = payloads.join(salt_counts, keys).select(
        *payloads.columns, explode(sequence(lit(0), col("n_salts") - 1)).alias("salt")
    )
    salted = with_salt(df, salt_counts, keys, salt_by)
    return salted.join(hint_sort_merge(replicated), [*keys, "salt"]).drop("salt")


def _apply_join_hint(df: DataFrame, n_bytes: int) -> DataFrame:
    if n_bytes <= get_limits(df.sparkSession).broadcast_bytes:
        return broadcast(df)
    return hint_sort_merge(df)


def _total_bytes(df: DataFrame) -> Column:
    row_bytes = sum(
        (_field_bytes(field) for field in df.schema), lit(ROW_BYTES).cast("long")
    )
    return coalesce(F.sum(row_bytes), lit(0))


def _field_bytes(field: StructField) -> Column:
    value = col(field.name)
    data_type = field.dataType
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, StringType
    ):
        overhead = 2 * FIELD_BYTES + array_size(value).cast("long") * ELEMENT_BYTES
        return (
            coalesce(overhead + octet_length(array_join(value, "")), lit(0))
            + FIELD_BYTES
        )
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        value = to_json(value)
    elif not isinstance(data_type, (StringType, BinaryType)):
        return lit(FIELD_BYTES)
    return coalesce(octet_length(value), lit(0)) + FIELD_BYTES
