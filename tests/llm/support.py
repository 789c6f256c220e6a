"""Helpers that build small DataFrames for the corpus operator tests. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCS_SCHEMA = "doc_id long, text string"
VOCABULARY = [
    a + b + c
    for a in ("ka", "lö", "mi", "no")
    for b in "bdfgklmnp"
    for c in "aeéiouy😀"
]


def table(spark, rows, schema=DOCS_SCHEMA, n_partitions=2):
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
    return df.coalesce(n_partitions)


def with_conflicting_columns(df, column_names):
    """Add columns whose names collide with those an operator creates."""
    return df.withColumns({name: lit("mine") for name in column_names.split()})


def words(n_words, seed):
    return random.Random(seed).choices(VOCABULARY, k=n_words)


def random_prose(n_words, seed):
    return " ".join(words(n_words, seed))


def positions_to_ranges(positions):
    """Merge a set of positions into maximal half-open ``(start, end)`` ranges."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return tuple(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )
