"""Compare the periodic run report with SQL that uses no suffix sorting or tandem repeat search."""

import random

import duckdb
import pytest

from needlemill.llm.duckdb_sql import PERIODIC_RUNS
from needlemill.llm.queries import periodic_run_report
from tests.llm.support import table
from tests.support import assert_rows_equal


def make_nested_repeats(rng, depth):
    if depth == 0:
        return [rng.choice(["a", "A", "é😀"])]
    parts = (make_nested_repeats(rng, depth - 1) for _ in range(rng.randint(1, 3)))
    return [word for part in parts for word in part * rng.choice([1, 1, 3, 4, 5])]


def make_repetitive_texts():
    rng = random.Random(0)
    separators = [" ", "\t", "\r\n", " \v\f"]
    return [
        rng.choice(separators).join(make_nested_repeats(rng, 3)) for _ in range(150)
    ]


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "x " * 5,
    "x " * 6,
    "x " * 6,
    "x y " * 3 + "x",
    "x y " * 4,
    "x\xa0" * 9,
]


@pytest.mark.parametrize(
    "texts",
    [[], EDGE_CASE_TEXTS, make_repetitive_texts()],
    ids=["none", "odd", "nested"],
)
def test_report_matches_reference_sql(spark, texts):
    docs_df = table(spark, list(enumerate(texts)))
    with duckdb.connect() as conn:
        conn.register("documents", docs_df.toArrow())
        assert_rows_equal(
            periodic_run_report(docs_df), conn.execute(PERIODIC_RUNS).fetchall()
        )
