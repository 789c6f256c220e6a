"""Tests for row-level search functions with a pattern list too large to broadcast."""

import pyarrow as pa
import pytest

from needlemill.functions import scanning
from needlemill.operators.row_search import RowSearch
from needlemill.sources.literals import patterns_from_values
from tests.support import assert_rows_equal, override_limits


@pytest.mark.parametrize("index_bytes", [200, 10**6])
def test_stored_pattern_list_is_not_recompiled_per_batch(
    spark, monkeypatch, index_bytes
):
    with override_limits(spark, broadcast_chars=2, index_bytes=index_bytes):
        search = RowSearch(patterns_from_values(spark, ["ab", "b", "éab", "abab"]))
    monkeypatch.delattr(scanning, "_compile")
    assert (
        sum(map(len, scanning.iter_match_batches(pa.array(["éab"]), search._parts())))
        == 3
    )

    spark.udtf.register("stored_list_in", search.table_function())
    texts_df = spark.createDataFrame(
        [(1, "éab"), (None, "b"), (3, None)], "id long, text string"
    )
    matches_df = spark.sql(
        "SELECT * FROM stored_list_in(TABLE(SELECT * FROM {texts}))", texts=texts_df
    )
    assert_rows_equal(
        matches_df, [(1, 0, "éab"), (1, 1, "ab"), (1, 2, "b"), (None, 0, "b")]
    )
