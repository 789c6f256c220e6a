"""Broadcast limits apply to the array size of lists of short patterns, not their text size."""

import re
from string import ascii_letters

import pytest

from needlemill.operators.history import PatternHistory
from needlemill.operators.routing import Routes
from needlemill.queries.catalog import QUERIES
from needlemill.queries.inputs import build_pattern_set_search
from needlemill.sources.tables import SCHEMAS, read_table
from needlemill.streaming import texts, totals
from needlemill.streaming.runner import stream_table
from tests.support import override_limits

N_LISTS = 20
# A list of all ASCII letters takes about 200 bytes as JSON, but over 800 as an array column.
LIMIT_BYTES = 500 * N_LISTS
STREAM_STARTERS = [
    totals.start_bursts,
    totals.start_running_totals,
    texts.start_historic_search,
]
OWN_LIST_QUERIES = [
    "texts_with_match",
    "match_snippets",
    "patterns_within_patterns",
    "shortest_span_with_all_patterns",
    "own_list_totals_in_sql",
    "pattern_set_hit_rates",
]


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    with override_limits(session, broadcast_chars=1, broadcast_bytes=LIMIT_BYTES):
        yield session


@pytest.fixture(scope="module")
def data_dir(spark, odd, tmp_path_factory):
    folder = tmp_path_factory.mktemp("letters")
    for name in ("texts", "pattern_sets", "pattern_edits"):
        read_table(spark, odd.data_dir, name).write.parquet(f"{folder}/{name}.parquet")
    entries = (
        (set_id, letter) for set_id in range(N_LISTS) for letter in ascii_letters
    )
    rows = [(pattern_id, *entry) for pattern_id, entry in enumerate(entries)]
    spark.createDataFrame(rows, SCHEMAS["patterns"]).write.parquet(
        f"{folder}/patterns.parquet"
    )
    return str(folder)


@pytest.fixture
def joins(monkeypatch):
    """Record the join strategies used to attach small pattern lists to texts."""
    join_strategies = set()
    original_attach = Routes.attach_small_lists

    def attach_and_record(routes, blocks):
        joined_df = original_attach(routes, blocks)
        plan = joined_df._jdf.queryExecution().executedPlan().toString()
        join_strategies.update(re.findall(r"(\w+Join) \[set_id#\w+, _salt#", plan))
        return joined_df

    monkeypatch.setattr(Routes, "attach_small_lists", attach_and_record)
    return join_strategies


@pytest.mark.parametrize("start", STREAM_STARTERS)
def test_micro_batches_do_not_broadcast_lists_over_size_limit(
    session, data_dir, joins, tmp_path, start
):
    if start is texts.start_historic_search:
        tables = (
            read_table(session, data_dir, name)
            for name in ("patterns", "pattern_edits")
        )
        search = PatternHistory(*tables)
    else:
        search = build_pattern_set_search(session, data_dir)
    stream_df = stream_table(session, f"{data_dir}/texts.parquet", "texts")
    start(stream_df, search, str(tmp_path)).awaitTermination()
    assert joins == {"SortMergeJoin"}


@pytest.mark.parametrize("name", OWN_LIST_QUERIES)
def test_queries_do_not_broadcast_lists_over_size_limit(session, data_dir, joins, name):
    QUERIES[name](session, data_dir)
    assert joins == {"SortMergeJoin"}
