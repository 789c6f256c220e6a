"""Test that numbering edges by level avoids a global sort of the edge table."""

from needlemill.automata.frontiers import number_edges_by_level
from tests.support import assert_rows_equal, collect_rows, shuffle_records_written

TRANSITION_SCHEMA = "automaton_id long, state long, symbol string, to_state long"
N_STATES, N_SYMBOLS = 40, 200


def test_numbering_shuffles_each_edge_once(spark, tmp_path):
    transitions = [(chr(0x100 + n), n % N_STATES) for n in range(N_SYMBOLS)]
    edges = [
        (7, state, *transition)
        for state in range(N_STATES)
        for transition in transitions
    ]
    roots_df = spark.createDataFrame([(7, 0)], "automaton_id long, state long")
    with shuffle_records_written(spark, tmp_path / "log") as shuffle_counts:
        actual = collect_rows(
            number_edges_by_level(
                spark.createDataFrame(edges[::-1], TRANSITION_SCHEMA), roots_df
            )
        )
    expected_edges = [edge[1:] for edge in edges if edge[1] or edge[3]]
    assert_rows_equal(
        actual,
        [
            (7, n, 2 if edge[0] else 1, *edge)
            for n, edge in enumerate(expected_edges, 1)
        ],
    )
    assert sum(shuffle_counts) < 1.5 * len(edges)
