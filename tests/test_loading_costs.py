"""JSON automaton transitions are shuffled once, with a bounded number of rows per task."""

import json

from needlemill.automata.loading import load_automata
from tests.support import override_limits, task_counts


def test_no_task_sorts_all_transitions(spark, tmp_path):
    transitions = {
        state: dict.fromkeys(map(chr, range(65, 115)), 0) for state in range(200)
    }
    (tmp_path / "1.json").write_text(json.dumps({"dfa": {"transitions": transitions}}))
    shuffle_reads = task_counts(
        spark, tmp_path / "log", "Shuffle Read Metrics", "Total Records Read"
    )
    with override_limits(spark, group_rows=2_000), shuffle_reads as counts:
        loaded = load_automata(spark, f"{tmp_path}/1.json")
    assert loaded.transitions.count() == 10_000
    assert max(counts) < 4_000


def test_no_task_sorts_all_states(spark, tmp_path):
    transitions = {state: {"a": 0} for state in range(10_000)}
    (tmp_path / "1.json").write_text(json.dumps({"dfa": {"transitions": transitions}}))
    shuffle_reads = task_counts(
        spark, tmp_path / "log", "Shuffle Read Metrics", "Total Records Read"
    )
    with override_limits(spark, group_rows=2_000), shuffle_reads as counts:
        loaded = load_automata(spark, f"{tmp_path}/1.json")
    assert loaded.transitions.count() == 10_000
    assert max(counts) < 4_000
