"""Test that incremental updates and their diffs shuffle only a fraction of a dictionary's states."""

import random
from datetime import datetime

from needlemill.dictionary import store
from needlemill.dictionary.tables import (
    TABLE_SCHEMAS,
    build_dictionary,
    find_changed_states,
)
from tests.support import (
    assert_rows_equal,
    collect_rows,
    settings,
    shuffle_records_written,
)


def build_dictionary_from_entries(spark, entries):
    rows = [(*entry, True) for entry in entries]
    return build_dictionary(spark.createDataFrame(rows, TABLE_SCHEMAS["patterns"]))


def create_additions_df(spark, entries):
    rows = [
        (*entry, datetime(2025, 3, 1), edit_id, True)
        for edit_id, entry in enumerate(entries)
    ]
    return spark.createDataFrame(rows, store.EDIT_SCHEMA)


def test_superseded_rows_do_not_add_shuffle_or_corrupt_fail_links(spark, tmp_path):
    rng = random.Random(0)
    folder = f"{tmp_path}/dictionary"
    base_entries = [(1, "".join(rng.choices("ACGT", k=40))) for _ in range(300)] + [
        (2, "xabc")
    ]
    # The fail link of "xabc" changes from the root to "abc" and must stay there once "bc" is added.
    first_batch = [(1, "GATTACAG"), (2, "abc")]
    second_batch = [(1, "CATTAGAC"), (2, "bc")]
    original = build_dictionary_from_entries(spark, base_entries)
    store.save_dictionary(original, folder)
    store.extend_dictionary(folder, create_additions_df(spark, first_batch))
    auto_broadcast_disabled = settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    )
    with auto_broadcast_disabled, shuffle_records_written(
        spark, tmp_path / "log"
    ) as shuffle_counts:
        store.extend_dictionary(folder, create_additions_df(spark, second_batch))
    assert sum(shuffle_counts) < original.states.count() / 2

    with shuffle_records_written(spark, tmp_path / "comparison") as shuffle_counts:
        edited_states = store.read_edited_states(spark, folder)
        updated = store.load_dictionary(spark, folder, edited_states)
        changes = collect_rows(
            find_changed_states(original.narrowed(edited_states), updated)
        )
    assert sum(shuffle_counts) < original.states.count() / 2

    rebuilt = build_dictionary_from_entries(
        spark, base_entries + first_batch + second_batch
    )
    assert_rows_equal(changes, collect_rows(find_changed_states(original, rebuilt)))
    for table_name, df in vars(store.load_dictionary(spark, folder)).items():
        assert_rows_equal(df, collect_rows(getattr(rebuilt, table_name)))
