"""Tests for the bucketing of dictionaries published to the catalog."""

import pytest
from pyspark.sql.functions import input_file_name

from needlemill.dictionary import catalog
from needlemill.dictionary.tables import build_dictionary
from tests.support import assert_rows_equal, override_limits


@pytest.fixture(scope="module")
def dictionary(spark):
    schema = "set_id long, pattern string, active boolean"
    return build_dictionary(spark.createDataFrame([(1, "abcdefg", True)], schema))


def test_buckets_scale_with_size_and_colocate_transitions_by_state(
    spark, dictionary, tmp_path
):
    with override_limits(spark, group_rows=3):
        published = catalog.CatalogDictionary.publish(
            dictionary, "sized", str(tmp_path)
        )
    assert published.n_buckets == 5
    state_files_df = published.table("transitions").select("state", input_file_name())
    assert len(set(state_files_df.collect())) == 8


def test_transitions_bucketed_by_symbol_can_be_attached(
    spark, dictionary, tmp_path, monkeypatch
):
    bucket_keys = catalog._bucket_keys(dictionary.layout, by_state=False)
    with monkeypatch.context() as legacy_patch:
        legacy_patch.setattr(catalog, "BY_STATE", "")
        legacy_patch.setattr(catalog, "_bucket_keys", lambda *_: bucket_keys)
        catalog.CatalogDictionary.publish(dictionary, "by_symbol", str(tmp_path), 3)
    attached = catalog.CatalogDictionary.attach(spark, "by_symbol_again", str(tmp_path))
    source_df = dictionary.transitions
    assert_rows_equal(
        attached.answers(source_df).select(source_df.columns), source_df.collect()
    )
