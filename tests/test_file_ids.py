"""Test file ID derivation, which runs for every value in a file and must be fast for any name."""

from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, xxhash64

from needlemill.sources.folders import file_id
from tests.support import assert_rows_equal, task_counts

FILE_IDS_BY_NAME = {"0.json": 0, "17.json": 17, "-3.json": -3}
OTHERS = [
    "panel.json",
    "07.json",
    "-0.json",
    "1.2.json",
    "a/1.json",
    "1.txt",
    "9" * 20 + ".json",
]


def test_file_id_parses_canonical_integers_and_hashes_other_names(spark):
    names_df = spark.createDataFrame(
        [(name,) for name in [*FILE_IDS_BY_NAME, *OTHERS]], "file_name string"
    )
    hashes = names_df.select("file_name", xxhash64("file_name")).collect()
    expected = [
        (name, FILE_IDS_BY_NAME.get(name, name_hash)) for name, name_hash in hashes
    ]
    assert_rows_equal(names_df.select("file_name", file_id("json")), expected)


def test_numeric_and_non_numeric_names_have_similar_cpu_cost(spark, tmp_path):
    def measure_cpu_time(template, label):
        names_df = spark.range(1_000_000).select(
            format_string(template, "id").alias("file_name")
        )
        names_df.write.parquet(f"{tmp_path}/{label}-names")
        with task_counts(
            spark, tmp_path / label, None, "Executor CPU Time"
        ) as cpu_times:
            spark.read.parquet(f"{tmp_path}/{label}-names").agg(
                F.max(file_id("json"))
            ).collect()
        return sum(cpu_times)

    assert 3 * measure_cpu_time("%d.json", "numbers") > measure_cpu_time(
        "n%d.json", "words"
    )
