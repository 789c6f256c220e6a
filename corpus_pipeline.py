"""Pipeline that turns raw documents into packed training sequences using ``needlemill.llm``.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the warehouse directory.
Every stage except the last returns the ``documents`` schema and drops any extra columns. Null text
is treated as an empty string, and empty input produces empty output.

Run it as ``spark-submit corpus_pipeline.py WAREHOUSE OUTPUT``, with the library on ``PYTHONPATH``.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from needlemill.llm import queries
from needlemill.llm.frames import deduplicate_by_id
from needlemill.llm.jaccard_join import drop_near_duplicates
from needlemill.llm.mixing import apply_mix
from needlemill.llm.packing import pack_pieces
from needlemill.llm.suffix_dedup import remove_repeated_text
from needlemill.plans.storage import new_work_folder
from needlemill.session import session_builder
from needlemill.sinks.tables import read_stored, store_table
from needlemill.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows scored as toxic. Each row is scored on its own text, regardless of its id."""
    scored = queries.with_toxicity(docs.select(*COLUMNS), sf_dir)
    return scored.where(col("score") < queries.TOXIC_FROM).select(*COLUMNS)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Rows with a null id are dropped, and rows that share an id are deduplicated.
    """
    return drop_near_duplicates(docs.select(*COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that duplicate earlier text, and drop documents left empty as a result.

    Multi-byte characters are never split, and ``n_chars`` is recomputed for modified text. Rows
    with a null id are dropped, and rows that share an id are deduplicated.
    """
    deduplicated = remove_repeated_text(docs.select(*COLUMNS), queries.REPEAT_BYTES)
    is_modified = size("removed") > 0
    n_chars = when(is_modified, length("text")).otherwise(col("n_chars")).cast("long")
    remaining = deduplicated.where(~is_modified | (col("text") != ""))
    return remaining.withColumn("n_chars", n_chars).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the mix plan; upsampled copies keep the original id.

    The input is first deduplicated by id. Documents with a null id or no words are excluded.
    """
    docs = deduplicate_by_id(docs.select(*COLUMNS))
    return apply_mix(docs, queries.mix_plan(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row, including duplicates, and return its pieces with token ids and positions."""
    return pack_pieces(queries.document_pieces(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("jaccard_join", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    folder: str | None = None,
    first_stage: str | None = None,
) -> DataFrame:
    """Run the pipeline stages on ``documents`` and return the packed pieces.

    Each stage's output is written as Parquet to ``<folder>/<stage>`` and read by the next stage.
    ``folder`` defaults to a new directory under ``spark.checkpoint.dir``.

    Args:
        first_stage: the stage from which to resume a previous run in the same folder, for example
            after a failure. Its input is the last complete output of the preceding stage.

    Raises:
        ValueError: if ``first_stage`` is not a known stage name.
        FileNotFoundError: if the preceding stage has no stored output.
    """
    folder = folder or new_work_folder(spark, "corpus")
    stage_names = [name for name, _ in STAGES]
    if start_index := stage_names.index(first_stage or stage_names[0]):
        docs = read_stored(spark, folder, stage_names[start_index - 1])
    else:
        docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[start_index:]:
        docs = store_table(stage(spark, docs, sf_dir), folder, name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "warehouse", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder for the result of each stage")
    parser.add_argument(
        "--first-stage", choices=dict(STAGES), help="take up an earlier run here"
    )
    args = parser.parse_args(argv)
    spark = session_builder("corpus-pipeline").getOrCreate()
    run(spark, args.warehouse, args.output, args.first_stage)
    for name, _ in STAGES:
        print(name, read_stored(spark, args.output, name).count())


if __name__ == "__main__":
    main()
