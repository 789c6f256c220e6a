"""Text and CSV search reports, with matches ordered by end position.

Every report is split into numbered parts of up to ``group_rows`` lines to bound per-task memory.
File names include the part count: a short ``17.csv`` is ``17.part-00001-of-00001.csv``. Each CSV
part has a header, and the last text part ends with the total match count.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import csv
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    format_string,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    when,
)

from needlemill.functions.strings import quote_csv_field, fill_template
from needlemill.operators.positions import number_matches
from needlemill.plans.joins import prepare_lookup_table
from needlemill.plans.limits import get_limits
from needlemill.plans.ordered import with_row_number
from needlemill.plans.partitioning import range_bucket_id
from needlemill.plans.storage import checkpointed
from needlemill.sources.folders import read_folder

REPORT_FORMATS = ("text", "csv")

# Report line templates.
MATCH_LINE = "Pattern '{}' found at position {}\n"
TOTAL_LINES = "\nTotal matches found: {}\n"
CSV_HEADER = "position,pattern\n"
CSV_RECORD = "{},{}\n"

_PART_LABEL = r"\.part-(\d+)-of-\d+(?=\.\w+\z)"
_FOOTER_POSITION = 2**62


def report_name(stem: Column, output_format: Column) -> Column:
    """Return the report name: ``<stem>.csv`` or ``<stem>.txt``."""
    return concat(
        stem.cast("string"), when(output_format == "csv", ".csv").otherwise(".txt")
    )


def format_report_files(reports: DataFrame, matches: DataFrame) -> DataFrame:
    """Format reports as ``(file_name, content, part)`` rows.

    Args:
        reports: the :func:`report_name` of every ``report``, including those with no matches.
        matches: ``(report, position, pattern)``.
    """
    # Each report gets a footer row that sorts last. It ensures that reports with no matches are
    # still written, and its row number gives the total match count.
    footers = reports.select(
        "report", lit(_FOOTER_POSITION).alias("position"), lit("").alias("pattern")
    )
    entries = number_matches(
        matches.select(*footers.columns).unionByName(footers), ["report"]
    )

    is_csv = col("report").endswith(".csv")
    match_no = col("match_no")
    pattern = col("pattern")
    line = (
        when(
            pattern == "",
            when(is_csv, "").otherwise(fill_template(TOTAL_LINES, match_no - 1)),
        )
        .when(
            is_csv, fill_template(CSV_RECORD, col("position"), quote_csv_field(pattern))
        )
        .otherwise(fill_template(MATCH_LINE, pattern, col("position")))
    )
    part = (
        range_bucket_id(match_no - 1, get_limits(matches.sparkSession).group_rows) + 1
    )
    lines = sort_array(collect_list(struct(match_no, line.alias("line"))))["line"]
    content = concat_ws("", when(is_csv, CSV_HEADER), lines).alias("content")
    parts = checkpointed(entries.groupBy("report", part.alias("part")).agg(content))
    counts = (
        parts.where("part > 1").groupBy("report").agg(F.max("part").alias("n_parts"))
    )
    file_name = _part_name(col("part"), coalesce("n_parts", lit(1)))
    return parts.join(prepare_lookup_table(counts), "report", "left").select(
        file_name, "content", "part"
    )


def to_report_fragments(files: DataFrame) -> DataFrame:
    """Return one report's ``(part, content)`` for concatenation, without repeated CSV headers."""
    content = col("content")
    repeats_header = col("file_name").endswith(".csv") & (col("part") > 1)
    body = when(repeats_header, substr(content, lit(len(CSV_HEADER) + 1))).otherwise(
        content
    )
    return files.select("part", body.alias("content"))


def format_error_files(failures: DataFrame) -> DataFrame:
    """Format ``(report, reason)`` rows as single-part error reports for failed searches."""
    prefix = when(col("report").endswith(".csv"), "error\n").otherwise("Error: ")
    content = concat(prefix, "reason", lit("\n"))
    part = lit(1)
    return failures.select(
        _part_name(part, part), content.alias("content"), part.alias("part")
    )


def read_text_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of text reports as ``(report, line_no, line)``; assumes one-line patterns."""
    content = col("content").cast("string")
    files = read_folder(spark, folder).withColumn("lines", split(content, "\n"))
    lines = posexplode(F.slice("lines", 1, size("lines") - 1)).alias("index", "line")
    return _with_report_row_number(files.select("file_name", lines), "line_no", "line")


def read_csv_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of CSV reports as ``(report, row_no, position, pattern)``, in file order."""
    schema = "position bigint, pattern string, file_name string, index bigint"
    records = read_folder(spark, folder).mapInArrow(_parse_csv, schema)
    return _with_report_row_number(records, "row_no", "position", "pattern")


def _part_name(part: Column, n_parts: Column) -> Column:
    suffix = format_string(".part-%05d-of-%05d$0", part, n_parts)
    return regexp_replace("report", lit(r"\.\w+\z"), suffix).alias("file_name")


def _with_report_row_number(df: DataFrame, number: str, *value_cols: str) -> DataFrame:
    """Add a row number per report, ordered by part and by ``index`` within each part file."""
    with_part = df.select(
        regexp_replace("file_name", _PART_LABEL, "").alias("report"),
        regexp_extract("file_name", _PART_LABEL, 1).cast("long").alias("part"),
        "index",
        *value_cols,
    )
    numbered = with_row_number(
        with_part, ["report"], ["part", "index"], number, bucket=col("part")
    )
    return numbered.select("report", number, *value_cols)


def _parse_csv(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parse_opts = csv.ParseOptions(newlines_in_values=True)
    convert_opts = csv.ConvertOptions(
        column_types={"position": pa.int64(), "pattern": pa.string()}
    )
    for batch in files:
        tables = []
        for name, content in zip(batch["file_name"], batch["content"]):
            read_opts = csv.ReadOptions(
                use_threads=False, block_size=len(content.as_buffer())
            )
            records = csv.read_csv(
                pa.BufferReader(content.as_buffer()),
                read_opts,
                parse_opts,
                convert_opts,
            )
            records = records.append_column("file_name", pa.repeat(name, len(records)))
            tables.append(
                records.append_column(
                    "index", pa.array(range(len(records)), pa.int64())
                )
            )
        yield from pa.concat_tables(tables).combine_chunks().to_batches()
