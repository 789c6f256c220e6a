"""Parse FASTA files: each record is a '>' header line followed by wrapped sequence lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    posexplode,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    substring_index,
    when,
)

from needlemill.plans.joins import prepare_lookup_table
from needlemill.plans.limits import get_limits
from needlemill.plans.ordered import with_preceding_aggregates
from needlemill.plans.partitioning import range_bucket_id
from needlemill.sources.ranges import RANGE_KEY


def parse_sequence_records(pieces: DataFrame) -> DataFrame:
    """Parse line-aligned file pieces into ``(record, seq, text)`` rows with line breaks removed.

    ``record`` is a struct of ``file_name``, ``record_no`` and ``header``. Records are numbered from
    1. Lines before the first header form record 0, which has a null header. One leading byte-order
    mark is dropped.
    """
    text, index = col("text"), col("index")
    without_bom = when(
        col("seq") == 0, regexp_replace(text, r"\A\x{feff}", "")
    ).otherwise(text)
    # Prepend a newline so that the part before a piece's first header has an empty header line.
    parts = split(concat(lit("\n"), without_bom), "\n>")
    parts = pieces.select(*RANGE_KEY, posexplode(parts).alias("index", "part"))
    header = substring_index("part", "\n", 1)

    record_start = when(index > 0, struct("seq", index, header.alias("header")))
    preceding_headers = with_preceding_aggregates(
        parts.groupBy(RANGE_KEY).agg(
            F.max(index).alias("n_headers"), F.max(record_start).alias("last")
        ),
        ["file_name"],
        ["seq"],
        bucket=range_bucket_id(col("seq"), get_limits(pieces.sparkSession).bucket_rows),
        sums={"n_before": col("n_headers")},
        maxima={"continued": col("last")},
    )
    record = struct(
        "file_name",
        (col("n_before") + index).alias("record_no"),
        when(index > 0, header).otherwise(col("continued.header")).alias("header"),
    )
    unwrapped = replace(substr("part", length(header) + 1), lit("\n"))
    joined = parts.join(prepare_lookup_table(preceding_headers.drop("last")), RANGE_KEY)
    return joined.select(record.alias("record"), "seq", unwrapped.alias("text"))
