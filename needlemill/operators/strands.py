"""Search both DNA strands in a single pass over the stored strand."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, stack

from needlemill.functions.dna import is_dna, reverse_complement, unmask
from needlemill.operators.blocks import passthrough_columns
from needlemill.operators.search import find_matches
from needlemill.plans.joins import hint_join_by_size
from needlemill.plans.storage import checkpointed


def find_on_strands(sequences: DataFrame, patterns: DataFrame) -> DataFrame:
    """Find patterns (``strand`` '+') and their reverse complements ('-'), ignoring sequence case.

    Patterns containing anything but upper-case bases are ignored. ``pattern`` is always the
    original pattern, and ``position`` is the leftmost base of the match in the stored sequence.
    """
    original = col("listed")
    strand_variants = stack(
        lit(2), lit("+"), original, lit("-"), reverse_complement(original)
    )
    probes = checkpointed(
        patterns.select(col("pattern").alias("listed"))
        .where(is_dna(original))
        .distinct()
        .select(original, strand_variants.alias("strand", "pattern"))
    )
    matches = find_matches(sequences.withColumn("text", unmask(col("text"))), probes)
    return matches.join(hint_join_by_size(probes), "pattern").select(
        *passthrough_columns(sequences), "position", original.alias("pattern"), "strand"
    )
