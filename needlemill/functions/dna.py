"""Expressions for DNA sequences."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace, reverse, translate

BASES = "ACGT"
COMPLEMENTS = "TGCA"


def is_dna(sequence: Column) -> Column:
    """Return whether a string is non-empty and contains only uppercase bases."""
    return sequence.rlike(rf"\A[{BASES}]+\z")


def reverse_complement(sequence: Column) -> Column:
    """Return the reverse complement of a DNA sequence."""
    return reverse(translate(sequence, BASES, COMPLEMENTS))


def unmask(sequence: Column) -> Column:
    """Convert soft-masked (lowercase) bases to uppercase.

    Avoids ``upper``, which expands symbols such as the sharp s into two and would shift positions.
    """
    for base in BASES:
        sequence = replace(sequence, lit(base.lower()), lit(base))
    return sequence
