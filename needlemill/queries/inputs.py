"""Input helpers shared across queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from needlemill.automata.parsing import parse_readable_automata
from needlemill.automata.writing import DocumentTables
from needlemill.dictionary.export import build_list_documents
from needlemill.dictionary.tables import as_single_list
from needlemill.operators.patterns import patterns_by_set_name
from needlemill.operators.search import PatternSearch
from needlemill.sources.tables import read_table

PROBE_LIST_NAME = "panel"
FEED_BATCHES = 3


def texts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the ``texts`` table as ``(doc_id, *columns, text)``."""
    return read_table(spark, data_dir, "texts", "doc_id", *columns, "text")


def dna_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the DNA texts as ``(doc_id, text)``."""
    return texts(spark, data_dir, "kind").where(col("kind") == "dna").drop("kind")


def dna_motifs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the DNA rows of the ``motifs`` table."""
    return read_table(spark, data_dir, "motifs").where(col("kind") == "dna")


def build_motif_search(spark: SparkSession, data_dir: str) -> PatternSearch:
    """Build a search for the patterns in the ``motifs`` table."""
    return PatternSearch(read_table(spark, data_dir, "motifs"))


def standing_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``(doc_id, position, pattern)`` for every motif match in all texts."""
    return build_motif_search(spark, data_dir).matches(texts(spark, data_dir))


def build_pattern_set_search(spark: SparkSession, data_dir: str) -> PatternSearch:
    """Build a search that matches each text against its pattern set, keyed by ``set_id``."""
    return PatternSearch(read_table(spark, data_dir, "patterns"), by="set_id")


def find_pattern_set_matches(
    spark: SparkSession, data_dir: str, context: int = 0
) -> DataFrame:
    """Match each text against its pattern set; return ``(doc_id, set_id, position, pattern)``."""
    return build_pattern_set_search(spark, data_dir).matches(
        texts(spark, data_dir, "set_id"), context
    )


def probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the probe panel, a pattern set whose size scales with the data."""
    return patterns_by_set_name(
        read_table(spark, data_dir, "patterns"),
        read_table(spark, data_dir, "pattern_sets"),
        PROBE_LIST_NAME,
    )


def build_probe_automaton(spark: SparkSession, data_dir: str) -> DocumentTables:
    """Build one automaton for the probe panel, with numbered states and precomputed transitions."""
    option_exprs = (
        "false AS is_single",
        "CAST(NULL AS STRING) AS alphabet",
        "true AS precompute",
    )
    options = as_single_list(spark.range(0, 1, 1, 1).selectExpr(*option_exprs))
    return build_list_documents(as_single_list(probes(spark, data_dir)), options)


def saved_automata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the saved automata, skipping unreadable ones."""
    return parse_readable_automata(
        read_table(spark, data_dir, "saved_automata", "automaton_id", "body")
    )
