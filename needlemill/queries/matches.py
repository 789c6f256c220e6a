"""Queries that return matches or text spans derived from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count

from needlemill.operators import selection, spans
from needlemill.operators.anchors import find_by_rarest_anchors
from needlemill.operators.patterns import distinct_patterns
from needlemill.operators.pieces import find_in_pieces, number_pieces
from needlemill.operators.positions import number_matches, with_line_and_column
from needlemill.operators.search import PatternSearch, find_literal, find_matches
from needlemill.operators.strands import find_on_strands
from needlemill.plans.joins import hint_join_by_size
from needlemill.queries import inputs
from needlemill.sources.literals import patterns_from_values
from needlemill.sources.tables import read_table
from needlemill.sources.text_files import filter_decodable, decode_files
from needlemill.sql import match_table, register_list

SELF_OVERLAPPING_PATTERN = "TATATA"
COMMON_FRAGMENTS = ("the", "tion", "ing", "an")
TURN_PATTERNS = ("the", "he", "tion", "enen", ".D", ".Th")
REPEAT_UNITS = ("TA", "CAG", "CCTG", "Q")
MIN_COPIES = 5
SNIPPET_CONTEXT = 20

MATCHES_WITH_MOTIF_IDS = """
WITH listed AS (SELECT pattern, min(motif_id) AS motif_id FROM {motifs} GROUP BY pattern)
SELECT searched.doc_id, searched.origin, found.position, found.pattern, listed.motif_id
FROM {texts} AS searched
JOIN LATERAL find_all_matches(searched.text) AS found
JOIN listed ON listed.pattern = found.pattern
"""
MATCHES_OF_A_TABLE = """
SELECT id AS doc_id, position, pattern
FROM find_probes_in(TABLE(SELECT doc_id, text FROM {texts}))
"""
OWN_LIST_TOTALS = """
SELECT searched.set_id, searched.origin, pattern,
    count(*) AS n_matches, count(DISTINCT searched.doc_id) AS n_texts
FROM {matches}
GROUP BY ALL
"""


def find_one_overlapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every occurrence of a single self-overlapping pattern in all texts."""
    return find_literal(inputs.texts(spark, data_dir), SELF_OVERLAPPING_PATTERN).drop(
        "pattern"
    )


def find_all_motifs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all motif matches, numbered within each text in report order."""
    return number_matches(inputs.standing_matches(spark, data_dir), ["doc_id"])


def find_matches_in_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all motif matches with their origin and motif ID, using a single SQL statement."""
    motifs, texts = (read_table(spark, data_dir, name) for name in ("motifs", "texts"))
    register_list(spark, motifs)
    return spark.sql(MATCHES_WITH_MOTIF_IDS, motifs=motifs, texts=texts)


def find_matches_by_table_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all probe panel matches by passing the texts table to an Arrow UDTF."""
    register_list(spark, inputs.probes(spark, data_dir), "find_probes")
    return spark.sql(MATCHES_OF_A_TABLE, texts=read_table(spark, data_dir, "texts"))


def own_list_totals_in_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches and matching texts per pattern set, origin and pattern, using SQL."""
    texts = inputs.texts(spark, data_dir, "set_id", "origin")
    matches = match_table(
        texts, "text", inputs.build_pattern_set_search(spark, data_dir)
    )
    return spark.sql(OWN_LIST_TOTALS, matches=matches)


def find_fragments_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every occurrence of a few high-frequency inline patterns in the documents."""
    documents = read_table(spark, data_dir, "documents", "doc_id", "text")
    return find_matches(documents, COMMON_FRAGMENTS)


def passages_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact matches of each benchmark passage in the documents."""
    passages = read_table(spark, data_dir, "benchmark").withColumnRenamed(
        "text", "pattern"
    )
    matches = find_matches(
        read_table(spark, data_dir, "documents", "doc_id", "text"), passages
    )
    return matches.join(hint_join_by_size(passages), "pattern").select(
        "doc_id", "item_id", "position"
    )


def find_probes_by_rarest_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all probe panel matches by joining on the n-grams that are rarest in the texts."""
    return find_by_rarest_anchors(
        inputs.texts(spark, data_dir), inputs.probes(spark, data_dir)
    )


def find_in_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find motif matches in chunked texts, with positions relative to the full text."""
    chunks = read_table(spark, data_dir, "chunks")
    search = inputs.build_motif_search(spark, data_dir)
    return find_in_pieces(chunks, "stream_id", search).drop("crosses_pieces")


def matches_across_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches in full conversations, flagging those that cross a turn boundary."""
    turns = read_table(spark, data_dir, "conversations", "conv_id", "turn", "text")
    chunks = number_pieces(turns.dropna().distinct(), "conv_id", ["turn", "text"])
    search = PatternSearch(patterns_from_values(spark, TURN_PATTERNS))
    return find_in_pieces(chunks, "conv_id", search).select(
        "conv_id", "position", "pattern", col("crosses_pieces").alias("crosses_turns")
    )


def longest_match_per_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longest motif match at each end position."""
    return selection.keep_longest_per_end(
        inputs.standing_matches(spark, data_dir), ["doc_id"]
    )


def leftmost_longest_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-overlapping leftmost-longest motif matches for tagging or replacement."""
    search = inputs.build_motif_search(spark, data_dir)
    matches = search.matches(inputs.texts(spark, data_dir))
    return selection.select_leftmost_longest(matches, ["doc_id"], search.longest)


def whole_word_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find whole-word motif matches."""
    search = inputs.build_motif_search(spark, data_dir)
    return selection.find_whole_word_matches(inputs.texts(spark, data_dir), search)


def match_snippets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match of a text's pattern set with its surrounding context."""
    return inputs.find_pattern_set_matches(spark, data_dir, SNIPPET_CONTEXT).select(
        "doc_id",
        "position",
        "pattern",
        concat("before", "pattern", "after").alias("snippet"),
    )


def match_line_and_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find motif matches in ingested files, with their line and column numbers."""
    files = filter_decodable(
        decode_files(read_table(spark, data_dir, "text_files")), "file_id"
    )
    matches = inputs.build_motif_search(spark, data_dir).matches(files)
    return with_line_and_column(matches, files, ["file_id"])


def find_on_both_strands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the DNA motifs and their reverse complements in the DNA texts."""
    return find_on_strands(
        inputs.dna_texts(spark, data_dir), inputs.dna_motifs(spark, data_dir)
    )


def covered_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge motif matches in chunked texts into maximal spans."""
    merged_spans = spans.covered_spans(find_in_chunks(spark, data_dir), ["stream_id"])
    return merged_spans.withColumnsRenamed(
        {"start": "start_position", "end": "end_position"}
    )


def highlight_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every text with the spans matched by its pattern set wrapped in double brackets."""
    matches = inputs.find_pattern_set_matches(spark, data_dir)
    return spans.highlight(inputs.texts(spark, data_dir), matches, "doc_id")


def tandem_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tandem repeats with at least five copies of a short unit in chunked sequences."""
    chunks = read_table(spark, data_dir, "chunks")
    return spans.find_tandem_repeats(chunks, "stream_id", REPEAT_UNITS, MIN_COPIES)


def shortest_span_with_all_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each text's shortest span containing every pattern in its set, if one exists."""
    patterns = distinct_patterns(read_table(spark, data_dir, "patterns"), "set_id")
    set_sizes = patterns.groupBy("set_id").agg(count("*").alias("n_patterns"))
    return spans.find_shortest_spans(
        inputs.find_pattern_set_matches(spark, data_dir), "doc_id", set_sizes, "set_id"
    )
