"""Queries that compute exact or bounded-error match counts and fit models to them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from needlemill.analytics import approximate, association, summaries
from needlemill.analytics.classifier import MatchClassifier
from needlemill.analytics.clustering import cluster_profiles
from needlemill.analytics.enrichment import compute_enrichment
from needlemill.analytics.usage import count_transition_usage
from needlemill.operators.patterns import distinct_patterns
from needlemill.operators.search import PatternSearch
from needlemill.plans.storage import checkpointed, new_work_folder
from needlemill.queries import inputs
from needlemill.queries.matches import find_in_chunks
from needlemill.sinks.tables import store_table
from needlemill.sources.tables import read_table

MARKUP_FRAGMENTS = ("<p", "<p>", "</p>", "<a ", "<script", "<!--")
TOP_TEXTS = 5
MAX_GAP = 20
WINDOW_CHARS = 1_000
FREQUENT_SHARE = 0.0005
FREQUENT_ERROR = 0.0001
GAP_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
SAMPLE_ONE_IN = 10
HOLD_OUT_ONE_IN = 5
N_CLUSTERS = 8


def match_totals_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up motif match totals: overall, by text kind, and by kind and origin."""
    texts = inputs.texts(spark, data_dir, "kind", "origin")
    totals = inputs.build_motif_search(spark, data_dir).text_totals(texts)
    return summaries.rollup_totals(totals, ["kind", "origin"])


def matches_per_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches and matching texts per motif, including motifs with no matches."""
    motifs = read_table(spark, data_dir, "motifs")
    return summaries.compute_pattern_totals(inputs.texts(spark, data_dir), motifs)


def count_all_registered_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches and matching texts per pattern, searching all texts with all sets combined."""
    search = PatternSearch(read_table(spark, data_dir, "patterns"))
    return search.pattern_totals(inputs.texts(spark, data_dir))


def matches_per_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's match count, distinct motif count and most frequent motif."""
    search = inputs.build_motif_search(spark, data_dir)
    return summaries.compute_text_profiles(inputs.texts(spark, data_dir), search)


def texts_with_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the texts that contain at least one pattern from their pattern set."""
    texts = inputs.texts(spark, data_dir, "set_id")
    block_counts = inputs.build_pattern_set_search(spark, data_dir).block_tallies(texts)
    return (
        block_counts.where(col("pattern").isNotNull())
        .select("doc_id", "set_id")
        .distinct()
    )


def texts_without_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the texts that contain no motif, with their lengths."""
    texts = inputs.texts(spark, data_dir).withColumn("n_chars", length("text"))
    totals = inputs.build_motif_search(spark, data_dir).text_totals(texts)
    return totals.where(col("n_matches") == 0).drop("n_matches")


def first_last_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first position, last position and match count of each motif in each text."""
    return inputs.build_motif_search(spark, data_dir).tallies(
        inputs.texts(spark, data_dir)
    )


def top_texts_per_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five texts by match count for each motif."""
    return summaries.rank_top_texts(
        first_last_occurrence(spark, data_dir), "doc_id", TOP_TEXTS
    )


def pattern_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shared text count and Jaccard similarity for each pair of motifs."""
    return association.compute_cooccurrence(
        first_last_occurrence(spark, data_dir), "doc_id"
    )


def nearby_match_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the motif pairs in which one follows the other within twenty symbols."""
    matches = inputs.standing_matches(spark, data_dir)
    return association.count_nearby_pattern_pairs(matches, "doc_id", MAX_GAP)


def pattern_set_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each pattern set's hit rate (fraction of matching texts) and unmatched patterns."""
    return summaries.compute_list_hit_rates(
        inputs.texts(spark, data_dir, "set_id"),
        read_table(spark, data_dir, "patterns"),
        read_table(spark, data_dir, "pattern_sets"),
    )


def transition_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each transition is taken when scanning texts with their set's automaton."""
    patterns = read_table(spark, data_dir, "patterns")
    return count_transition_usage(inputs.texts(spark, data_dir, "set_id"), patterns)


def markup_counts_in_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and first position of six literal markup fragments in each raw web page."""
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", col("html").alias("text")
    )
    return summaries.count_literal_matches(pages, MARKUP_FRAGMENTS)


def match_density_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count motif matches per 1,000-symbol window of each chunked text."""
    chunks = read_table(spark, data_dir, "chunks")
    search = inputs.build_motif_search(spark, data_dir)
    return summaries.compute_window_density(chunks, "stream_id", search, WINDOW_CHARS)


def approx_origins_per_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct origin count per motif using only stored daily sketches."""
    texts = inputs.texts(spark, data_dir, "origin", "received_at")
    block_counts = inputs.build_motif_search(spark, data_dir).block_tallies(texts)
    counts_with_day = block_counts.withColumn("day", col("received_at").cast("date"))
    sketches = approximate.build_daily_sketches(counts_with_day, "origin")
    stored_sketches = store_table(
        sketches, new_work_folder(spark, "origins"), "sketches"
    )
    return approximate.combine_sketches(stored_sketches).withColumnRenamed(
        "n_distinct", "n_origins"
    )


def approx_frequent_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registered patterns with at least 0.05% of all matches, with a 0.01% error bound."""
    search = PatternSearch(read_table(spark, data_dir, "patterns"))
    counts = search.partial_counts(inputs.texts(spark, data_dir))
    return approximate.find_frequent_patterns(counts, FREQUENT_SHARE, FREQUENT_ERROR)


def approx_match_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the gap between consecutive matches of a pattern in chunked texts."""
    return approximate.compute_gap_quantiles(
        find_in_chunks(spark, data_dir), ["stream_id"], GAP_QUANTILES
    )


def estimate_matches_from_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the total match count per text kind from a deterministic 10% sample."""
    texts = inputs.texts(spark, data_dir, "kind")
    search = inputs.build_motif_search(spark, data_dir)
    estimates = approximate.estimate_from_sample(
        texts, search, "doc_id", "kind", SAMPLE_ONE_IN
    )
    return estimates.withColumnRenamed("estimate", "kind_estimate")


def prefilter_candidate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the texts that may contain a panel probe, with no false negatives."""
    probes = inputs.probes(spark, data_dir)
    return approximate.filter_candidate_texts(inputs.texts(spark, data_dir), probes)


def motif_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each DNA motif's enrichment over the count expected from base composition."""
    return compute_enrichment(
        inputs.dna_texts(spark, data_dir), inputs.dna_motifs(spark, data_dir)
    )


def classify_texts_by_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on match counts and curated labels, then predict with the saved and reloaded model.

    Every fifth ``doc_id`` is held out of training and predicted along with the unlabelled texts.
    """
    training_label = when(col("doc_id") % HOLD_OUT_ONE_IN != 0, col("label"))
    texts = inputs.texts(spark, data_dir, "label").withColumn("label", training_label)
    search = inputs.build_motif_search(spark, data_dir)
    match_counts = checkpointed(search.tallies(texts, keep_unmatched=True))
    n_patterns = distinct_patterns(read_table(spark, data_dir, "motifs")).count()
    is_training = col("label").isNotNull()
    folder = new_work_folder(spark, "classifier")
    MatchClassifier.train(match_counts.where(is_training), "doc_id", n_patterns).save(
        folder
    )
    return MatchClassifier.load(spark, folder).predict(
        match_counts.where(~is_training), "doc_id"
    )


def cluster_texts_by_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group texts into eight clusters by motif profile, initialized from the text kinds."""
    match_counts = inputs.build_motif_search(spark, data_dir).tallies(
        inputs.texts(spark, data_dir, "kind")
    )
    return cluster_profiles(match_counts, "doc_id", "kind", N_CLUSTERS)
