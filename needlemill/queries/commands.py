"""Queries that run a search or maintenance job on the warehouse and return its stored output."""

from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from needlemill.jobs import search
from needlemill.jobs.build import build_compact, build_from_lists
from needlemill.jobs.daily import DailySearch
from needlemill.jobs.refresh import FileMatches, ListMatches, PatternRegistry
from needlemill.jobs.text_index import TextIndex
from needlemill.operators.patterns import SINGLE_PATTERN, active_entries, apply_edits
from needlemill.plans.partitioning import repartition_if_small
from needlemill.plans.storage import new_work_folder
from needlemill.queries import inputs
from needlemill.queries.inputs import FEED_BATCHES
from needlemill.request_jobs.literal import process_literal_requests
from needlemill.request_jobs.options import validate_requests
from needlemill.request_jobs.queue import run_requests
from needlemill.sources.feeds import split_into_batches
from needlemill.sources.tables import read_table
from needlemill.sources.text_files import decode_files

REPEAT_PROBES = ("CAGCAG", "TATATA")
DNA_ALPHABET = "ACGT"
EXPORT_FORMATS = ("csv", "json", "parquet")
DAYS_PER_STEP = 7
LATER_LISTS = {
    "repeats": ("CCTGCCTGCCTGCCTG", "GGCATGGCATGGCAT"),
    "faults": ("lease lost", "queue full", "retry, retry"),
    "strays": ("NNNNNNNNNNNN", "X*", "\N{COMPASS}"),
}


def validate_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's first option error, or its sources and options with defaults applied."""
    return validate_requests(read_table(spark, data_dir, "search_requests")).select(
        "request_id",
        "error",
        "pattern_source",
        "text_source",
        "algorithm",
        "output_format",
    )


def search_literal_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and matches of each request with inline patterns and text."""
    return process_literal_requests(read_table(spark, data_dir, "search_requests"))


def run_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all queued requests, write a report or error for each and return the outcomes."""
    return run_requests(
        read_table(spark, data_dir, "search_requests"),
        pattern_files=decode_files(read_table(spark, data_dir, "pattern_files")),
        automata=inputs.saved_automata(spark, data_dir),
        text_files=decode_files(read_table(spark, data_dir, "text_files")),
        pieces=read_table(spark, data_dir, "chunks"),
        folder=new_work_folder(spark, "requests"),
    )


def search_and_save_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search each text for its own pattern list and save the dictionaries in the same run."""
    patterns = read_table(spark, data_dir, "patterns")
    folder = new_work_folder(spark, "own-list-search")
    return search.search_and_save(
        inputs.texts(spark, data_dir, "set_id"), patterns, folder
    )


def search_single_pattern_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the DNA texts in single-pattern mode, rejecting those with non-ACGT symbols."""
    sequences = inputs.dna_texts(spark, data_dir)
    folder = new_work_folder(spark, "strict-search")
    return search.search_strictly(
        sequences, REPEAT_PROBES, DNA_ALPHABET, folder, SINGLE_PATTERN
    )


def search_compact_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the probe panel without a completed transition table, load it and search all texts."""
    folder = new_work_folder(spark, "probe-search")
    build_compact(inputs.probes(spark, data_dir), f"{folder}/dictionary")
    return search.search_saved(
        inputs.texts(spark, data_dir), f"{folder}/dictionary", folder
    )


def search_with_built_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a dictionary per pattern list, then search that list's texts, enforcing its alphabet."""
    folder = new_work_folder(spark, "built-search")
    pattern_sets, patterns = (
        read_table(spark, data_dir, name) for name in ("pattern_sets", "patterns")
    )
    build_from_lists(pattern_sets, patterns, f"{folder}/dictionary")
    texts = inputs.texts(spark, data_dir, "set_id")
    return search.search_saved_strictly(texts, f"{folder}/dictionary", folder)


def search_indexed_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all texts, then search for three pattern lists using only the stored index."""
    folder = new_work_folder(spark, "indexed-texts")
    TextIndex.build(repartition_if_small(inputs.texts(spark, data_dir)), folder)
    results = (
        TextIndex.load(spark, folder)
        .search(patterns)
        .select(lit(name).alias("list_name"), "*")
        for name, patterns in LATER_LISTS.items()
    )
    return reduce(DataFrame.union, results)


def search_index_of_current_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge file inserts, updates and deletes into an index, then search it."""
    folder = new_work_folder(spark, "file-index")
    file_changes = read_table(spark, data_dir, "text_files")
    columns = "file_path", "file_id", "modified_at", "text"
    index = TextIndex.build(
        decode_files(file_changes).select(*columns).where("false"), folder
    )
    for batch in split_into_batches(file_changes, "file_id", FEED_BATCHES):
        index.merge(
            decode_files(batch), keys=["file_path"], order=["modified_at", "file_id"]
        )
    patterns = [*REPEAT_PROBES, *chain.from_iterable(LATER_LISTS.values())]
    return TextIndex.load(spark, folder).search(patterns).drop("modified_at")


def export_matches_in_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the motif matches in three formats, then read back and summarize each export."""
    motifs = read_table(spark, data_dir, "motifs")
    folder = new_work_folder(spark, "exports")
    exported = search.export_matches(
        inputs.texts(spark, data_dir), motifs, EXPORT_FORMATS, folder
    )
    return exported.groupBy("format", "pattern").agg(
        count("*").alias("n_matches"),
        count_distinct("doc_id").alias("n_texts"),
        F.sum("position").alias("position_sum"),
    )


def merge_pattern_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the edit feed into the stored pattern table in batches and return the table."""
    registry = PatternRegistry(spark, new_work_folder(spark, "pattern-registry"))
    registry.start(read_table(spark, data_dir, "patterns"))
    for edits in split_into_batches(
        read_table(spark, data_dir, "pattern_edits"), "edit_id", FEED_BATCHES
    ):
        registry.merge_edits(edits)
    return registry.patterns.read().drop("last_edited_at")


def refresh_matches_after_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored matches added or removed by applying the edit feed to the pattern lists."""
    match_store = ListMatches(spark, new_work_folder(spark, "list-matches"))
    texts = inputs.texts(spark, data_dir, "set_id")
    patterns = read_table(spark, data_dir, "patterns")
    match_store.refresh(texts, patterns)
    edited_patterns = apply_edits(
        active_entries(patterns), read_table(spark, data_dir, "pattern_edits")
    )
    return match_store.refresh(texts, edited_patterns.where("active"))


def refresh_matches_for_changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all file changes in batches and return the stored motif matches."""
    motif_search = inputs.build_motif_search(spark, data_dir)
    match_store = FileMatches(
        spark, new_work_folder(spark, "file-matches"), motif_search
    )
    for batch in split_into_batches(
        read_table(spark, data_dir, "text_files"), "file_id", FEED_BATCHES
    ):
        match_store.deliver(batch)
    return match_store.matches.read()


def resume_interrupted_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a daily search after its first week, resume it and return the daily totals."""
    folder = new_work_folder(spark, "daily-search")
    texts = inputs.texts(spark, data_dir, "received_at")
    motif_search = inputs.build_motif_search(spark, data_dir)
    DailySearch(spark, folder).run(texts, motif_search, DAYS_PER_STEP, max_steps=1)
    resumed_job = DailySearch(spark, folder)
    resumed_job.run(texts, motif_search, DAYS_PER_STEP)
    return resumed_job.summary()
