"""Read the search warehouse's Parquet tables with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "motifs": "motif_id bigint, kind string, pattern string",
    "pattern_sets": (
        "set_id bigint, set_name string, alphabet string, algorithm string, precompute boolean"
    ),
    "patterns": "pattern_id bigint, set_id bigint, pattern string",
    "pattern_edits": (
        "edit_id bigint, set_id bigint, pattern string, active boolean, edited_at timestamp_ntz"
    ),
    "pattern_files": "list_id bigint, file_path string, content string",
    "texts": (
        "doc_id bigint, set_id bigint, kind string, origin string, text string, label string, "
        "created_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "text_files": "file_id bigint, file_path string, content binary, modified_at timestamp_ntz",
    "chunks": "stream_id bigint, seq bigint, text string, sent_at timestamp_ntz",
    "saved_automata": "automaton_id bigint, file_path string, body string",
    "automaton_calls": (
        "call_id bigint, automaton_id bigint, op string, state int, symbol string, to_state int, "
        "kind string"
    ),
    "search_requests": (
        "request_id bigint, inline_patterns array<string>, list_id bigint, automaton_id bigint, "
        "text string, file_id bigint, stream_id bigint, algorithm string, alphabet string, "
        "output_format string"
    ),
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or folder), optionally selecting ``columns``."""
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    return df.select(*columns) if columns else df
