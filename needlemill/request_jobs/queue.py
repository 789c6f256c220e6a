"""Process a queue of search requests with any pattern source, text source and report format."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    posexplode,
    replace,
    sha2,
    to_json,
    when,
)

from needlemill.automata.tables import pattern_table
from needlemill.functions.strings import symbols_outside_alphabet, is_filled
from needlemill.operators.blocks import split_blocks
from needlemill.operators.patterns import (
    check_options,
    describe_lists,
    used_symbols,
    warn_of_ignored_patterns,
)
from needlemill.operators.pieces import join_pieces
from needlemill.operators.search import PatternSearch
from needlemill.plans.concurrency import run_concurrently
from needlemill.plans.joins import hint_join_by_size, prepare_lookup_table
from needlemill.plans.limits import get_limits
from needlemill.plans.storage import checkpointed
from needlemill.request_jobs.matching import (
    file_segments,
    literal_segments,
    match_requests,
    source_key,
)
from needlemill.request_jobs.options import validate_requests
from needlemill.sinks.files import store_files
from needlemill.sinks.reports import (
    format_error_files,
    format_report_files,
    report_name,
)
from needlemill.sinks.tables import store_table
from needlemill.sources.pattern_files import parse_pattern_lines
from needlemill.sources.text_files import OK, UNDECODABLE, filter_decodable


def run_requests(
    requests: DataFrame,
    pattern_files: DataFrame,
    automata: DataFrame,
    text_files: DataFrame,
    pieces: DataFrame,
    folder: str,
    derive_alphabets: bool = True,
) -> DataFrame:
    """Write a report or error file per request to ``<folder>/reports``, in the requested format.

    Also writes the tables ``matches`` and ``outcomes``. Request statuses, in order of precedence:

    * ``invalid_<error>``: see :func:`~needlemill.request_jobs.options.validate_requests`
    * ``unreadable_patterns``: the pattern file or automaton is unknown or cannot be read
    * ``no_patterns``, ``empty_pattern``, ``foreign_pattern_symbol``
    * ``missing_text``, ``undecodable_text``, ``foreign_text_symbol``
    * ``ok``

    Args:
        pattern_files: decoded pattern files, keyed by ``list_id``.
        automata: parsed, readable automata, keyed by ``automaton_id``. All their patterns are used
            and any symbol is allowed, regardless of the request's algorithm and alphabet.
        text_files: decoded text files, keyed by ``file_id``.
        pieces: ``(stream_id, seq, text)`` chunks of the piped texts. Gaps in ``seq`` are ignored.
        derive_alphabets: whether a request without an alphabet allows only its patterns' symbols.

    Returns:
        ``(request_id, status, report, n_matches)``; the count is null unless the status is ok.
    """
    spark = requests.sparkSession
    commands = _as_commands(requests)
    automata = checkpointed(automata.drop("edges", "pattern_map"))
    entries = checkpointed(_build_pattern_entries(commands, pattern_files, automata))
    known_keys = _known_list_keys(pattern_files, automata)
    prevalidated = checkpointed(
        _validate_patterns(commands, entries, known_keys, derive_alphabets)
    )
    warn_of_ignored_patterns(prevalidated.where("warned").count())

    pending = prevalidated.where(col("status").isNull())
    search = _prepare_search(pending, entries)
    segments = _segments(pending, requests, text_files, pieces, search.overlap)
    validated = checkpointed(
        _validate_texts(prevalidated, segments, text_files, pieces)
    )

    is_ok = col("status") == OK
    accepted = validated.where(is_ok).drop("status")
    matches = store_table(match_requests(accepted, search, segments), folder, "matches")
    failures = validated.where(~is_ok).withColumnRenamed("status", "reason")
    report_files = format_report_files(accepted, matches).unionByName(
        format_error_files(failures)
    )
    n_matches = when(is_ok, coalesce("count", lit(0)))
    outcomes = validated.join(
        matches.groupBy("request_id").count(), "request_id", "left"
    ).select("request_id", "status", "report", n_matches.alias("n_matches"))
    return run_concurrently(
        spark,
        partial(store_table, outcomes, folder, "outcomes"),
        partial(store_files, report_files, folder, "reports"),
    )[0]


def _as_commands(requests: DataFrame) -> DataFrame:
    """Validate options and add report names and join keys. Identical inline lists share a key."""
    df = requests.withColumn(
        "report", report_name(col("request_id"), col("output_format"))
    )
    return validate_requests(df).withColumns(
        {
            "list_key": _key_by_source(
                "pattern_source",
                inline=sha2(to_json("inline_patterns"), 256),
                file="list_id",
                automaton="automaton_id",
            ),
            "text_key": _key_by_source(
                "text_source", literal="request_id", file="file_id", pipe="stream_id"
            ),
        }
    )


def _key_by_source(source_col: str, **id_cols: Column | str) -> Column:
    keys = (
        when(col(source_col) == source, source_key(source, id_col))
        for source, id_col in id_cols.items()
    )
    return coalesce(*keys)


def _build_pattern_entries(
    commands: DataFrame, pattern_files: DataFrame, automata: DataFrame
) -> DataFrame:
    """Return ``(list_key, pattern_id, pattern)`` for inline, file and automaton pattern lists."""
    inline_entries = (
        commands.where(col("pattern_source") == "inline")
        .select("list_key", "inline_patterns")
        .distinct()
        .select(
            "list_key", posexplode("inline_patterns").alias("pattern_id", "pattern")
        )
    )
    file_entries = parse_pattern_lines(pattern_files, "list_id").select(
        source_key("file", "list_id"), "line_no", "pattern"
    )
    automaton_entries = pattern_table(automata).select(
        source_key("automaton", "automaton_id"), lit(0), "pattern"
    )
    return inline_entries.union(file_entries).union(automaton_entries)


def _known_list_keys(pattern_files: DataFrame, automata: DataFrame) -> DataFrame:
    file_keys = filter_decodable(pattern_files, "list_id").select(
        source_key("file", "list_id")
    )
    keys = file_keys.union(automata.select(source_key("automaton", "automaton_id")))
    return keys.toDF("list_key").withColumn("is_known", lit(True))


def _validate_patterns(
    commands: DataFrame,
    entries: DataFrame,
    known_keys: DataFrame,
    derive_alphabets: bool,
) -> DataFrame:
    """Set ``status`` for commands with invalid options or patterns; leave it null otherwise."""
    list_stats = describe_lists(entries, "list_key").join(
        known_keys, "list_key", "full"
    )
    uses_options = col("pattern_source") != "automaton"
    options = {
        name: when(uses_options, col(name)) for name in ("algorithm", "alphabet")
    }
    validated = check_options(
        commands.withColumns(options).join(
            prepare_lookup_table(list_stats), "list_key", "left"
        )
    )
    status = coalesce(
        concat(lit("invalid_"), "error"),
        when(
            col("is_known").isNull() & col("n_entries").isNull(), "unreadable_patterns"
        ),
        replace("problem", lit("foreign_symbol"), lit("foreign_pattern_symbol")),
    )
    enforces_alphabet = is_filled(col("alphabet")) | (
        uses_options & lit(derive_alphabets)
    )
    return validated.select(
        "request_id",
        "report",
        status.alias("status"),
        "warned",
        concat_ws(":", "list_key", when(col("is_single"), "first")).alias("list_key"),
        when(col("is_single"), col("first_pattern")).alias("single_pattern"),
        when(enforces_alphabet, col("allowed")).alias("allowed"),
        "text_source",
        "text_key",
    )


def _prepare_search(commands: DataFrame, entries: DataFrame) -> PatternSearch:
    """Build a search over the requested lists. First-pattern-only searches use separate keys."""
    requested_lists = commands.select("list_key", "single_pattern").distinct()
    full_lists = entries.join(requested_lists, "list_key", "left_semi").select(
        "list_key", "pattern"
    )
    return PatternSearch(checkpointed(full_lists.union(requested_lists)), by="list_key")


def _segments(
    commands: DataFrame,
    requests: DataFrame,
    text_files: DataFrame,
    pieces: DataFrame,
    overlap: int,
) -> DataFrame:
    """Union the segments of all sources. Only requested pipes are reassembled and checkpointed."""
    pipe_keys = (
        commands.where(col("text_source") == "pipe").select("text_key").distinct()
    )
    keyed_pieces = pieces.select(
        source_key("pipe", "stream_id").alias("text_key"), "seq", "text"
    )
    requested_pieces = keyed_pieces.join(
        prepare_lookup_table(pipe_keys), "text_key", "left_semi"
    )
    full_texts = literal_segments(requests).unionByName(file_segments(text_files))
    return full_texts.unionByName(
        checkpointed(join_pieces(requested_pieces, "text_key", overlap))
    )


def _validate_texts(
    commands: DataFrame, segments: DataFrame, text_files: DataFrame, pieces: DataFrame
) -> DataFrame:
    """Validate the texts and set the final ``status`` of every command.

    Each text's symbols are aggregated once, and only if an alphabet check needs them.
    """
    files = text_files.select(
        source_key("file", "file_id").alias("text_key"),
        col("status").alias("text_status"),
    )
    pipes = (
        pieces.select("stream_id")
        .distinct()
        .select(source_key("pipe", "stream_id"), lit(OK))
    )
    with_alphabet = commands.where(col("status").isNull() & col("allowed").isNotNull())
    to_scan = segments.join(
        hint_join_by_size(with_alphabet.select("text_key")), "text_key", "left_semi"
    )
    blocks = split_blocks(
        to_scan, get_limits(segments.sparkSession).short_block_chars
    ).rows
    texts = files.union(pipes).join(
        used_symbols(blocks, "text_key", "text"), "text_key", "full"
    )
    has_text = (col("text_source") == "literal") | col("text_status").eqNullSafe(OK)
    status = (
        when(col("status").isNotNull(), col("status"))
        .when(col("text_status") == UNDECODABLE, "undecodable_text")
        .when(~has_text, "missing_text")
        .when(
            symbols_outside_alphabet(col("symbols"), col("allowed")) != "",
            "foreign_text_symbol",
        )
        .otherwise(OK)
    )
    return commands.join(prepare_lookup_table(texts), "text_key", "left").select(
        "request_id", status.alias("status"), "report", "list_key", "text_key"
    )
