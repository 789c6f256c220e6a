"""Jobs behind the CLI, operating on a single pattern list and a single text of any size."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, collect_set, lit, struct, xxhash64

from needlemill.automata.loading import load_automaton
from needlemill.automata.writing import write_document
from needlemill.dictionary.export import build_list_documents
from needlemill.dictionary.store import (
    extend_dictionary,
    index_dictionary,
    load_dictionary,
)
from needlemill.dictionary.tables import SINGLE_LIST_ID, as_single_list
from needlemill.jobs.build import (
    build_documents,
    build_from_lists,
    validate_lists,
    get_used_entries,
)
from needlemill.jobs.large_automata import traverse_automaton
from needlemill.operators.alphabets import with_first_violation
from needlemill.operators.patterns import MULTI_PATTERN, check_algorithm
from needlemill.operators.pieces import find_in_segments, join_pieces
from needlemill.operators.search import PatternSearch
from needlemill.plans.storage import checkpointed
from needlemill.sinks.formats import check_formats
from needlemill.sinks.reports import REPORT_FORMATS, format_report_files, report_name
from needlemill.sinks.versions import latest_version_path
from needlemill.sources.large_files import load_text_pieces
from needlemill.sources.literals import patterns_from_values
from needlemill.sources.pattern_files import parse_pattern_lines

PROBLEMS = {
    "no_patterns": "At least one pattern is needed",
    "empty_pattern": "Patterns must not be empty",
    "foreign_symbol": "The patterns use symbols outside the alphabet",
}


class LoadedList(NamedTuple):
    """The ``(pattern_id, pattern)`` entries of a pattern list and the alphabet saved with them.

    Attributes:
        is_binding: whether the alphabet is enforced on input texts. For a dictionary, this is true
            only if the alphabet was set explicitly. For a JSON automaton it is always true, because
            the file does not record where its alphabet came from.
    """

    entries: DataFrame
    alphabet: str | None = None
    is_binding: bool = False


@dataclass(frozen=True)
class PatternList:
    """A single pattern list and its options.

    Attributes:
        entries: ``(pattern_id, pattern)`` rows; see :func:`load_list`.
        algorithm: the matching algorithm; 'kmp' uses only the first entry.
        alphabet: the symbols allowed in patterns and texts; unrestricted by default.
        precompute: whether a saved automaton includes the full transition table.
        search: an optional prebuilt search for the entries.
    """

    entries: DataFrame
    algorithm: str = MULTI_PATTERN
    alphabet: str | None = None
    precompute: bool = True
    search: PatternSearch | None = None

    def save(self, folder: str, as_json: bool = False, numbered: bool = False) -> str:
        """Save the list as dictionary tables or a single JSON file and return the path to load.

        Args:
            numbered: also number the states in the tables, as in the JSON output.

        Raises:
            ValueError: if the list is invalid. Any existing dictionary is left unchanged.
        """
        self._checked()
        options_df = self._options()
        entries_df = as_single_list(self.entries)
        if not as_json:
            build_from_lists(
                options_df, entries_df, folder, per_list=False, numbered=numbered
            )
            return folder
        build_documents(options_df, entries_df, folder)
        automata_path = latest_version_path(
            self.entries.sparkSession, f"{folder}/automata"
        )
        return f"{automata_path}/{SINGLE_LIST_ID}.json"

    def save_file(self, path: str) -> None:
        """Save the list as a single JSON file at ``path``.

        Raises:
            ValueError: if the list is invalid. Any existing file is left unchanged.
        """
        validated_df = self._checked()
        options_df = validated_df.select(
            "set_id", "is_single", "alphabet", "precompute"
        )
        used_entries_df = get_used_entries(validated_df, as_single_list(self.entries))
        write_document(build_list_documents(used_entries_df, options_df), path)

    def merge_into(self, folder: str, active: bool = True) -> DataFrame:
        """Upsert the entries into the tables written by :meth:`save`, as active or inactive.

        The dictionary keeps its own options, and its search index is rebuilt and saved.

        Returns:
            The states that changed.

        Raises:
            ValueError: if an entry is empty or has symbols outside an explicit alphabet. The
                dictionary is left unchanged.
        """
        spark = self.entries.sparkSession
        saved_list_df = load_dictionary(spark, folder).lists.where(
            col("set_id") == SINGLE_LIST_ID
        )
        explicit_row = saved_list_df.where("is_explicit").first()
        replace(
            self,
            algorithm=MULTI_PATTERN,
            alphabet=explicit_row and explicit_row.alphabet,
        )._checked()
        now = lit(datetime.now(UTC).replace(tzinfo=None).isoformat()).cast(
            "timestamp_ntz"
        )
        edit_cols = {
            "edit_id": col("pattern_id"),
            "edited_at": now,
            "active": lit(active),
        }
        changed_df = extend_dictionary(
            folder, as_single_list(self.entries).withColumns(edit_cols)
        )
        index_dictionary(spark, folder)
        return changed_df

    def report(
        self, pieces_df: DataFrame, output_format: str = "text", strict: bool = False
    ) -> DataFrame:
        """Search a text given as ``(seq, text)`` pieces and return the report files.

        Args:
            strict: if no explicit alphabet is set, allow only symbols that occur in the patterns.

        Raises:
            ValueError: if the list is invalid or the text has symbols outside the alphabet. Both
                are validated before the search, so a partial report is never produced.
        """
        check_formats([output_format], REPORT_FORMATS)
        validated_df = self._checked()
        search = self.search or PatternSearch(
            get_used_entries(validated_df, as_single_list(self.entries))
        )
        report_col = report_name(lit("report"), lit(output_format)).alias("report")
        segments_df = join_pieces(
            pieces_df.select(report_col, "seq", "text"), "report", search.overlap
        )
        if strict or self.alphabet:
            segments_df = checkpointed(segments_df)
            _require_alphabet(segments_df, validated_df.first()["allowed"])
        reports_df = pieces_df.sparkSession.range(1).select(report_col)
        return format_report_files(reports_df, find_in_segments(segments_df, search))

    def _options(self) -> DataFrame:
        check_algorithm(self.algorithm)
        return self.entries.sparkSession.range(
            SINGLE_LIST_ID, SINGLE_LIST_ID + 1, 1, 1
        ).select(
            col("id").alias("set_id"),
            lit(self.algorithm).alias("algorithm"),
            lit(self.alphabet).cast("string").alias("alphabet"),
            lit(self.precompute).alias("precompute"),
        )

    def _checked(self) -> DataFrame:
        validated_df = validate_lists(self._options(), as_single_list(self.entries))
        if error_code := validated_df.first()["problem"]:
            raise ValueError(PROBLEMS[error_code])
        return validated_df


def load_list(
    spark: SparkSession,
    *,
    patterns: Sequence[str] | None = None,
    patterns_file: str | None = None,
    dictionary: str | None = None,
    automaton_file: str | None = None,
) -> LoadedList:
    """Load a pattern list from exactly one source. Files may be of any size.

    An automaton's patterns are reconstructed by traversing its transitions to the accepting
    states, so changes another tool has made to the accepting flags take effect.

    Raises:
        ValueError: if there is not exactly one source, or the source file cannot be parsed.
    """
    if [patterns, patterns_file, dictionary, automaton_file].count(None) != 3:
        raise ValueError("Patterns must come from exactly one source")
    if patterns is not None:
        return LoadedList(patterns_from_values(spark, patterns))
    if patterns_file is not None:
        _, pieces_df, undecodable_df = load_text_pieces(
            spark, patterns_file, whole_lines=True
        )
        if not undecodable_df.isEmpty():
            raise ValueError(f"{patterns_file} is not UTF-8")
        lines_df = parse_pattern_lines(pieces_df, "file_name")
        return LoadedList(
            lines_df.select(col("line_no").alias("pattern_id"), "pattern")
        )

    entry_cols = xxhash64("pattern").alias("pattern_id"), "pattern"
    if automaton_file is not None:
        states_df, alphabet = traverse_automaton(load_automaton(spark, automaton_file))
        return LoadedList(
            states_df.where(col("pattern") != "").select(*entry_cols), alphabet, True
        )
    tables = load_dictionary(spark, dictionary)
    alphabet = tables.alphabet.agg(array_join(collect_set("symbol"), "")).first()[0]
    is_explicit = tables.lists.where(~col("is_explicit")).isEmpty()
    return LoadedList(
        tables.patterns.where("active").select(*entry_cols), alphabet, is_explicit
    )


def _require_alphabet(segments_df: DataFrame, alphabet: str) -> None:
    validated_df = with_first_violation(
        segments_df.withColumn("alphabet", lit(alphabet))
    )
    violations_df = validated_df.where(col("bad_symbol").isNotNull())
    violation_col = struct(col("start") + col("bad_position"), "bad_symbol")
    if first := violations_df.agg(F.min(violation_col)).first()[0]:
        raise ValueError(
            f"The symbol {first[1]!r} at position {first[0]} is not in the alphabet"
        )
