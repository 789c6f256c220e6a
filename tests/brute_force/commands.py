from tests.brute_force.automata import patterns_of, readable
from tests.brute_force.basics import (
    first_outside_alphabet,
    group_by_key,
    pattern_lines,
    search,
    starts,
)
from tests.brute_force.dictionaries import validate_pattern_list

LATER_LISTS = {
    "repeats": ["CCTG" * 4, "GGCAT" * 3],
    "faults": ["lease lost", "queue full", "retry, retry"],
    "strays": ["N" * 12, "X*", "\U0001f9ed"],
}


def option_error(request):
    sources = [request.inline_patterns, request.list_id, request.automaton_id]
    errors = {
        "pattern_source": sources.count(None) != 2,
        "no_patterns": request.inline_patterns == [],
        "text_source": request.text is not None and request.file_id is not None,
        "algorithm": request.algorithm not in (None, "kmp", "aho-corasick"),
        "output_format": request.output_format not in (None, "csv", "text"),
    }
    return next((name for name, failed in errors.items() if failed), None)


def validate_search_requests(warehouse):
    for row in warehouse.search_requests:
        if error := option_error(row):
            yield row.request_id, error, None, None, None, None
            continue
        pattern_source = (
            "inline"
            if row.inline_patterns
            else "automaton" if row.list_id is None else "file"
        )
        text_source = (
            "literal"
            if row.text is not None
            else "pipe" if row.file_id is None else "file"
        )
        options = row.algorithm or "aho-corasick", row.output_format or "text"
        yield row.request_id, None, pattern_source, text_source, *options


def search_literal_requests(warehouse):
    for row in warehouse.search_requests:
        if row.inline_patterns is not None and row.text is not None:
            error, patterns, alphabet = validate_pattern_list(
                row.inline_patterns, row.algorithm, row.alphabet
            )
            if error:
                yield row.request_id, error.replace(
                    "foreign_", "foreign_pattern_"
                ), None
            elif first_outside_alphabet(row.text, alphabet):
                yield row.request_id, "foreign_text_symbol", None
            else:
                yield row.request_id, "ok", search(row.text, patterns)


def expected_response(warehouse, request):
    """Return ``(status, matches)`` for a queued request; matches is None unless status is ok."""
    if error := option_error(request):
        return f"invalid_{error}", None
    entries = request.inline_patterns
    options = (request.algorithm, request.alphabet)
    for row in warehouse.pattern_files:
        if row.list_id == request.list_id and row.content is not None:
            entries = [pattern for _, pattern in pattern_lines(row.content)]
    if automaton := readable(warehouse).get(request.automaton_id):
        entries = patterns_of(automaton)
        options = (None, None)
    if entries is None:
        return "unreadable_patterns", None
    pattern_error, patterns, alphabet = validate_pattern_list(entries, *options)
    if pattern_error:
        return pattern_error.replace("foreign_", "foreign_pattern_"), None

    text = request.text
    if request.file_id is not None:
        text = warehouse.files.get(request.file_id)
    elif text is None:
        text = warehouse.streams.get(request.stream_id)
    if text is None:
        has_content = any(
            row.file_id == request.file_id and row.content
            for row in warehouse.text_files
        )
        return "undecodable_text" if has_content else "missing_text", None
    if not automaton and first_outside_alphabet(text, alphabet):
        return "foreign_text_symbol", None
    return "ok", search(text, patterns)


def run_search_requests(warehouse):
    for row in warehouse.search_requests:
        status, matches = expected_response(warehouse, row)
        report_name = (
            f"{row.request_id}.{'csv' if row.output_format == 'csv' else 'txt'}"
        )
        yield row.request_id, status, report_name, (
            None if matches is None else len(matches)
        )


def search_and_save_dictionaries(warehouse):
    return [
        (row.doc_id, row.set_id, *match)
        for row, matches in warehouse.own_matches
        for match in matches
    ]


def search_single_pattern_strict(warehouse):
    for row in warehouse.texts:
        if row.kind == "dna" and (
            violation := first_outside_alphabet(row.text, "ACGT")
        ):
            yield row.doc_id, "refused", *violation, None
        elif row.kind == "dna":
            yield row.doc_id, "ok", None, None, starts(row.text, "CAGCAG")


def search_compact_dictionary(warehouse):
    return [
        (row.doc_id, *match)
        for row in warehouse.texts
        for match in search(row.text, warehouse.probes)
    ]


def search_indexed_texts(warehouse):
    return [
        (name, row.doc_id, *match)
        for name, patterns in LATER_LISTS.items()
        for row in warehouse.texts
        for match in search(row.text, patterns)
    ]


def search_index_of_current_files(warehouse):
    patterns = sum(LATER_LISTS.values(), ["CAGCAG", "TATATA"])
    versions_by_path = group_by_key(
        (row.file_path, (row.modified_at, row.file_id)) for row in warehouse.text_files
    )
    for path, versions in versions_by_path.items():
        _, file_id = max(versions)
        yield from (
            (path, file_id, *match)
            for match in search(warehouse.files[file_id], patterns)
        )


def export_matches_in_formats(warehouse):
    matches_by_pattern = group_by_key(
        (pattern, (row.doc_id, start))
        for row, matches in warehouse.standing_matches
        for start, pattern in matches
    )
    return [
        (
            file_format,
            pattern,
            len(matches),
            len(dict(matches)),
            sum(start for _, start in matches),
        )
        for file_format in ("csv", "json", "parquet")
        for pattern, matches in matches_by_pattern.items()
    ]


def merge_pattern_edits(warehouse):
    existing_keys = {
        (set_id, pattern)
        for set_id, patterns in warehouse.lists.items()
        for pattern in patterns
    }
    yield from (
        (*key, True, None, False) for key in existing_keys - set(warehouse.edits)
    )
    for key, edits in warehouse.edits.items():
        yield *key, edits[-1].active, edits[-1].edit_id, key not in existing_keys


def refresh_matches_after_edits(warehouse):
    for row, matches in warehouse.own_matches:
        before, after = set(matches), set(
            search(row.text, warehouse.active_patterns(row.set_id))
        )
        yield from ((row.doc_id, *match, "added") for match in after - before)
        yield from ((row.doc_id, *match, "removed") for match in before - after)


def refresh_matches_for_changed_files(warehouse):
    versions_by_path = group_by_key(
        (row.file_path, (row.modified_at, row.file_id)) for row in warehouse.text_files
    )
    for path, versions in versions_by_path.items():
        _, file_id = max(versions)
        yield from (
            (path, file_id, *match)
            for match in search(warehouse.files[file_id], warehouse.standing)
        )


def resume_interrupted_search(warehouse):
    matches_by_day = group_by_key(
        (row.received_at.date(), matches) for row, matches in warehouse.standing_matches
    )
    for day, matches_per_text in matches_by_day.items():
        positions = [start for matches in matches_per_text for start, _ in matches]
        yield day, len(matches_per_text), sum(map(bool, matches_per_text)), len(
            positions
        ), sum(positions)
