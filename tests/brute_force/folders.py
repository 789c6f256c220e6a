"""Expected results of the directory-based jobs when each table row is stored as a file."""

from tests.brute_force.automata import patterns_of, readable, summary
from tests.brute_force.basics import decode, group_by_key, pattern_lines, search
from tests.brute_force.dictionaries import ending_patterns, distinct_prefixes


def text_report(matches):
    lines = [
        f"Pattern '{pattern}' found at position {start}" for start, pattern in matches
    ]
    return [*lines, "", f"Total matches found: {len(matches)}"]


def read_text_files(warehouse):
    for row in warehouse.text_files:
        if row.content is None:
            yield row.file_id, "missing", None, None, None
        elif (text := warehouse.files[row.file_id]) is None:
            yield row.file_id, "undecodable", len(row.content), None, None
        else:
            yield row.file_id, "ok", len(row.content), len(text), text


def search_files_text_report(warehouse):
    patterns = ["TATATA", "CAGCAG", "retry", "retry, retry", " WARN "]
    return [
        (file_id, line_number, line)
        for file_id, text in warehouse.files.items()
        if text is not None
        for line_number, line in enumerate(text_report(search(text, patterns)), 1)
    ]


def search_wrapped_sequences(warehouse):
    for row in warehouse.text_files:
        if row.file_path.endswith(".fa") and (text := warehouse.files[row.file_id]):
            records = [[None, ""]]
            for line in text.removeprefix("\N{BYTE ORDER MARK}").split("\n"):
                if line.startswith(">"):
                    records.append([line[1:], ""])
                else:
                    records[-1][1] += line
            for record_number, (header, sequence) in enumerate(records):
                for match in search(sequence, warehouse.standing):
                    yield row.file_id, record_number, header, *match


def load_pattern_files(warehouse):
    return [
        (row.list_id, pattern, line_numbers[0], len(line_numbers), len(pattern))
        for row in warehouse.pattern_files
        for pattern, line_numbers in group_by_key(
            line[::-1] for line in pattern_lines(row.content)
        ).items()
    ]


def build_from_pattern_files(warehouse):
    for row in warehouse.pattern_files:
        lines = [pattern for _, pattern in pattern_lines(row.content)]
        if not lines:
            yield row.list_id, "missing" if row.content is None else "no_patterns", *[
                None
            ] * 5
            continue
        patterns, states = set(lines), distinct_prefixes(lines)
        n_transitions = len(states) * len(set("".join(lines)))
        n_outputs = sum(len(ending_patterns(state, patterns)) for state in states)
        yield row.list_id, "built", len(lines), len(patterns), len(
            states
        ), n_transitions, n_outputs


def import_saved_automata(warehouse):
    for row in warehouse.saved_automata:
        automaton = readable(warehouse).get(row.automaton_id)
        yield row.automaton_id, *(
            summary(automaton) if automaton else [False, *[None] * 6]
        )


def search_files_csv_report(warehouse):
    patterns_by_list = {
        row.list_id: dict(pattern_lines(row.content)).values()
        for row in warehouse.pattern_files
    }
    for row in warehouse.search_requests:
        matches = search(
            warehouse.files.get(row.file_id), patterns_by_list.get(row.list_id, ())
        )
        yield from (
            (row.request_id, match_number, *match)
            for match_number, match in enumerate(matches, 1)
        )


def search_with_saved_automata(warehouse):
    for row in warehouse.search_requests:
        if automaton := readable(warehouse).get(row.automaton_id):
            text = warehouse.files.get(row.file_id) if row.text is None else row.text
            for match in search(text, patterns_of(automaton)):
                yield row.request_id, row.automaton_id, *match


def search_one_large_file(warehouse):
    text = decode(
        "".join(
            warehouse.streams[stream_id] for stream_id in sorted(warehouse.streams)
        ).encode()
    )
    return [
        (*match, match_number)
        for match_number, match in enumerate(search(text, warehouse.standing), 1)
    ]
