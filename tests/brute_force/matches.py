import unicodedata

from tests.brute_force.basics import group_by_key, covered_regions, search, starts


def find_one_overlapping(warehouse):
    return [
        (row.doc_id, start)
        for row in warehouse.texts
        for start in starts(row.text, "TATATA")
    ]


def find_all_motifs(warehouse):
    return [
        (row.doc_id, *match, match_number)
        for row, matches in warehouse.standing_matches
        for match_number, match in enumerate(matches, 1)
    ]


def find_matches_by_table_function(warehouse):
    return [
        (row.doc_id, *match)
        for row in warehouse.texts
        for match in search(row.text, warehouse.probes)
    ]


def find_matches_in_sql(warehouse):
    motif_ids = group_by_key((row.pattern, row.motif_id) for row in warehouse.motifs)
    return [
        (row.doc_id, row.origin, start, pattern, min(motif_ids[pattern]))
        for row, matches in warehouse.standing_matches
        for start, pattern in matches
    ]


def own_list_totals_in_sql(warehouse):
    doc_ids_by_key = group_by_key(
        ((row.set_id, row.origin, pattern), row.doc_id)
        for row, matches in warehouse.own_matches
        for _, pattern in matches
    )
    return [
        (*key, len(doc_ids), len(set(doc_ids)))
        for key, doc_ids in doc_ids_by_key.items()
    ]


def find_fragments_in_documents(warehouse):
    fragments = ["the", "tion", "ing", "an"]
    return [
        (row.doc_id, *match)
        for row in warehouse.documents
        for match in search(row.text, fragments)
    ]


def passages_in_documents(warehouse):
    return [
        (document.doc_id, item.item_id, start)
        for document in warehouse.documents
        for item in warehouse.benchmark
        if item.text
        for start in starts(document.text, item.text)
    ]


def find_probes_by_rarest_anchors(warehouse):
    return [
        (row.doc_id, *match)
        for row in warehouse.texts
        for match in search(row.text, warehouse.probes)
    ]


def find_in_chunks(warehouse):
    for stream, matches in warehouse.stream_matches.items():
        seq_by_offset = [
            seq for seq, row in warehouse.pieces[stream].items() for _ in row.text or ""
        ]
        for start, pattern in matches:
            yield stream, start, pattern, seq_by_offset[start + len(pattern) - 1]


def matches_across_turns(warehouse):
    distinct_turns = {
        (row.conv_id, (row.turn, row.text)) for row in warehouse.conversations
    }
    for conv_id, turns in group_by_key(
        sorted(row for row in distinct_turns if None not in row[1])
    ).items():
        turn_by_offset = [index for index, (_, text) in enumerate(turns) for _ in text]
        joined = "".join(text for _, text in turns)
        for start, pattern in search(
            joined, ["the", "he", "tion", "enen", ".D", ".Th"]
        ):
            yield conv_id, start, pattern, turn_by_offset[start] != turn_by_offset[
                start + len(pattern) - 1
            ]


def longest_match_per_end(warehouse):
    for row, matches in warehouse.standing_matches:
        by_end = group_by_key(
            (start + len(pattern), (start, pattern)) for start, pattern in matches
        )
        yield from (
            (row.doc_id, end, *min(candidates)) for end, candidates in by_end.items()
        )


def leftmost_longest(matches):
    last_end = 0
    for start, pattern in sorted(matches, key=lambda match: (match[0], -len(match[1]))):
        if start >= last_end:
            yield start, pattern
            last_end = start + len(pattern)


def leftmost_longest_matches(warehouse):
    for row, matches in warehouse.standing_matches:
        yield from ((row.doc_id, *match) for match in leftmost_longest(matches))


def whole_word_matches(warehouse):
    for row, matches in warehouse.standing_matches:
        padded = f" {row.text} "
        for start, pattern in matches:
            adjacent_chars = padded[start] + padded[start + len(pattern) + 1]
            if not any(
                unicodedata.category(c)[0] in "LMN" or c == "_" for c in adjacent_chars
            ):
                yield row.doc_id, start, pattern


def match_snippets(warehouse):
    return [
        (
            row.doc_id,
            start,
            pattern,
            row.text[max(start - 20, 0) : start + len(pattern) + 20],
        )
        for row, matches in warehouse.own_matches
        for start, pattern in matches
    ]


def match_line_and_column(warehouse):
    return [
        (
            file_id,
            start,
            pattern,
            text.count("\n", 0, start) + 1,
            start - text.rfind("\n", 0, start),
        )
        for file_id, text in warehouse.files.items()
        for start, pattern in search(text, warehouse.standing)
    ]


def dna_patterns(warehouse):
    patterns = {
        row.pattern for row in warehouse.motifs if row.kind == "dna" and row.pattern
    }
    return {pattern for pattern in patterns if set(pattern) <= set("ACGT")}


def find_on_both_strands(warehouse):
    unmasked = [
        (row.doc_id, row.text.translate(str.maketrans("acgt", "ACGT")))
        for row in warehouse.texts
        if row.kind == "dna" and row.text
    ]
    for pattern in dna_patterns(warehouse):
        reverse_complement = pattern[::-1].translate(str.maketrans("ATCG", "TAGC"))
        for doc_id, text in unmasked:
            yield from (
                (doc_id, start, pattern, "+") for start in starts(text, pattern)
            )
            yield from (
                (doc_id, start, pattern, "-")
                for start in starts(text, reverse_complement)
            )


def covered_spans(warehouse):
    return [
        (stream, start, end, sum(start <= position < end for position, _ in matches))
        for stream, matches in warehouse.stream_matches.items()
        for start, end in covered_regions(matches)
    ]


def highlight_matches(warehouse):
    for row, matches in warehouse.own_matches:
        highlighted = row.text
        for start, end in reversed(covered_regions(matches)):
            highlighted = (
                f"{highlighted[:start]}[[{highlighted[start:end]}]]{highlighted[end:]}"
            )
        yield row.doc_id, highlighted, sum(
            end - start for start, end in covered_regions(matches)
        )


def tandem_runs(warehouse):
    for stream, text in warehouse.streams.items():
        for unit in ("TA", "CAG", "CCTG", "Q"):
            positions = set(starts(text, unit))
            for start in positions - {position + len(unit) for position in positions}:
                n_copies = 0
                while start + n_copies * len(unit) in positions:
                    n_copies += 1
                if n_copies >= 5:
                    yield stream, start, unit, n_copies


def shortest_span_with_all_patterns(warehouse):
    for row, matches in warehouse.own_matches:
        patterns = warehouse.lists.get(row.set_id)
        if patterns and {pattern for _, pattern in matches} == patterns:
            spans = [
                (max(row.text.find(p, start) + len(p) for p in patterns) - start, start)
                for start, _ in matches
                if all(row.text.find(p, start) >= 0 for p in patterns)
            ]
            n_chars, start = min(spans)
            yield row.doc_id, len(patterns), start, n_chars
