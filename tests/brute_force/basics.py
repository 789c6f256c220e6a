"""Brute-force search helpers and an in-memory warehouse backed by Python lists."""

import re
from collections import defaultdict
from functools import cached_property
from types import SimpleNamespace

import pyarrow.parquet as pq


def starts(text, pattern):
    if not text or pattern not in text:
        return []
    return [match.start() for match in re.finditer(f"(?={re.escape(pattern)})", text)]


def non_empty_patterns(patterns):
    return {pattern for pattern in patterns if pattern}


def search(text, patterns):
    """Return all ``(position, pattern)`` matches in report order: by end, then start offset."""
    matches = [
        (start, pattern)
        for pattern in non_empty_patterns(patterns)
        for start in starts(text, pattern)
    ]
    return sorted(matches, key=lambda match: (match[0] + len(match[1]), match[0]))


def covered_regions(matches):
    """Merge overlapping and adjacent matches into half-open ``(start, end)`` intervals."""
    covered = {
        pos for start, pattern in matches for pos in range(start, start + len(pattern))
    }
    region_starts = sorted(pos for pos in covered if pos - 1 not in covered)
    return list(
        zip(region_starts, sorted(pos + 1 for pos in covered if pos + 1 not in covered))
    )


def first_outside_alphabet(text, alphabet):
    violations = (
        (pos, symbol) for pos, symbol in enumerate(text or "") if symbol not in alphabet
    )
    return next(violations, None)


def decode(content):
    try:
        return (
            None if content is None else re.sub("\r\n?", "\n", content.decode("utf-8"))
        )
    except UnicodeDecodeError:
        return None


def pattern_lines(content):
    """Return ``(line number, pattern)`` for each non-blank line of a pattern file."""
    lines = enumerate(re.split("\r\n|\r|\n", content or ""), 1)
    return [(line_number, line.strip()) for line_number, line in lines if line.strip()]


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


class Warehouse:
    """Expose a directory's Parquet tables as attributes, each lazily loaded as a list of rows."""

    def __init__(self, data_dir):
        self.data_dir = str(data_dir)

    def __getattr__(self, table):
        if table.startswith("_"):
            raise AttributeError(table)
        rows = pq.read_table(f"{self.data_dir}/{table}.parquet").to_pylist()
        setattr(self, table, [SimpleNamespace(**row) for row in rows])
        return getattr(self, table)

    @cached_property
    def standing(self):
        return non_empty_patterns(row.pattern for row in self.motifs)

    @cached_property
    def entries(self):
        """Map each set ID to its raw patterns, ordered by pattern ID."""
        sorted_rows = sorted(self.patterns, key=lambda row: row.pattern_id)
        return group_by_key((row.set_id, row.pattern) for row in sorted_rows)

    @cached_property
    def lists(self):
        return {
            set_id: non_empty_patterns(entries)
            for set_id, entries in self.entries.items()
            if non_empty_patterns(entries)
        }

    @cached_property
    def probes(self):
        panel_ids = {row.set_id for row in self.pattern_sets if row.set_name == "panel"}
        sorted_rows = sorted(self.patterns, key=lambda row: row.pattern_id)
        return dict.fromkeys(
            row.pattern
            for row in sorted_rows
            if row.set_id in panel_ids and row.pattern
        )

    @cached_property
    def edits(self):
        """Map each ``(set_id, pattern)`` to its edits, in the order they are applied."""
        sorted_rows = sorted(
            self.pattern_edits, key=lambda row: (row.edited_at, row.edit_id)
        )
        return group_by_key(
            ((row.set_id, row.pattern), row) for row in sorted_rows if row.pattern
        )

    def active_patterns(self, set_id, as_of=None):
        active = set(self.lists.get(set_id, ()))
        for (edited_set_id, pattern), edits in self.edits.items():
            applicable_edits = edited_set_id == set_id and [
                row for row in edits if not as_of or row.edited_at <= as_of
            ]
            if applicable_edits:
                (active.add if applicable_edits[-1].active else active.discard)(pattern)
        return active

    @cached_property
    def standing_matches(self):
        return [(row, search(row.text, self.standing)) for row in self.texts]

    @cached_property
    def own_matches(self):
        return [
            (row, search(row.text, self.lists.get(row.set_id, ())))
            for row in self.texts
        ]

    @cached_property
    def pieces(self):
        """Map each stream ID to its chunks as ``{seq: row}``, in sequence order."""
        sorted_rows = sorted(self.chunks, key=lambda row: row.seq)
        chunks_by_stream = group_by_key(
            (row.stream_id, (row.seq, row)) for row in sorted_rows
        )
        return {
            stream_id: dict(chunks) for stream_id, chunks in chunks_by_stream.items()
        }

    @cached_property
    def streams(self):
        return {
            stream_id: "".join(row.text or "" for row in chunks.values())
            for stream_id, chunks in self.pieces.items()
        }

    @cached_property
    def stream_matches(self):
        return {
            stream_id: search(text, self.standing)
            for stream_id, text in self.streams.items()
        }

    @cached_property
    def files(self):
        """Map each file ID to its text, or None if the file is deleted or cannot be decoded."""
        return {row.file_id: decode(row.content) for row in self.text_files}
