"""Per-key state for reassembling a pipe's pieces into searchable segments.

This module does no matching. When new pieces fill a gap, the characters on both sides of it are
concatenated into a segment (a *seam*). A match appears in a segment only once all its pieces have
arrived, and each segment carries offset bounds that exclude matches covered by earlier segments.
Every match is therefore found exactly once, regardless of arrival order.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import accumulate, batched, groupby
from typing import NamedTuple, Self

import pandas as pd

_HEAD = "head: struct<text: string, seqs: array<bigint>, starts: array<int>>"
RUNS_SCHEMA = f"runs array<struct<first: bigint, last: bigint, {_HEAD}, tail: string>>"
BORDERS_SCHEMA = (
    f"borders array<struct<number: bigint, lead: string, {_HEAD}, is_whole: boolean>>"
)
# A row is either a segment, whose new matches are bounded by ``ends_after`` and ``starts_before``,
# or an update to the ``border`` at the start of a range: the text after it (``head``) or before it
# (``lead``).
ROW_TYPES = {
    "text": "string",
    "ends_after": "int",
    "starts_before": "int",
    "piece_seqs": "array<bigint>",
    "piece_starts": "array<int>",
    "border": "bigint",
    "head": "string",
    "lead": "string",
    "is_whole": "boolean",
}


class Row(NamedTuple):
    """An output row with the columns in ``ROW_TYPES``."""

    text: str | None = None
    ends_after: int = 0
    starts_before: int = 0
    piece_seqs: list[int] | None = None
    piece_starts: list[int] | None = None
    border: int = 0
    head: str | None = None
    lead: str | None = None
    is_whole: bool = False


class TextSpan(NamedTuple):
    """Text with the sequence number and start offset of each non-empty piece that begins in it."""

    text: str
    seqs: list[int]
    starts: list[int]

    @classmethod
    def of(cls, pieces: Sequence[tuple[int, str]] = ()) -> Self:
        """Build a span by concatenating ``(seq, text)`` pieces."""
        texts = {seq: text for seq, text in pieces if text}
        *starts, _ = accumulate(map(len, texts.values()), initial=0)
        return cls("".join(texts.values()), list(texts), starts)

    def then(self, other: Self) -> Self:
        """Return the concatenation of this span and ``other``."""
        starts = self.starts + [len(self.text) + start for start in other.starts]
        return TextSpan(self.text + other.text, self.seqs + other.seqs, starts)

    def clipped(self, n_chars: int) -> Self:
        """Return this span truncated to its first ``n_chars`` characters."""
        n_pieces = bisect_left(self.starts, n_chars)
        return TextSpan(
            self.text[:n_chars], self.seqs[:n_pieces], self.starts[:n_pieces]
        )

    def seam(self, prefix: str, ends_after: int, starts_before: int) -> Row:
        """Build a segment from ``prefix`` and this span, given bounds relative to the span."""
        text, seqs, starts = TextSpan(prefix, [], []).then(self)
        return Row(
            text, len(prefix) + ends_after, len(prefix) + starts_before, seqs, starts
        )


class _Run(NamedTuple):
    first: int
    last: int
    head: TextSpan = TextSpan.of()
    tail: str = ""


class RangeStitcher:
    """State for one range of sequence numbers, stored as runs of consecutive pieces.

    A run keeps only its first and last ``overlap`` characters, and adjacent runs merge as soon as
    the gap between them is filled. State size thus grows with the number of gaps, not text length.
    """

    def __init__(
        self, saved_state: list, number: int, seqs: range, overlap: int, max_pieces: int
    ):
        self._number = number
        self._seqs = seqs
        self._overlap = overlap
        self._most = max_pieces
        runs = [
            _Run(first, last, TextSpan(*head), tail)
            for first, last, head, tail in saved_state
        ]
        self._by_first = {run.first: run for run in runs}
        self._by_last = {run.last: run for run in runs}

    def saved(self) -> list[tuple]:
        """Serialize the state to match ``RUNS_SCHEMA``."""
        return [
            (run.first, run.last, tuple(run.head), run.tail)
            for run in self._by_first.values()
        ]

    def take(self, pieces: pd.DataFrame) -> Iterator[Row]:
        """Yield segments for unseen ``(seq, text)`` pieces, followed by any border updates."""
        old_head, was_whole, old_tail = self._ends()
        texts = dict(zip(pieces["seq"].tolist(), pieces["text"]))
        seen_ranges = (
            range(run.first, run.last + 1) for run in self._by_first.values()
        )
        new_seqs = enumerate(sorted(set(texts).difference(*seen_ranges)))
        for _, consecutive in groupby(new_seqs, lambda pair: pair[1] - pair[0]):
            for batch in batched(consecutive, self._most):
                yield self._add([(seq, texts[seq]) for _, seq in batch])

        new_head, is_whole, new_tail = self._ends()
        if (new_head, is_whole) != (old_head, was_whole):
            text, seqs, starts = new_head
            yield Row(
                None, 0, 0, seqs, starts, self._number, head=text, is_whole=is_whole
            )
        if new_tail != old_tail:
            yield Row(border=self._number + 1, lead=new_tail)

    def _add(self, pieces: list[tuple[int, str]]) -> Row:
        first = pieces[0][0]
        last = pieces[-1][0]
        span = TextSpan.of(pieces)
        prev_run = self._by_last.pop(first - 1, _Run(first, first - 1))
        next_run = self._by_first.pop(last + 1, _Run(last + 1, last))
        extended_span = span.then(next_run.head)
        head = prev_run.head.then(extended_span).clipped(self._overlap)
        tail = _last_chars(prev_run.tail + span.text + next_run.tail, self._overlap)
        run = _Run(prev_run.first, next_run.last, head, tail)
        self._by_first[run.first] = self._by_last[run.last] = run
        return extended_span.seam(prev_run.tail, 0, len(span.text))

    def _ends(self) -> tuple[TextSpan, bool, str]:
        """Return the range's head, whether a match can span the entire range, and its tail."""
        first, last = self._seqs[0], self._seqs[-1]
        first_run = self._by_first.get(first, _Run(first, first - 1))
        last_run = self._by_last.get(last, _Run(last + 1, last))
        is_whole = first_run.last == last and len(first_run.head.text) < self._overlap
        return first_run.head, is_whole, last_run.tail


class _Border(NamedTuple):
    lead: str = ""
    head: TextSpan = TextSpan.of()
    is_whole: bool = False


class BorderStitcher:
    """State for the borders between a pipe's ranges; each is evicted once both sides are complete.

    A complete range shorter than ``overlap`` propagates its preceding text (``lead``) to the next
    border, so a match may span any number of ranges.
    """

    def __init__(self, saved_state: list, overlap: int):
        self._overlap = overlap
        self._borders = {
            n: _Border(lead, TextSpan(*head), is_whole)
            for n, lead, head, is_whole in saved_state
        }

    def saved(self) -> list[tuple]:
        """Serialize the incomplete borders to match ``BORDERS_SCHEMA``."""
        return [
            (number, lead, tuple(head), is_whole)
            for number, (lead, head, is_whole) in self._borders.items()
            if len(lead) < self._overlap
            or (len(head.text) < self._overlap and not is_whole)
        ]

    def take(self, updates: pd.DataFrame) -> Iterator[Row]:
        """Apply ``lead`` and ``head`` updates to the borders and yield the resulting segments."""
        for row in updates.itertuples():
            if pd.isna(row.head):
                update = _Border(lead=row.lead)
            else:
                head = TextSpan(
                    row.head, row.piece_seqs.tolist(), row.piece_starts.tolist()
                )
                update = _Border(head=head, is_whole=row.is_whole)
            yield from self._grow(row.border, update)

    def _grow(self, number: int, update: _Border) -> Iterator[Row]:
        while True:
            old = self._borders.get(number, _Border())
            lead = max(old.lead, update.lead, key=len)
            head = max(old.head, update.head, key=lambda span: len(span.text))
            new = self._borders[number] = _Border(
                lead, head, old.is_whole or update.is_whole
            )
            yield old.head.seam(lead, 0, -len(old.lead))
            yield head.seam(lead, len(old.head.text), 0)
            if self._handed_on(new) == self._handed_on(old):
                return
            number = number + 1
            update = _Border(lead=self._handed_on(new))

    def _handed_on(self, border: _Border) -> str:
        return (
            _last_chars(border.lead + border.head.text, self._overlap)
            if border.is_whole
            else ""
        )


def _last_chars(text: str, n_chars: int) -> str:
    return text[max(len(text) - n_chars, 0) :]
