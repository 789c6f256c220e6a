"""Expected output of the streaming jobs after all input rows have been processed."""

from datetime import datetime, timedelta
from itertools import count, groupby

from tests.brute_force.basics import first_outside_alphabet, group_by_key, search
from tests.brute_force.statistics import counts


def stream_text_matches(warehouse):
    return [
        (row.doc_id, *match)
        for row, matches in warehouse.standing_matches
        for match in matches
    ]


def stream_search_with_changing_patterns(warehouse):
    return [
        (row.doc_id, *match)
        for row in warehouse.texts
        for match in search(
            row.text, warehouse.active_patterns(row.set_id, row.received_at)
        )
    ]


def stream_alphabet_quarantine(warehouse):
    alphabets = {row.set_id: row.alphabet for row in warehouse.pattern_sets}
    for row, matches in warehouse.own_matches:
        if row.set_id not in alphabets:
            yield row.doc_id, "no_set", None, None
        elif alphabets[row.set_id] and (
            violation := first_outside_alphabet(row.text, alphabets[row.set_id])
        ):
            yield row.doc_id, "refused", violation[0], None
        else:
            yield row.doc_id, "searched", None, len(matches)


def stream_file_drop_search(warehouse):
    for row in warehouse.text_files:
        if (text := warehouse.files[row.file_id]) is not None:
            yield row.file_id, "searched", len(text), len(
                search(text, warehouse.standing)
            )
        elif row.content is not None:
            yield row.file_id, "undecodable", None, None


def stream_hourly_match_counts(warehouse):
    hourly_counts = group_by_key(
        ((row.created_at.replace(minute=0, second=0, microsecond=0), pattern), n)
        for row, matches in warehouse.standing_matches
        if row.created_at
        for pattern, n in counts(matches).items()
    )
    return [(*key, sum(totals), len(totals)) for key, totals in hourly_counts.items()]


def stream_running_pattern_totals(warehouse):
    events_by_key = group_by_key(
        ((row.set_id, pattern), (row.received_at, n))
        for row, matches in warehouse.own_matches
        for pattern, n in counts(matches).items()
    )
    return [
        (*key, sum(n for _, n in events), len(events), min(events)[0], max(events)[0])
        for key, events in events_by_key.items()
    ]


def stream_match_bursts(warehouse):
    events_by_origin = group_by_key(
        (row.origin, (row.created_at, len(matches)))
        for row, matches in warehouse.own_matches
        if matches and row.origin is not None and row.created_at
    )
    for origin, events in events_by_origin.items():
        sessions = []
        for event in sorted(events):
            if not sessions or event[0] - sessions[-1][-1][0] > timedelta(minutes=30):
                sessions.append([])
            sessions[-1].append(event)
        for session in sessions:
            yield origin, session[0][0], session[-1][0], len(session), sum(
                n for _, n in session
            )


def contiguous_prefix(pieces):
    next_seq = next(seq for seq in count() if seq not in pieces)
    return next_seq, "".join(pieces[seq].text or "" for seq in range(next_seq))


def stream_chunk_progress(warehouse):
    for stream, chunks in warehouse.pieces.items():
        next_seq, text = contiguous_prefix(chunks)
        pending_times = [row.sent_at for seq, row in chunks.items() if seq > next_seq]
        yield stream, next_seq, len(text), len(pending_times), min(
            pending_times, default=None
        )


def search_piped_text_stream(warehouse):
    return [
        (stream, *match)
        for stream, chunks in warehouse.pieces.items()
        for match in search(contiguous_prefix(chunks)[1], warehouse.standing)
    ]


def matches_by_piece(texts, patterns):
    """Yield ``(end_seq, end_offset, pattern)`` matches in each contiguous run of ``{seq: text}``."""
    for _, run in groupby(enumerate(sorted(texts)), lambda pair: pair[1] - pair[0]):
        chars = [
            (seq, *indexed_char)
            for _, seq in run
            for indexed_char in enumerate(texts[seq] or "", 1)
        ]
        for start, pattern in search("".join(char for *_, char in chars), patterns):
            yield *chars[start + len(pattern) - 1][:2], pattern


def stream_matches_by_piece(warehouse):
    for stream, chunks in warehouse.pieces.items():
        texts = {seq: row.text for seq, row in chunks.items()}
        yield from (
            (stream, *match) for match in matches_by_piece(texts, warehouse.standing)
        )


def stream_closed_hour_totals(warehouse):
    timestamped = (
        (row, len(matches))
        for row, matches in warehouse.standing_matches
        if row.created_at
    )
    daily_batches = group_by_key(
        (row.received_at.date(), (row.created_at, n)) for row, n in timestamped
    )
    max_event_time, accepted, close_delay = datetime.min, [], timedelta(hours=3)
    for _, events in sorted(daily_batches.items()):
        hourly_events = (
            (time.replace(minute=0, second=0, microsecond=0), n) for time, n in events
        )
        accepted += [
            (hour, n)
            for hour, n in hourly_events
            if hour + close_delay > max_event_time
        ]
        max_event_time = max(max_event_time, max(events)[0])
    closed_windows = group_by_key(
        (hour, n) for hour, n in accepted if hour + close_delay <= max_event_time
    )
    return [
        (hour, len(totals), sum(map(bool, totals)), sum(totals))
        for hour, totals in closed_windows.items()
    ]
