"""The Arrow UDF that runs an Aho-Corasick automaton over blocks of text.

The UDF receives only a block, the key of its pattern list and, optionally, the list itself. All
other columns stay in the JVM.
"""

import zlib
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from importlib.metadata import version
from itertools import chain, repeat
from types import SimpleNamespace
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit

from needlemill.functions.ragged import bounded_slices, list_array, run_offsets
from needlemill.functions.sorted_patterns import SortedPatterns

# Automata are freed recursively, so much longer patterns would overflow the native stack.
LONGEST_SCANNED_PATTERN = 32_767
MATCHES_PER_BATCH = 250_000
RECENT_LISTS = 128
WHOLE_TEXT = 2**31
BYTES_PER_PASS = 8 * 1024 * 1024
BYTES_PER_STEP = 256 * 1024
COMPILED_TYPE = "array<binary>"
COMPILER = f"pyahocorasick {version('pyahocorasick')}"

PatternShard = SimpleNamespace | SortedPatterns


class ScanOutput(NamedTuple):
    """A scan's per-block output: its array-of-structs type and the function that builds it."""

    array_type: str
    build: Callable[
        [np.ndarray, np.ndarray, np.ndarray, pa.Array], tuple[np.ndarray, dict]
    ]


def index_lists(
    keys: pa.Array, lists: pa.ListArray, compiled: pa.Array
) -> SimpleNamespace:
    """Index pattern lists by key. Workers load or compile each automaton lazily on first use."""
    offsets = lists.offsets.to_numpy()
    non_empty = np.flatnonzero(np.diff(offsets))
    return SimpleNamespace(
        patterns=lists.values.cast(pa.string()),
        offsets=offsets,
        compiled=compiled,
        rows=dict(zip(keys.take(non_empty).to_pylist(), non_empty.tolist())),
        automata={},
        is_bisected=False,
        in_order=None,
    )


def get_sorted_single_list(shipped: SimpleNamespace) -> SortedPatterns:
    """Return the only list in an :func:`index_lists` result, sorted once per worker and cached.

    :func:`scan` uses this instead of an automaton when ``is_bisected`` is set.
    """
    shipped.in_order = shipped.in_order or SortedPatterns(shipped.patterns)
    return shipped.in_order


def compile_automaton(patterns: Column) -> Column:
    """Precompile and serialize an automaton for :func:`scan` to load with the same ``COMPILER``."""

    @arrow_udf(COMPILED_TYPE)
    def compile_lists(lists: pa.Array) -> pa.Array:
        states = (_compile(patterns.values).__reduce__()[1][0] for patterns in lists)
        return pa.array(
            [[zlib.compress(chunk, 1) for chunk in chunks] for chunks in states]
        )

    return compile_lists(patterns)


def scan(
    output: ScanOutput,
    text: Column,
    *,
    lead: Column,
    own_chars: int,
    key: Column,
    shipped: Broadcast | None,
    attached: Column,
    compiled: Column | None = None,
) -> Column:
    """Scan blocks, keeping the matches that end in the ``own_chars`` symbols after ``lead``.

    Each block is searched for its ``attached`` patterns or, if those are null, for the list stored
    under its ``key`` in ``shipped`` (a broadcast :func:`index_lists` result). ``compiled``
    optionally supplies the :func:`compile_automaton` result for the attached patterns.
    """
    compiled = lit(None).cast(COMPILED_TYPE) if compiled is None else compiled
    return make_scanner(output, own_chars, shipped)(text, lead, key, attached, compiled)


def make_scanner(
    output: ScanOutput, own_chars: int, shipped: Broadcast | None
) -> Callable[..., Column]:
    """Create the UDF used by :func:`scan`, taking ``(text, lead, key, attached, compiled)``."""

    @arrow_udf(output.array_type)
    def scan_blocks(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, leads, keys, lists, states in batches:
            empty = index_lists(keys[:0], pa.array([], lists.type), states[:0])
            broadcast = shipped.value if shipped else empty
            attached = index_lists(keys, lists, states)
            patterns, base_ids, automata = _get_batch_automata(
                broadcast, attached, keys
            )
            if broadcast.is_bisected:
                matches = _bisect_batch(texts, get_sorted_single_list(broadcast))
            else:
                matches = _scan_batch(texts, automata)
            for base_row, counts, ends, ids in matches:
                rows = np.repeat(np.arange(len(counts)), counts)
                ids = ids + base_ids[base_row + rows]
                rel_ends = ends - leads.to_numpy()[base_row + rows]
                in_block = (rel_ends >= 0) & (rel_ends < own_chars)
                rows, columns = output.build(
                    rows[in_block], ends[in_block], ids[in_block], patterns
                )
                offsets = np.searchsorted(rows, np.arange(len(counts) + 1)).astype(
                    np.int32
                )
                structs = pa.StructArray.from_arrays(
                    list(columns.values()), list(columns)
                )
                yield pa.ListArray.from_arrays(offsets, structs)

    return scan_blocks


def matches_in_row(text: Column, patterns: Column, key: Column) -> Column:
    """Return an array of matches for each row's non-empty patterns, ordered by end, then start.

    Rows with the same ``key`` must have the same patterns; they share an automaton.
    """
    return scan(
        MATCHES,
        text,
        lead=lit(0),
        own_chars=WHOLE_TEXT,
        key=key,
        shipped=None,
        attached=patterns,
    )


def make_pattern_shard(patterns: pa.ChunkedArray) -> SimpleNamespace:
    """Wrap distinct, non-empty patterns in a shard that :func:`scan_in_shards` compiles lazily."""
    patterns = patterns.cast(pa.string()).combine_chunks()
    by_length = patterns.take(pc.sort_indices(pc.utf8_length(patterns)))
    return SimpleNamespace(patterns=by_length, matcher=None)


def iter_match_batches(
    texts: pa.Array, shards: Iterable[PatternShard]
) -> Iterator[pa.RecordBatch]:
    """Yield batches of ``(position, pattern, owner)``, where ``owner`` is the text's row index."""
    for shard in shards:
        if isinstance(shard, SortedPatterns):
            matches = _bisect_batch(texts, shard)
        else:
            shard.matcher = shard.matcher or _build_matcher(shard.patterns)
            matches = _scan_batch(texts, repeat(shard.matcher))
        for base_row, counts, ends, ids in matches:
            rows = base_row + np.repeat(np.arange(len(counts)), counts)
            rows, columns = _emit_matches(rows, ends, ids, shard.patterns)
            yield pa.record_batch({**columns, "owner": rows})


def scan_in_shards(
    texts: pa.Array,
    load_shards: Callable[[], Iterable[PatternShard]],
    n_shards: int = 1,
) -> Iterator[pa.Array]:
    """Yield the ``MATCHES`` of whole texts, holding one pattern shard in memory at a time.

    Matches are buffered until a pass ends, so large passes are used only if shards must be reread.
    """
    for chunk in _slice_by_bytes(
        texts, BYTES_PER_PASS if n_shards > 1 else BYTES_PER_STEP
    ):
        ordered = pa.concat_batches(
            list(iter_match_batches(chunk, load_shards()))
        ).sort_by("owner")
        matches = ordered.drop_columns("owner").to_struct_array()
        yield list_array(matches, ordered["owner"].to_numpy(), len(chunk))


def _slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    if pa.types.is_null(texts.type):
        texts = texts.cast(pa.string())
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return (texts[rows] for rows in bounded_slices(sizes, max_bytes))


def _build_matcher(by_length: pa.Array) -> SimpleNamespace:
    """Build an automaton-like matcher from patterns sorted by length.

    Patterns too long for a native automaton fall back to ``str.find``.
    """
    n_short = np.searchsorted(
        pc.utf8_length(by_length), LONGEST_SCANNED_PATTERN, "right"
    )
    automaton = _compile(by_length[:n_short])
    long_patterns = list(enumerate(by_length[n_short:].to_pylist(), n_short))

    def iter_long_matches(text: str) -> Iterator[tuple[int, int]]:
        for pattern_id, pattern in long_patterns:
            start = -1
            while (start := text.find(pattern, start + 1)) >= 0:
                yield start + len(pattern) - 1, pattern_id

    def iter_matches(text: str) -> Iterator[tuple[int, int]]:
        return chain(automaton.iter(text) if n_short else (), iter_long_matches(text))

    return SimpleNamespace(iter=iter_matches)


def _get_batch_automata(
    shipped: SimpleNamespace, attached: SimpleNamespace, keys: pa.Array
) -> tuple[pa.Array, np.ndarray, Iterator[ahocorasick.Automaton | None]]:
    """Return a batch's patterns and, per row, the index of its first pattern and its automaton.

    Automata for broadcast lists stay cached as long as the worker holds the broadcast. Attached
    lists have no bound on their total size, so they use an LRU cache.
    """

    def get_base_id(key: object) -> int:
        if key in attached.rows:
            return len(shipped.patterns) + attached.offsets[attached.rows[key]]
        return shipped.offsets[shipped.rows.get(key, 0)]

    @lru_cache(RECENT_LISTS)
    def get_automaton(key: object) -> ahocorasick.Automaton | None:
        if key in attached.rows:
            return _load_automaton(attached, key)
        if key in shipped.rows and key not in shipped.automata:
            shipped.automata[key] = _load_automaton(shipped, key)
        return shipped.automata.get(key)

    encoded_keys = keys.dictionary_encode(null_encoding="encode")
    base_ids = np.array(
        [get_base_id(key) for key in encoded_keys.dictionary.to_pylist()], np.int32
    )
    patterns = pa.concat_arrays([shipped.patterns, attached.patterns])
    return (
        patterns,
        base_ids[encoded_keys.indices.to_numpy()],
        map(get_automaton, keys.to_pylist()),
    )


def _load_automaton(lists: SimpleNamespace, key: object) -> ahocorasick.Automaton:
    row = lists.rows[key]
    patterns = lists.patterns[lists.offsets[row] : lists.offsets[row + 1]]
    if not lists.compiled[row].is_valid:
        return _compile(patterns)
    states = [zlib.decompress(chunk) for chunk in lists.compiled[row].as_py()]
    type_args = ahocorasick.AHOCORASICK, ahocorasick.STORE_INTS, ahocorasick.KEY_STRING
    max_length = pc.max(pc.utf8_length(patterns)).as_py()
    return ahocorasick.Automaton(states, *type_args, len(patterns), max_length, None)


def _compile(patterns: pa.Array) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for pattern_id, pattern in enumerate(patterns.to_pylist()):
        automaton.add_word(pattern, pattern_id)
    automaton.make_automaton()
    return automaton


def _scan_batch(texts: pa.Array, automata: Iterator) -> Iterator[tuple]:
    """Yield ``(first row index, match counts per row, inclusive end positions, pattern indices)``.

    Texts are decoded in chunks and matches are flushed once the buffer fills, which bounds worker
    memory.
    """
    base_row, buffer, offsets = 0, array("I"), [0]
    decoded = (
        chunk.to_numpy(zero_copy_only=False)
        for chunk in _slice_by_bytes(texts, BYTES_PER_STEP)
    )
    for text, automaton in zip(chain.from_iterable(decoded), automata):
        if text and automaton:
            buffer.extend(chain.from_iterable(automaton.iter(text)))
        offsets.append(len(buffer) // 2)
        if offsets[-1] >= MATCHES_PER_BATCH or base_row + len(offsets) > len(texts):
            pairs = np.frombuffer(buffer, dtype=np.int32)
            yield base_row, np.diff(offsets), pairs[0::2], pairs[1::2]
            base_row = base_row + len(offsets) - 1
            buffer = array("I")
            offsets = [0]


def _bisect_batch(texts: pa.Array, patterns: SortedPatterns) -> Iterator[tuple]:
    """Binary search equivalent of :func:`_scan_batch`, also ordered by end, then start."""
    for chunk, rows, starts, ids in patterns.occurrences(texts):
        ends = starts + patterns.lengths[ids] - 1
        order = np.lexsort((starts, rows << 32 | ends))
        counts = np.bincount(rows, minlength=chunk.stop - chunk.start)
        yield chunk.start, counts, ends[order].astype(np.int32), ids[order]


def _emit_matches(
    rows: np.ndarray, ends: np.ndarray, ids: np.ndarray, patterns: pa.Array
) -> tuple:
    pattern = patterns.take(ids)
    return rows, {
        "position": ends + 1 - pc.utf8_length(pattern).to_numpy(),
        "pattern": pattern,
    }


def _aggregate_by_pattern(
    rows: np.ndarray, ends: np.ndarray, ids: np.ndarray, patterns: pa.Array
) -> tuple:
    shape = [values.max(initial=0) + 1 for values in (rows, ids, ends)]
    groups, ends = np.divmod(
        np.sort(np.ravel_multi_index((rows, ids, ends), shape)), shape[2]
    )
    boundaries = np.flatnonzero(np.diff(groups, prepend=-1, append=-1))
    rows, ids = np.divmod(groups[boundaries[:-1]], shape[1])
    pattern = patterns.take(ids)
    end_offsets = pc.utf8_length(pattern).to_numpy() - 1
    return rows, {
        "pattern": pattern,
        "n_matches": np.diff(boundaries),
        "first_position": (ends[boundaries[:-1]] - end_offsets).astype(np.int32),
        "last_position": (ends[boundaries[1:] - 1] - end_offsets).astype(np.int32),
    }


def _aggregate_across_rows(
    rows: np.ndarray, ends: np.ndarray, ids: np.ndarray, patterns: pa.Array
) -> tuple:
    ids, counts = np.unique(ids, return_counts=True)
    return np.zeros_like(ids), {"pattern": patterns.take(ids), "n_matches": counts}


def _aggregate_by_end(
    rows: np.ndarray, ends: np.ndarray, ids: np.ndarray, patterns: pa.Array
) -> tuple:
    run_starts = run_offsets(rows, ends)[:-1]
    lengths = np.maximum.reduceat(
        pc.utf8_length(patterns.take(ids)).to_numpy(), run_starts
    )
    return rows[run_starts], {"end": ends[run_starts] + 1, "length": lengths}


# Scan outputs, in order: all matches in a block; its matches aggregated by pattern; counts summed
# across blocks and emitted on the first one; and the longest match length at each end position.
MATCHES = ScanOutput("array<struct<position:int,pattern:string>>", _emit_matches)
TALLIES = ScanOutput(
    "array<struct<pattern:string,n_matches:bigint,first_position:int,last_position:int>>",
    _aggregate_by_pattern,
)
POOLED_COUNTS = ScanOutput(
    "array<struct<pattern:string,n_matches:bigint>>", _aggregate_across_rows
)
LONGEST_BY_END = ScanOutput("array<struct<end:int,length:int>>", _aggregate_by_end)
