"""Vectorized graph traversals over all automata in an Arrow batch, using flat arrays.

Each state's key holds its row index in the upper 32 bits, so the automata form a single graph.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from needlemill.functions.ragged import (
    code_points,
    find_sorted,
    flat_lists,
    list_array,
    offsets_from_lengths,
    find_segment_indices,
    ranges,
    row_keys,
)

CODE_POINT_BITS = 21
UNREACHED = 2**31 - 1


class _BfsResult(NamedTuple):
    """The result of a breadth-first search that visits edges in input order.

    Attributes:
        keys: the distinct state keys, ascending. Other fields identify states by their index here.
        sources: each edge's source state.
        depths: each state's distance from a root, or -1 if it is unreachable.
        entries: the index of the edge through which each state was first reached.
    """

    keys: np.ndarray
    sources: np.ndarray
    depths: np.ndarray
    entries: np.ndarray


def reached_states(sources: pa.Array, targets: pa.Array, roots: pa.Array) -> pa.Array:
    """Return the states reachable from each row's roots, including the roots."""
    bfs = _run_bfs(sources, targets, roots)
    keys = bfs.keys[bfs.depths >= 0]
    return list_array(keys.astype(np.int32), keys >> 32, len(roots))


def edge_depths(sources: pa.Array, targets: pa.Array, roots: pa.Array) -> pa.Array:
    """Return each edge's source depth plus one, or null if the source is unreachable."""
    bfs = _run_bfs(sources, targets, roots)
    depths = (bfs.depths[bfs.sources] + 1).astype(np.int32)
    return list_array(
        pa.array(depths, mask=depths == 0), bfs.keys[bfs.sources] >> 32, len(roots)
    )


def spelled_words(
    sources: pa.Array,
    symbols: pa.Array,
    targets: pa.Array,
    roots: pa.Array,
    wanted: pa.Array,
) -> pa.Array:
    """Concatenate the symbols on the BFS path to each ``wanted`` state; null if unreachable."""
    bfs = _run_bfs(sources, targets, roots)
    keys = row_keys(wanted)
    states = find_sorted(bfs.keys, keys)
    depths = np.where(states < 0, -1, bfs.depths[states])
    offsets = offsets_from_lengths(np.maximum(depths, 0))
    path_edges = np.empty(offsets[-1], np.int64)
    cursors = offsets[1:][depths > 0]
    states = states[depths > 0]
    while len(states):
        path_edges[cursors - 1] = bfs.entries[states]
        states = bfs.sources[bfs.entries[states]]
        states, cursors = (
            states[bfs.depths[states] > 0],
            cursors[bfs.depths[states] > 0] - 1,
        )
    path_symbols = pa.LargeListArray.from_arrays(
        offsets, symbols.flatten().take(path_edges)
    )
    words = pc.if_else(depths >= 0, pc.binary_join(path_symbols, ""), None)
    return list_array(words, keys >> 32, len(roots))


def traces(
    bundles: pa.Array,
    sources: pa.Array,
    symbols: pa.Array,
    targets: pa.Array,
    accepting: pa.Array,
) -> pa.Array:
    """Run all texts through their rows' automata in lockstep, starting from state 0.

    Returns a ``(stopped_at, final_state, accept_ends)`` struct for each text.
    """
    texts, rows = flat_lists(bundles)
    chars, offsets = code_points(texts)
    keys, (src, dst, states) = _factorize_keys(
        row_keys(sources), row_keys(targets), rows << 32
    )
    edge_keys = src << CODE_POINT_BITS | code_points(symbols.flatten())[0]
    edge_keys, dst = np.sort(edge_keys), dst[np.argsort(edge_keys)]
    is_accepting = np.isin(keys, row_keys(accepting))
    is_match_end = np.zeros(len(chars), bool)

    cursors = offsets[:-1].copy()
    active = np.flatnonzero(np.diff(offsets))
    while len(active):
        edges = find_sorted(
            edge_keys, states[active] << CODE_POINT_BITS | chars[cursors[active]]
        )
        active = active[edges >= 0]
        next_states = dst[edges[edges >= 0]]
        states[active], is_match_end[cursors[active]] = (
            next_states,
            is_accepting[next_states],
        )
        cursors[active] += 1
        active = active[cursors[active] < offsets[active + 1]]

    ends = np.flatnonzero(is_match_end)
    text_ids = find_segment_indices(ends, offsets)
    fields = {
        "stopped_at": pa.array(
            cursors - offsets[:-1], pa.int32(), mask=cursors == offsets[1:]
        ),
        "final_state": keys[states].astype(np.int32),
        "accept_ends": list_array(
            (ends - offsets[text_ids]).astype(np.int32), text_ids, len(texts)
        ),
    }
    return list_array(
        pa.StructArray.from_arrays(fields.values(), list(fields)), rows, len(bundles)
    )


def inherited_targets(
    states: pa.Array, links: pa.Array, sources: pa.Array, targets: pa.Array
) -> pa.Array:
    """Follow each state's link chain to the first state in ``sources`` and inherit its target.

    Returns ``(state, to_state)`` for the states that are not in ``sources``. ``to_state`` is null
    if the links form a cycle, or end at a state that is in neither ``states`` nor ``sources``.
    """
    keys, (state_ids, link_ids, src) = _factorize_keys(
        *map(row_keys, (states, links, sources))
    )
    ancestors = np.arange(len(keys))
    edge_by_state = np.full(len(keys), -1)
    ancestors[state_ids] = link_ids
    ancestors[src], edge_by_state[src] = src, np.arange(len(src))
    for _ in range(int(pc.max(pc.list_value_length(states)).as_py()).bit_length()):
        ancestors = ancestors[ancestors]

    state_ids = state_ids[edge_by_state[state_ids] < 0]
    edge_ids = edge_by_state[ancestors[state_ids]]
    to_states = targets.flatten().take(pa.array(edge_ids, mask=edge_ids < 0))
    fields = [keys[state_ids].astype(np.int32), to_states]
    edges = pa.StructArray.from_arrays(fields, ["state", "to_state"])
    return list_array(edges, keys[state_ids] >> 32, len(states))


def relaxed_depths(
    known: pa.Array,
    offered: pa.Array,
    offers: pa.Array,
    sources: pa.Array,
    targets: pa.Array,
) -> pa.Array:
    """Apply candidate depths (``offers``) to each row's ``known`` depths and relax its edges.

    States index into the depth list, which grows as needed and holds null for unknown depths.
    Depths are settled in ascending order, so no edge is traversed twice.
    """
    sizes = pc.list_value_length(known).fill_null(0).to_numpy().astype(np.int64)
    (values, rows), positions = flat_lists(known), ranges(0, sizes)
    flattened = map(flat_lists, (offered, sources, targets))
    state_arrays = [(states.to_numpy(), row_ids) for states, row_ids in flattened]
    for states, row_ids in state_arrays:
        np.maximum.at(sizes, row_ids, states + 1)
    offsets = offsets_from_lengths(sizes)
    depths = np.full(offsets[-1], UNREACHED, np.int32)
    depths[offsets[rows] + positions] = values.fill_null(UNREACHED).to_numpy()

    pending, src, dst = (offsets[row_ids] + states for states, row_ids in state_arrays)
    dst = dst[np.argsort(src)]
    out_degrees = np.bincount(src, minlength=len(depths))
    edge_offsets = offsets_from_lengths(out_degrees)
    offers = offers.flatten().to_numpy()
    pending = pending[np.argsort(offers)]
    offers = np.sort(offers)
    frontier = dst[:0]
    depth = 0
    while len(frontier) or len(pending):
        depth = depth + 1 if len(frontier) else offers[0]
        n_ready = np.searchsorted(offers, depth, "right")
        frontier = np.concatenate([frontier, pending[:n_ready]])
        settled = np.unique(frontier[depths[frontier] > depth])
        depths[settled], pending, offers = depth, pending[n_ready:], offers[n_ready:]
        frontier = dst[ranges(edge_offsets[settled], out_degrees[settled])]
    nullable_depths = pa.array(depths, mask=depths == UNREACHED)
    return pa.ListArray.from_arrays(offsets.astype(np.int32), nullable_depths)


def _factorize_keys(*keys: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the sorted unique keys, and each input array encoded as indices into them."""
    unique_keys, indices = np.unique(np.concatenate(keys), return_inverse=True)
    return unique_keys, np.split(indices, np.cumsum([len(part) for part in keys[:-1]]))


def _run_bfs(sources: pa.Array, targets: pa.Array, roots: pa.Array) -> _BfsResult:
    keys, (src, dst, frontier) = _factorize_keys(
        *map(row_keys, (sources, targets, roots))
    )
    edges_by_src = np.argsort(src, kind="stable")
    out_degrees = np.bincount(src, minlength=len(keys))
    edge_offsets, (depths, parent_edges) = offsets_from_lengths(out_degrees), np.full(
        (2, len(keys)), -1
    )
    depths[frontier] = 0
    while len(frontier):
        edges = edges_by_src[ranges(edge_offsets[frontier], out_degrees[frontier])]
        edges = edges[depths[dst[edges]] < 0]
        edges = edges[np.sort(np.unique(dst[edges], return_index=True)[1])]
        frontier = dst[edges]
        depths[frontier], parent_edges[frontier] = depths[src[edges]] + 1, edges
    return _BfsResult(keys, src, depths, parent_edges)
