"""Composition and vectorized execution of deterministic weighted finite-state transducers.

Each arc stores the *names* of its weights. Composition concatenates the names, and their values are
summed only at scoring time, so one compiled transducer can be reused while the values are fitted.
"""

from collections.abc import Callable, Hashable, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np

from needlemill.functions.ragged import ranges

PIECE_SYMBOLS = 256

Arc = tuple[Hashable, Hashable, tuple[str, ...]]


class Transducer(NamedTuple):
    """A start state and a transition function: (state, input) -> (next state, output, weights)."""

    start: Hashable
    step: Callable[[Hashable, Hashable], Arc]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return a transducer that feeds the output of ``first`` into ``second``."""

    def step(states: tuple[Hashable, Hashable], symbol: Hashable) -> Arc:
        first_state, intermediate, first_weights = first.step(states[0], symbol)
        second_state, output, second_weights = second.step(states[1], intermediate)
        return (first_state, second_state), output, first_weights + second_weights

    return Transducer((first.start, second.start), step)


class CompiledTransducer(NamedTuple):
    """Transition tables indexed by reachable state and input symbol. State 0 is the start state.

    Attributes:
        targets: the target state of each arc.
        labels: each arc's index into ``weights``, where 0 means no weights.
        weights: the distinct combinations of weight names.
    """

    targets: np.ndarray
    labels: np.ndarray
    weights: list[tuple[str, ...]]

    def run(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        states: np.ndarray | int = 0,
    ) -> np.ndarray:
        """Run non-empty slices of ``symbols`` in lockstep, each from its own initial state.

        Long slices are split into chunks, which are run once their initial states are resolved.
        Returns the label of the arc taken at each symbol.
        """
        n_chunks = -(-(ends - starts) // PIECE_SYMBOLS)
        chunk_indices = ranges(0, n_chunks)
        states = np.repeat(np.broadcast_to(states, len(starts)), n_chunks)
        starts = np.repeat(starts, n_chunks) + chunk_indices * PIECE_SYMBOLS
        ends = np.minimum(np.repeat(ends, n_chunks), starts + PIECE_SYMBOLS)
        if len(non_final := np.flatnonzero(chunk_indices[1:])):
            end_states = self._outcomes(symbols, starts[non_final], states[non_final])
            for chunk, start in zip(non_final.tolist(), starts[non_final].tolist()):
                states[chunk + 1] = end_states[start, int(states[chunk])]

        arc_labels = np.zeros(len(symbols), self.labels.dtype)
        while len(starts):
            arcs = states, symbols[starts]
            arc_labels[starts] = self.labels[arcs]
            active = starts + 1 < ends
            states = self.targets[arcs][active]
            starts = starts[active] + 1
            ends = ends[active]
        return arc_labels

    def _outcomes(
        self, symbols: np.ndarray, starts: np.ndarray, states: np.ndarray
    ) -> dict[tuple[int, int], int]:
        """Map each full chunk's (start offset, possible initial state) to its end state.

        Every chunk is first run speculatively from the states that self-loop on input 0, since
        these capture all long-lived state. It is then run from the end states of the preceding
        chunk.
        """
        stable_states = np.flatnonzero(
            self.targets[:, 0] == np.arange(len(self.targets))
        ).tolist()
        end_states = {}
        chunk_starts = set(starts.tolist())
        pending = {
            *product(chunk_starts, stable_states),
            *zip(starts.tolist(), states.tolist()),
        }
        while pending := list(pending - end_states.keys()):
            offsets, current_states = np.array(pending).T
            for step in range(PIECE_SYMBOLS):
                current_states = self.targets[current_states, symbols[offsets + step]]
            end_states.update(zip(pending, current_states.tolist()))
            successors = zip(
                (offsets + PIECE_SYMBOLS).tolist(), current_states.tolist()
            )
            pending = {pair for pair in successors if pair[0] in chunk_starts}
        return end_states


def compile_transducer(
    transducer: Transducer, alphabet: Sequence[Hashable]
) -> CompiledTransducer:
    """Build transition tables for the reachable states, indexing inputs in ``alphabet`` order."""
    states = [transducer.start]
    state_ids = {transducer.start: 0}
    label_ids = {(): 0}
    arcs = []
    for state in states:
        for symbol in alphabet:
            target, _, weights = transducer.step(state, symbol)
            if target not in state_ids:
                state_ids[target] = len(states)
                states.append(target)
            arcs.append(
                (state_ids[target], label_ids.setdefault(weights, len(label_ids)))
            )
    tables = np.array(arcs, np.int32).T.reshape(2, len(states), len(alphabet))
    return CompiledTransducer(*tables, list(label_ids))
