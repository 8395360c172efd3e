"""Data-parallel execution of a deterministic finite-state transducer.

The input is split into chunks that are processed in lockstep, one symbol per step. Since a chunk's
start state is not known in advance, each chunk gets a state map from every candidate start state
to the resulting end state and emitted count. Map composition is associative, so a prefix scan
resolves every chunk's actual start state and cumulative count in a logarithmic number of steps
(Ladner and Fischer, 1980; Mytkowicz, Musuvathi and Schulte, 2014).
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

START = 0
CHUNK_SYMBOLS = 128

# Vectorized transition function: (states, symbols) -> (next states, emissions).
Step = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


class StateMaps(NamedTuple):
    """State maps for all chunks, with one entry per chunk and candidate start state.

    Entry 0 belongs to the first chunk. An entry's ``successor`` is the index of the next chunk's
    entry for its end state, and its row of ``emissions`` has one value per symbol.
    """

    states: np.ndarray
    successor: np.ndarray
    emissions: np.ndarray


class Run(NamedTuple):
    """Each chunk's start state, per-symbol emissions, and the total emitted by earlier chunks."""

    states: np.ndarray
    emissions: np.ndarray
    before: np.ndarray

    def emitted_before(self, positions: np.ndarray) -> np.ndarray:
        """Return the exclusive prefix sum of emissions at each position."""
        chunk_size = self.emissions.shape[1]
        chunk_ids, offsets = np.divmod(positions, chunk_size)
        mask = np.arange(chunk_size) < offsets[:, None]
        return self.before[chunk_ids] + (self.emissions[chunk_ids] * mask).sum(
            axis=1, dtype=np.int64
        )


def transduce(
    step: Step, symbols: np.ndarray, chunk_size: int = CHUNK_SYMBOLS, start: int = START
) -> Run:
    """Run a transducer over ``symbols``. The last chunk is always partial and is zero-padded."""
    num_chunks = len(symbols) // chunk_size + 1
    padded = np.zeros(num_chunks * chunk_size, symbols.dtype)
    padded[: len(symbols)] = symbols
    maps = build_state_maps(step, padded.reshape(num_chunks, chunk_size), start)
    entry_ids, prefix_sums = prefix_scan(maps, num_chunks)
    return Run(maps.states[entry_ids], maps.emissions[entry_ids], prefix_sums)


def build_state_maps(step: Step, chunks: np.ndarray, start: int = START) -> StateMaps:
    """Build each chunk's state map for ``START`` and every end state of the previous chunk.

    Runs from different states converge quickly, so most maps need only two entries, regardless of
    how many states the transducer has.
    """
    visited = np.empty(0, np.int64)
    frontier = np.arange(len(chunks), dtype=np.int64) << 32 | START
    frontier[0] = start
    next_keys, emissions = [], []
    while frontier.size:
        chunk_ids = frontier >> 32
        states = frontier & 0xFFFFFFFF
        columns = np.ascontiguousarray(chunks[chunk_ids].T)
        emitted = np.empty(columns.shape, np.uint16)
        for offset, column in enumerate(columns):
            states, emitted[offset] = step(states, column)
        next_keys.append(
            np.where(
                chunk_ids + 1 < len(chunks), (chunk_ids + 1) << 32 | states, frontier
            )
        )
        emissions.append(emitted.T)
        visited = np.concatenate([visited, frontier])
        frontier = np.setdiff1d(next_keys[-1], visited)
    order = np.argsort(visited)
    successor = order[np.searchsorted(visited[order], np.concatenate(next_keys))]
    return StateMaps(visited & 0xFFFFFFFF, successor, np.concatenate(emissions))


def prefix_scan(maps: StateMaps, num_chunks: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's resolved state map entry and the total emitted by earlier chunks.

    Each step composes maps covering ``span`` chunks into maps covering twice as many (pointer
    jumping), which doubles the number of resolved chunks.
    """
    successor = maps.successor
    totals = maps.emissions.sum(axis=1, dtype=np.int64)
    entry_ids = np.zeros(num_chunks, np.int64)
    prefix_sums = np.zeros(num_chunks, np.int64)
    span = 1
    while span < num_chunks:
        resolved = slice(0, min(span, num_chunks - span))
        entry_ids[span : 2 * span] = successor[entry_ids[resolved]]
        prefix_sums[span : 2 * span] = (
            prefix_sums[resolved] + totals[entry_ids[resolved]]
        )
        successor, totals = successor[successor], totals + totals[successor]
        span *= 2
    return entry_ids, prefix_sums
