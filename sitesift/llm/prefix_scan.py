"""Run a deterministic transducer over all chunks of a text in parallel.

Each chunk is represented as a map from entry state to exit state and output count. Composing
these maps is associative, so a parallel prefix scan finds the actual entry state of every
chunk without a sequential pass over the text.
"""

from collections.abc import Callable

import numpy as np

# Vectorized transition function: (states, input symbols) -> (next states, outputs).
Step = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

START = 0


def scan(step: Step, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the entry state and inclusive cumulative output sum for each row of ``chunks``."""
    entry_states, successors, counts = _build_state_maps(step, chunks)
    slots, totals = _compose_prefixes(successors, counts)
    return (
        entry_states[np.arange(len(chunks)), np.concatenate([[0], slots[:-1, 0]])],
        totals[:, 0],
    )


def compute_outputs(step: Step, chunks: np.ndarray) -> np.ndarray:
    """Return the transducer output for every symbol in ``chunks``, in text order."""
    states, _ = scan(step, chunks)
    outputs = []
    for symbols in np.ascontiguousarray(chunks.T):
        states, output = step(states, symbols)
        outputs.append(output)
    return np.stack(outputs, axis=1).ravel()


def _build_state_maps(
    step: Step, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the entry state, successor slot and output count tables, indexed by chunk and slot.

    A transducer may have millions of states, but a chunk can only start in an exit state of the
    previous chunk. Each chunk is therefore run from ``START``, then from each new exit state of
    its predecessor. Tokenizer state depends mostly on recent input, so two passes usually suffice.
    """
    n_chunks = len(chunks)
    entry_states = np.full((n_chunks + 1, 1), START, np.int64)
    successors, counts = [], []
    while len(active := np.flatnonzero(entry_states[:-1, -1] >= 0)):
        states = entry_states[active, -1]
        count = np.zeros(len(active), np.int64)
        for symbols in np.ascontiguousarray(chunks[active].T):
            states, output = step(states, symbols)
            count += output
        entry_states = np.column_stack([entry_states, np.full(n_chunks + 1, -1)])
        is_new = (entry_states[active + 1] != states[:, None]).all(axis=1)
        entry_states[active[is_new] + 1, -1] = states[is_new]
        slots = (entry_states[active + 1] == states[:, None]).argmax(axis=1)
        for columns, values in ((successors, slots), (counts, count)):
            columns.append(np.zeros(n_chunks, np.int64))
            columns[-1][active] = values
    return entry_states, np.column_stack(successors), np.column_stack(counts)


def _compose_prefixes(
    slots: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace map ``n`` with the composition of maps 0 to ``n``, doubling the stride each pass."""
    stride = 1
    while stride < len(slots):
        prev_slots = slots[:-stride]
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], prev_slots, axis=1
        )
        slots[stride:] = np.take_along_axis(slots[stride:], prev_slots, axis=1)
        stride *= 2
    return slots, counts
