"""Deterministic finite-state transducers, vectorized over chunks and combined by a prefix scan."""

from __future__ import annotations

from array import array
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from lumenfold.llm.batches import concat_ranges

SYMBOL_BITS = 21
# A transition is bit-packed into one integer: next state, token offset and token count.
LISTING_BITS, COUNT_BITS = 27, 12
COUNT_MASK = 2**COUNT_BITS - 1
ABSENT = -1
# Above this size, the transition cache is cleared and transitions are recompiled on demand.
MAX_TRANSITIONS = 1_500_000

Step = Callable[[str, str], tuple[str, list[int]]]


class _TransitionTable:
    """Linear-probing hash table of non-negative integers with vectorized lookup and insert."""

    def __init__(self, bits: int = 16) -> None:
        self.size, self._bits = 0, bits
        self._rows = np.full((2**bits, 2), ABSENT, np.int64)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * 0x9E3779B97F4A7C15 >> 64 - self._bits).view(
            np.int64
        )

    def get(self, keys: np.ndarray) -> np.ndarray:
        slots = self._home(keys)
        stored_keys, values = self._rows.take(slots, axis=0).T
        pending = np.flatnonzero((stored_keys != keys) & (stored_keys != ABSENT))
        while len(pending):
            slots[pending] += 1
            stored_keys, values[pending] = self._rows.take(
                slots[pending], axis=0, mode="wrap"
            ).T
            pending = pending[(stored_keys != keys[pending]) & (stored_keys != ABSENT)]
        return values

    def add(self, rows: np.ndarray) -> None:
        """Insert ``(key, value)`` rows. The keys must not already be in the table."""
        self.size += len(rows)
        if 2 * self.size > len(self._rows):
            rows = np.concatenate([rows, self._rows[self._rows[:, 0] != ABSENT]])
            self._bits = (2 * self.size).bit_length()
            self._rows = np.full((2**self._bits, 2), ABSENT, np.int64)
        slots = self._home(rows[:, 0])
        while len(rows):
            is_free = self._rows[slots, 0] == ABSENT
            self._rows[slots[is_free]] = rows[is_free]
            collided = self._rows[slots, 0] != rows[:, 0]
            rows = rows[collided]
            slots = (slots[collided] + 1) % len(self._rows)


@dataclass(frozen=True)
class ChunkStateMaps:
    """The exit state and token count of each chunk, for every candidate entry state.

    Starting in state ``entries[c, i]``, chunk ``c`` emits ``counts[c, i]`` tokens and ends in
    state ``exits[c, i]``.
    """

    entries: np.ndarray
    exits: np.ndarray
    counts: np.ndarray

    def successors(self) -> np.ndarray:
        """Return each exit state's index in the next chunk's entry states, or ``ABSENT``."""
        indices = np.full(self.exits.shape, ABSENT)
        for i in range(self.entries.shape[1]):
            indices[:-1][self.exits[:-1] == self.entries[1:, i, None]] = i
        indices[-1] = np.arange(indices.shape[1])
        return indices

    def scan(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each chunk's cumulative token count and exit state, from ``entries[0, 0]``.

        Map composition is associative, so each step doubles the number of chunks a map covers.
        """
        indices = self.successors()
        counts = self.counts.copy()
        stride = 1
        while stride < len(indices):
            intermediate = indices[:-stride]
            counts[stride:] = counts[:-stride] + np.take_along_axis(
                counts[stride:], intermediate, 1
            )
            indices[stride:] = np.take_along_axis(indices[stride:], intermediate, 1)
            stride *= 2
        return (
            counts[:, 0],
            self.exits[np.arange(len(indices)), np.append(0, indices[:-1, 0])],
        )


def _summarize_transitions(path: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the exit state and total token count of each chunk."""
    return path[-1] >> LISTING_BITS + COUNT_BITS, sum(
        transitions & COUNT_MASK for transitions in path
    )


class Transducer:
    """Table-driven implementation of ``step(state, character) -> (next state, emitted tokens)``.

    A tokenizer has too many states to enumerate, so transitions are compiled lazily on first
    use. ``reset`` is a character that transitions from every state to ``start``.
    """

    # Number of preceding characters used to predict a chunk's entry state.
    LOOKBACK = 24

    def __init__(self, step: Step, start: str, reset: str) -> None:
        self.start = start
        self.reset = reset
        self._step = step
        self._forget()

    def _forget(self) -> None:
        self._states, self._numbers, self._table = (
            [self.start],
            {self.start: 0},
            _TransitionTable(),
        )
        self._tokens = array("I")

    def _number(self, state: str) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id

    def _compile(self, key: int) -> int:
        state_id, symbol = divmod(key, 2**SYMBOL_BITS)
        next_state, tokens = self._step(self._states[state_id], chr(symbol))
        packed = self._number(next_state) << LISTING_BITS | len(self._tokens)
        self._tokens.extend(tokens)
        return packed << COUNT_BITS | len(tokens)

    def _walk(self, chunks: np.ndarray, states: np.ndarray) -> np.ndarray:
        """Run all rows of code points in lockstep and return the transitions by (step, chunk)."""
        path = chunks.T.astype(np.int64, order="C")
        for transitions in path:
            keys = states << SYMBOL_BITS | transitions
            transitions[:] = self._table.get(keys)
            if len(missing := np.flatnonzero(transitions == ABSENT)):
                new_keys, inverse = np.unique(keys[missing], return_inverse=True)
                compiled = np.fromiter(map(self._compile, new_keys.tolist()), np.int64)
                self._table.add(np.column_stack([new_keys, compiled]))
                transitions[missing] = compiled[inverse]
            states = transitions >> LISTING_BITS + COUNT_BITS
        return path

    def _state_maps(
        self, chunks: np.ndarray, initial_state: str
    ) -> tuple[ChunkStateMaps, np.ndarray]:
        """Return the chunk state maps and the transitions taken from the predicted entry states.

        A reset in the lookback window leaves a chunk only one possible entry state. Other chunks
        gain entry states until they cover every exit state of the previous chunk. They also try
        states that an earlier chunk was missing, because in a long repetitive run the same state
        would otherwise propagate by only one chunk per iteration.
        """
        if self._table.size > MAX_TRANSITIONS:
            self._forget()
        lookback = np.roll(chunks[:, -self.LOOKBACK :], 1, axis=0)
        reset_mask = np.logical_or.accumulate(
            lookback[:, ::-1] == ord(self.reset), axis=1
        )[:, ::-1]
        lookback[reset_mask] = ord(self.reset)
        predicted, _ = _summarize_transitions(
            self._walk(lookback, np.zeros(len(chunks), np.int64))
        )
        predicted[0] = self._number(initial_state)
        path = self._walk(chunks, predicted)
        columns = [np.stack([predicted, *_summarize_transitions(path)])]
        while True:
            maps = ChunkStateMaps(*np.stack(columns, axis=2))
            is_unmatched = maps.successors() == ABSENT
            is_incomplete = np.roll(is_unmatched.any(axis=1), 1)
            if not is_incomplete.any():
                return maps, path
            last_incomplete = np.maximum.accumulate(
                is_incomplete * np.arange(len(chunks))
            )
            selected = np.flatnonzero(
                is_incomplete | (~reset_mask[:, 0] & (last_incomplete > 0))
            )
            source = last_incomplete[selected] - 1
            states = maps.exits[source, is_unmatched[source].argmax(axis=1)]
            columns.append(columns[0].copy())
            columns[-1][:, selected] = states, *_summarize_transitions(
                self._walk(chunks[selected], states)
            )

    def running_counts(self, chunks: np.ndarray, state: str) -> tuple[np.ndarray, str]:
        """Run ``chunks`` from ``state``; return cumulative counts per chunk and the final state."""
        maps, _ = self._state_maps(chunks, state)
        counts, exits = maps.scan()
        return counts, self._states[exits[-1]]

    def tokens(
        self, chunks: np.ndarray, state: str
    ) -> tuple[np.ndarray, str, np.ndarray]:
        """Like :meth:`running_counts`, but also return the emitted tokens."""
        maps, path = self._state_maps(chunks, state)
        counts, exits = maps.scan()
        mispredicted = 1 + np.flatnonzero(exits[:-1] != maps.entries[1:, 0])
        path[:, mispredicted] = self._walk(
            chunks[mispredicted], exits[mispredicted - 1]
        )
        emitting = path.T[(path & COUNT_MASK != 0).T]
        indices = concat_ranges(
            emitting >> COUNT_BITS & 2**LISTING_BITS - 1, emitting & COUNT_MASK
        )
        return (
            counts,
            self._states[exits[-1]],
            np.frombuffer(self._tokens, np.uint32)[indices],
        )
