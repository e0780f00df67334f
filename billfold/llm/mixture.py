"""Closed-form deficit round-robin scheduling of token queues, computable from any offset.

In each *cycle*, every queue in turn adds its *quantum* to its deficit, emits as many whole tokens
as the deficit covers, and carries over the remainder. The quanta sum to one window, so each window
mixes the queues in their target proportions, and shares smaller than one token accumulate over
several windows.

The quantum is constant, so after ``n`` cycles a queue has emitted the integer part of ``n`` quanta
and its deficit is the remainder. A task can therefore compute its exact starting deficits without
waiting for earlier windows or partitions. Quanta are token counts stored as fixed-point integers.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from billfold.llm.batches import ranges, run_start_mask

PARTS_PER_TOKEN = 2**12


class Pieces(NamedTuple):
    """Runs of a document's tokens that are contiguous within one window."""

    document: np.ndarray
    start: np.ndarray
    length: np.ndarray
    position: np.ndarray


class Schedule(NamedTuple):
    """A schedule defined by the window size and each queue's quantum and total token count."""

    window: int
    quanta: np.ndarray
    totals: np.ndarray

    @classmethod
    def of(
        cls, window: int, weights: Sequence[float], totals: Sequence[int]
    ) -> "Schedule":
        """Build a schedule from positive ``weights``. An empty queue's share goes to the others."""
        quanta = np.rint(np.divide(weights, sum(weights)) * window * PARTS_PER_TOKEN)
        return cls(
            window, np.maximum(quanta, 1).astype(np.int64), np.array(totals, np.int64)
        )

    def sent(self, queue: np.ndarray | int, cycles: np.ndarray) -> np.ndarray:
        """Return the number of tokens a queue has emitted after the given number of cycles."""
        quantum = self.quanta[queue]
        total = self.totals[queue]
        # Cap the cycle count once the queue is exhausted to avoid int64 overflow.
        credit = np.minimum(cycles, total * PARTS_PER_TOKEN // quantum + 1) * quantum
        return np.minimum(credit // PARTS_PER_TOKEN, total)

    def cycle_of(self, queue: np.ndarray, token_offset: np.ndarray) -> np.ndarray:
        """Return the zero-based cycle in which a queue emits the token at ``token_offset``."""
        return ((token_offset + 1) * PARTS_PER_TOKEN - 1) // self.quanta[queue]

    def place(
        self, queues: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> Pieces:
        """Map documents to output positions, given their queues, token ``offsets`` and ``lengths``.

        A position is the number of tokens emitted earlier across all queues.
        """
        first_cycle = self.cycle_of(queues, offsets)
        n_turns = self.cycle_of(queues, offsets + lengths - 1) - first_cycle + 1
        # If a queue's quantum is less than one token, use one turn per token instead of per cycle.
        is_sparse = n_turns > lengths
        n_turns = np.minimum(n_turns, lengths)
        doc_idx = np.repeat(np.arange(len(n_turns)), n_turns)
        step = ranges(0, n_turns)
        queue, offset = queues[doc_idx], offsets[doc_idx]
        cycle = np.where(
            is_sparse[doc_idx],
            self.cycle_of(queue, offset + step),
            first_cycle[doc_idx] + step,
        )

        sent_before = self.sent(queue, cycle)
        begin = np.maximum(sent_before, offset)
        end = np.minimum(self.sent(queue, cycle + 1), offset + lengths[doc_idx])
        position = begin - sent_before
        for other_queue in range(len(self.quanta)):
            position += self.sent(other_queue, cycle + (other_queue < queue))
        runs = _merge_adjacent_runs(
            Pieces(doc_idx, begin - offset, end - begin, position)
        )
        return self._cut_at_windows(runs)

    def _cut_at_windows(self, runs: Pieces) -> Pieces:
        first_window = runs.position // self.window
        n_windows = (runs.position + runs.length - 1) // self.window - first_window + 1
        doc_idx, start, length, position = (
            np.repeat(column, n_windows) for column in runs
        )
        window_start = ranges(first_window, n_windows) * self.window
        begin = np.maximum(position, window_start)
        end = np.minimum(position + length, window_start + self.window)
        return Pieces(doc_idx, start + begin - position, end - begin, begin)


def _merge_adjacent_runs(runs: Pieces) -> Pieces:
    """Merge runs of the same document that are contiguous in the output."""
    start_idx = np.flatnonzero(
        run_start_mask(runs.document) | run_start_mask(runs.position - runs.start)
    )
    lengths = np.add.reduceat(runs.length, start_idx)
    return Pieces(
        runs.document[start_idx],
        runs.start[start_idx],
        lengths,
        runs.position[start_idx],
    )
