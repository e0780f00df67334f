"""Suffix automaton of a sample text, with vectorised cross-parsing of other texts against it."""

from typing import NamedTuple

import numpy as np

# This byte never occurs in valid UTF-8, so it is safe to use as padding.
PADDING = 0xFF


class SuffixAutomaton(NamedTuple):
    """Edge list of the minimal automaton that matches every substring of a text from state 0."""

    sources: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, text: bytes) -> "SuffixAutomaton":
        """Build the automaton of a non-empty text, one byte at a time (Blumer et al., 1985)."""
        edges: list[dict[int, int]] = [{}]
        max_length, link, last = [0], [-1], 0

        def add_state(length: int, suffix_link: int, outgoing: dict[int, int]) -> int:
            max_length.append(length)
            link.append(suffix_link)
            edges.append(outgoing)
            return len(edges) - 1

        for byte in text:
            state, last = last, add_state(max_length[last] + 1, 0, {})
            while state >= 0 and byte not in edges[state]:
                edges[state][byte] = last
                state = link[state]
            if state < 0:
                continue
            next_state = link[last] = edges[state][byte]
            if max_length[next_state] > max_length[state] + 1:
                clone = add_state(
                    max_length[state] + 1, link[next_state], dict(edges[next_state])
                )
                link[next_state] = link[last] = clone
                while state >= 0 and edges[state][byte] == next_state:
                    edges[state][byte] = clone
                    state = link[state]
        edge_list = [
            (state, *edge) for state, out in enumerate(edges) for edge in out.items()
        ]
        return cls(*np.array(edge_list, np.int32).T)

    def count_phrases(self, byte_matrix: np.ndarray) -> np.ndarray:
        """Count the phrases in the greedy parse of each column of bytes.

        A phrase is the longest match found in the sample, or a single byte absent from the sample.
        """
        table, phrase_start_offset = self._parsing_table()
        symbol_ids = self._symbol_numbers()
        state, phrase_counts = np.zeros((2, byte_matrix.shape[1]), np.int32)
        for row in byte_matrix:
            state = table.take(state + symbol_ids.take(row))
            phrase_counts += state >= phrase_start_offset
        return phrase_counts

    def _symbol_numbers(self) -> np.ndarray:
        """Map bytes to symbol ids: 0 for padding, 1 if absent from the sample, else a unique id."""
        alphabet = np.unique(self.symbols)
        symbol_ids = np.ones(256, np.int32)
        symbol_ids[alphabet] = np.arange(len(alphabet)) + 2
        symbol_ids[PADDING] = 0
        return symbol_ids

    def _parsing_table(self) -> tuple[np.ndarray, int]:
        """Return a complete, flattened transition table and the offset of its phrase-start states.

        A missing edge becomes a transition to an extra phrase-start state for that symbol. This
        state behaves like a match of that single symbol, and entering it counts as a new phrase.
        States are encoded as their row offsets. State 0 has no match in progress.
        """
        symbols = self._symbol_numbers()[self.symbols]
        num_states = self.targets.max() + 1
        width = symbols.max() + 1
        fallback_row = (num_states + np.arange(width, dtype=np.int32)) * width
        fallback_row[0] = 0
        table = np.tile(fallback_row, (num_states + width, 1))
        from_root = self.sources == 0
        table[self.sources[~from_root], symbols[~from_root]] = (
            self.targets[~from_root] * width
        )
        table[num_states + symbols[from_root]] = table[self.targets[from_root]]
        return table.ravel(), num_states * width
