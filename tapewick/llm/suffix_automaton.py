"""Word-level suffix automaton for one reference shard (Blumer et al., Theoretical Computer Science 40, 1985).

For n words it has fewer than 2n states and 3n edges. It is stored in flat arrays so that it can be
sent to other tasks and traversed without being rebuilt.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tapewick.llm.arrays import lengths_to_offsets, row_indices, to_list_array

AUTOMATON_SCHEMA = """vocabulary array<string>, edge_bounds array<int>, edge_symbols array<int>, edge_targets array<int>,
    links array<int>, lengths array<int>, first_doc_ids array<bigint>"""

_SEPARATOR, _UNKNOWN = -1, -2


class SuffixAutomaton(NamedTuple):
    """An array-backed suffix automaton whose symbols are indices into `vocabulary`.

    Each state stores its outgoing edges (sorted by symbol), its suffix link, the length of its longest
    sequence, and the lowest id of any document containing its sequences.
    """

    vocabulary: pa.Array
    edge_bounds: pa.Array
    edge_symbols: pa.Array
    edge_targets: pa.Array
    links: pa.Array
    lengths: pa.Array
    first_doc_ids: pa.Array

    @classmethod
    def build(cls, doc_ids: np.ndarray, passages: pa.ListArray) -> SuffixAutomaton:
        """Build an automaton from passages (lists of words), which must be sorted by ascending document id."""
        words = passages.flatten().dictionary_encode()
        word_counts = pc.list_value_length(passages).to_numpy()
        symbols = np.insert(
            words.indices.to_numpy(), lengths_to_offsets(word_counts)[1:], _SEPARATOR
        )
        edges, links, lengths, first_end_positions = _build_states(symbols.tolist())
        out_degrees = np.fromiter(map(len, edges), np.int64)
        edge_symbols = np.fromiter(chain.from_iterable(edges), np.int32)
        edge_targets = np.fromiter(
            chain.from_iterable(map(dict.values, edges)), np.int32
        )
        order = np.argsort((row_indices(out_degrees) << 32) + edge_symbols)
        int_fields = (
            lengths_to_offsets(out_degrees),
            edge_symbols[order],
            edge_targets[order],
            links,
            lengths,
        )
        first_doc_ids = np.repeat(doc_ids, word_counts + 1)[first_end_positions]
        return cls(
            words.dictionary,
            *(pa.array(values, pa.int32()) for values in int_fields),
            pa.array(first_doc_ids),
        )

    @classmethod
    def from_row(cls, automata: pa.Table, row: int) -> SuffixAutomaton:
        """Return a zero-copy view of the automaton in one row of a table with the `AUTOMATON_SCHEMA` columns."""
        return cls(*(automata[name][row].values for name in cls._fields))

    def to_row(self) -> dict[str, pa.ListArray]:
        """Return the automaton as single-row columns matching `AUTOMATON_SCHEMA`."""
        return {
            name: to_list_array(values, np.array([0, len(values)]))
            for name, values in self._asdict().items()
        }

    def symbols(self, words: pa.Array) -> np.ndarray:
        """Map each word to its symbol, or to a negative value if it is not in the shard's vocabulary."""
        return pc.fill_null(pc.index_in(words, self.vocabulary), _UNKNOWN).to_numpy()

    def matching_statistics(self, symbols: list[int], doc_id: int) -> list[int]:
        """Return the length of the longest match ending at each position, using only documents before `doc_id`."""
        offsets, labels, targets, links, lengths, first_doc_ids = (
            memoryview(array.to_numpy()) for array in self[1:]
        )
        match_lengths, state, match_length = [], 0, 0
        for symbol in symbols:
            while True:
                end = offsets[state + 1]
                edge = bisect_left(labels, symbol, offsets[state], end)
                if (
                    edge < end
                    and labels[edge] == symbol
                    and first_doc_ids[targets[edge]] < doc_id
                ):
                    state = targets[edge]
                    match_length = match_length + 1
                    break
                if state == 0:
                    break
                state = links[state]
                match_length = lengths[state]
            match_lengths.append(match_length)
        return match_lengths


def _build_states(
    symbols: list[int],
) -> tuple[list[dict[int, int]], list[int], list[int], list[int]]:
    """Run the online construction and return each state's edges, suffix link, length and first end position."""
    edges = [{}]
    links = [-1]
    lengths = [0]
    first_end_positions = [0]

    def add_state(
        out_edges: dict[int, int], link: int, length: int, first_end_position: int
    ) -> int:
        edges.append(out_edges)
        links.append(link)
        lengths.append(length)
        first_end_positions.append(first_end_position)
        return len(edges) - 1

    last = 0
    for position, symbol in enumerate(symbols):
        state = last
        last = add_state({}, 0, position + 1, position)
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = last
            state = links[state]
        if state < 0:
            continue
        target = links[last] = edges[state][symbol]
        if lengths[target] != lengths[state] + 1:
            clone = add_state(
                edges[target].copy(),
                links[target],
                lengths[state] + 1,
                first_end_positions[target],
            )
            links[target] = links[last] = clone
            while state >= 0 and edges[state][symbol] == target:
                edges[state][symbol] = clone
                state = links[state]
    return edges, links, lengths, first_end_positions
