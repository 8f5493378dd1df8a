"""A deterministic automaton that accepts exactly the token sequences of byte-pair encoding.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization
DFA" (2024). It starts from a single state that accepts any byte sequence, and adds one gadget per
merge. Every byte string matches exactly one path, and that path is its encoding.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from lakewarden.llm.text import sizes_to_bounds, segment_sums

START_STATE = 0
_NONE = -1

# With at most this many words left to encode, a scalar loop is faster than the vectorized one.
SCALAR_FALLBACK_THRESHOLD = 24


@dataclass(frozen=True)
class LabelTrie:
    """A trie for finding the token labels that start at a given position.

    Node ``k`` is reached by ``edges[k]``, encoded as ``256 * parent + byte``; the root is -1.
    ``longest`` holds the longest token on the path to each node, and ``shorter`` maps each token to
    the longest token that is a proper prefix of it.
    """

    edges: pd.Index
    longest: np.ndarray
    shorter: np.ndarray

    @classmethod
    def of(cls, labels: Sequence[bytes], token_ids: Iterable[int]) -> "LabelTrie":
        """Build a trie from the labels of ``token_ids``."""
        vocab = {labels[token]: token for token in token_ids}
        prefixes = sorted(
            {label[: end + 1] for label in vocab for end in range(len(label))}
        )
        node_ids, longest = {b"": -1}, {b"": _NONE}
        for node, prefix in enumerate(prefixes):
            node_ids[prefix], longest[prefix] = node, vocab.get(
                prefix, longest[prefix[:-1]]
            )
        return cls(
            pd.Index([256 * node_ids[prefix[:-1]] + prefix[-1] for prefix in prefixes]),
            np.array([longest[prefix] for prefix in prefixes], np.int32),
            np.array([longest.get(label[:-1], _NONE) for label in labels], np.int32),
        )

    def longest_at(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the longest token that starts at each byte without crossing a word boundary."""
        is_word_end = np.zeros(len(data), bool)
        is_word_end[bounds[1:] - 1] = True
        matches = np.empty(len(data), np.int32)
        starts = np.arange(len(data))
        nodes = np.full(len(data), -1)
        depth = 0
        while len(starts):
            nodes = self.edges.get_indexer(256 * nodes + data[starts + depth])
            starts = starts[nodes >= 0]
            nodes = nodes[nodes >= 0]
            matches[starts] = self.longest[nodes]
            active = ~is_word_end[starts + depth]
            starts = starts[active]
            nodes = nodes[active]
            depth = depth + 1
        return matches


@dataclass(frozen=True)
class TokenAutomaton:
    """The DFA transition table, whose arcs are labelled with tokens of the given ``lengths``.

    All arcs with the same label lead to the same state, ``target[token]``. Tokens with the same
    source states share a ``column``, and ``arcs`` stores one bit per state and column.
    """

    target: np.ndarray
    column: np.ndarray
    arcs: np.ndarray
    lengths: np.ndarray
    trie: LabelTrie

    def has_arc(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return whether each state has an outgoing arc for the corresponding token."""
        columns = self.column[tokens]
        return self.arcs[states, columns >> 3] >> (columns & 7) & 1 == 1

    def accepts(self, tokens: Sequence[int]) -> bool:
        """Return whether ``tokens`` is the canonical encoding of the word it decodes to."""
        path = np.array(tokens)
        return bool(
            self.has_arc(np.append(START_STATE, self.target[path[:-1]]), path).all()
        )

    def encode(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode all words with a vectorized DFA traversal, returning the tokens and their bounds.

        Words must be non-empty. The search tries longer tokens first and backtracks when none are
        left. Only one path reaches any position, so the running time is linear in the word length.
        """
        candidates = self.trie.longest_at(data, bounds)
        selected = np.full(len(data), _NONE, np.int32)
        state = np.full(len(data), START_STATE, np.int32)
        prev_pos = np.zeros(len(data), np.int64)
        pos, end = bounds[:-1], bounds[1:]
        while len(pos) > SCALAR_FALLBACK_THRESHOLD:
            token = candidates[pos]
            candidates[pos] = self.trie.shorter[token]
            advance = (token != _NONE) & self.has_arc(state[pos], token)
            selected[pos] = np.where(advance, token, _NONE)
            next_pos = np.where(
                token == _NONE, prev_pos[pos], pos + advance * self.lengths[token]
            )
            active = next_pos < end
            advance &= active
            state[next_pos[advance]], prev_pos[next_pos[advance]] = (
                self.target[token[advance]],
                pos[advance],
            )
            pos, end = next_pos[active], end[active]
        for word_pos, word_end in zip(pos.tolist(), end.tolist()):
            self._finish(
                word_pos,
                word_end,
                *map(memoryview, (candidates, selected, state, prev_pos)),
            )
        return selected[selected != _NONE], sizes_to_bounds(
            segment_sums(selected != _NONE, bounds)
        )

    def _finish(self, pos: int, end: int, *buffers: memoryview) -> None:
        """Finish encoding a single word; the scalar fallback for ``encode``."""
        candidates, selected, state, prev_pos = buffers
        tables = self.trie.shorter, self.lengths, self.target, self.column, self.arcs
        shorter, lengths, target, column, arcs = map(memoryview, tables)
        while pos < end:
            token = selected[pos] = candidates[pos]
            if token == _NONE:
                pos = prev_pos[pos]
                continue
            candidates[pos] = shorter[token]
            if arcs[state[pos], column[token] >> 3] >> (column[token] & 7) & 1:
                pos, token_start = pos + lengths[token], pos
                if pos < end:
                    state[pos], prev_pos[pos] = target[token], token_start


def compile_merges(
    labels: Sequence[bytes], merges: Iterable[tuple[int, int, int]]
) -> TokenAutomaton:
    """Build the automaton from ``merges``: (left, right, merged) token ids in priority order.

    ``labels`` holds the bytes of each token id and must include all single bytes. Each merge must
    combine two existing tokens into a new one, which holds for any trained tokenizer.
    """
    alphabet = [token for token, label in enumerate(labels) if len(label) == 1]
    if len(alphabet) != 256:
        raise ValueError("the vocabulary must have one token for each byte")
    builder = _AutomatonBuilder(len(labels), alphabet)
    for merge in merges:
        builder.add_gadget(*merge)
    column = np.array(builder.column, np.int32)
    return TokenAutomaton(
        np.array(builder.target, np.int32),
        column,
        builder.arcs[: builder.states, : (builder.columns + 7) // 8].copy(),
        np.array([len(label) for label in labels], np.int32),
        LabelTrie.of(labels, np.flatnonzero(column != _NONE)),
    )


class _AutomatonBuilder:
    """Builds the automaton incrementally, sharing states and columns with copy-on-write."""

    def __init__(self, n_tokens: int, alphabet: Sequence[int]) -> None:
        self.target = [_NONE] * n_tokens
        self.column = [_NONE] * n_tokens
        for token in alphabet:
            self.target[token], self.column[token] = START_STATE, 0
        self.arcs = np.ones((1, 1), np.uint8)
        self.states = self.columns = 1
        # The start of a word counts as one extra reference to the start state.
        self.ways_in = Counter({START_STATE: len(alphabet) + 1})
        self.column_users = Counter({0: len(alphabet)})

    def add_gadget(self, left: int, right: int, merged: int) -> None:
        """Replace every path ``left``, ``right`` with a single arc ``merged``."""
        if (
            _NONE in (self.column[left], self.column[right])
            or self.column[merged] != _NONE
        ):
            raise ValueError(
                f"the merge of tokens {left} and {right} is out of order or repeated"
            )
        if self._arcs_of(right, slice(self.target[left], self.target[left] + 1)).any():
            self.column[merged] = self.column[left]
        else:
            self.column[merged] = self._new_column()
        self.target[merged] = self.target[right]
        self.column_users[self.column[merged]] += 1
        self.ways_in[self.target[merged]] += 1
        left_target = self._own_state(left)
        # Identical adjacent tokens merge left to right, so ``merged`` cannot follow ``left`` either.
        for disallowed in (right, merged) if left == right else (right,):
            column = self._own_column(disallowed)
            self.arcs[left_target, column >> 3] &= 0xFF ^ (1 << (column & 7))

    def _arcs_of(self, token: int, states: slice) -> np.ndarray:
        column = self.column[token]
        return self.arcs[states, column >> 3] >> (column & 7) & 1

    def _own_state(self, token: int) -> int:
        """Return a target state exclusive to ``token``, copying the current one if it is shared."""
        old_state = self.target[token]
        if self.ways_in[old_state] > 1:
            if self.states == len(self.arcs):
                self.arcs = np.pad(self.arcs, ((0, self.states // 2 + 1), (0, 0)))
            self.arcs[self.states] = self.arcs[old_state]
            self.ways_in.update({old_state: -1, self.states: 1})
            self.target[token] = self.states
            self.states += 1
        return self.target[token]

    def _own_column(self, token: int) -> int:
        """Return a column exclusive to ``token``, copying the current one if it is shared."""
        old_column = self.column[token]
        if self.column_users[old_column] > 1:
            new_column = self._new_column()
            states = slice(self.states)
            self.arcs[states, new_column >> 3] |= self._arcs_of(token, states) << (
                new_column & 7
            )
            self.column_users.update({old_column: -1, new_column: 1})
            self.column[token] = new_column
        return self.column[token]

    def _new_column(self) -> int:
        if self.columns == 8 * self.arcs.shape[1]:
            self.arcs = np.pad(self.arcs, ((0, 0), (0, self.arcs.shape[1] // 2 + 1)))
        self.columns += 1
        return self.columns - 1
