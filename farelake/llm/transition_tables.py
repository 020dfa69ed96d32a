"""NumPy transition tables for vectorized traversal of a tokenization automaton over a batch of words."""

import numpy as np

from farelake.llm.batches import concat_ranges
from farelake.llm.token_automaton import NO_TOKEN, START_STATE, TokenAutomaton

# Longer words use the scalar path, since each vectorized pass has a fixed cost however few words remain.
MAX_VECTORIZED_LENGTH = 128

# The 64-bit golden ratio constant, the standard multiplier for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_EMPTY_SLOT = -1


class TransitionTables:
    """Vectorized equivalent of ``TokenAutomaton.path`` for a batch of words."""

    def __init__(self, automaton: TokenAutomaton):
        self._automaton = automaton
        # The extra last entry maps NO_TOKEN, which precedes a word's first token, to the start state.
        self._target = np.array([*automaton.target, START_STATE])
        self._added_by = np.array(automaton.added_by)
        self._default_token = np.array(automaton.default_token)
        self._entered_by = np.array(automaton.entered_by)
        self._default_state = np.array(automaton.default_state)
        self._shorter = np.array(automaton.shorter)
        self._length = np.array(automaton.length)
        self._blanked_by = _SparseTable(automaton.blanked_by)

        nodes, edges = [(NO_TOKEN, automaton.trie)], {}
        for parent, (_, children) in enumerate(nodes):
            for symbol, child in children.items():
                edges[parent * automaton.size + symbol] = len(nodes)
                nodes.append(child)
        self._child = _SparseTable(edges)
        self._label = np.array([label for label, _ in nodes])

    def paths(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the tokens and per-word token offsets for the non-empty words at ``offsets`` in ``symbols``."""
        starts, lengths = offsets[:-1], np.diff(offsets)
        is_short = lengths <= MAX_VECTORIZED_LENGTH
        token_by_end = self._walk(symbols, starts[is_short], lengths[is_short])
        for start, length in zip(starts[~is_short], lengths[~is_short], strict=True):
            tokens = self._automaton.path(symbols[start : start + length].tolist())
            token_by_end[start + np.cumsum(self._length[tokens])] = tokens
        is_token = token_by_end != NO_TOKEN
        return token_by_end[is_token], np.cumsum(is_token)[offsets]

    def _walk(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the tokens on each word's accepted path, indexed by their exclusive end position.

        On each iteration, a word follows its candidate transition if it exists, otherwise tries the
        next shorter token, or backtracks one token when no candidates remain.
        """
        longest_match = self._longest_labels(symbols, starts, lengths)
        token_by_end = np.full(len(symbols) + 1, NO_TOKEN, np.int32)
        position = starts.astype(np.intp)
        ends = starts + lengths
        token = longest_match[starts]
        while len(position):
            backtrack = np.flatnonzero(token == NO_TOKEN)
            token[backtrack] = token_by_end[position[backtrack]]
            token_by_end[position[backtrack]] = NO_TOKEN
            position[backtrack] -= self._length[token[backtrack]]

            advance = self._has_arcs(
                self._target[
                    np.where(position > starts, token_by_end[position], NO_TOKEN)
                ],
                token,
            )
            advance[backtrack] = False
            position += advance * self._length[token]
            token_by_end[position[advance]] = token[advance]
            token = np.where(advance, longest_match[position], self._shorter[token])

            active = np.flatnonzero(position < ends)
            starts = starts[active]
            ends = ends[active]
            position = position[active]
            token = token[active]
        return token_by_end

    def _has_arcs(self, state: np.ndarray, column: np.ndarray) -> np.ndarray:
        """Check whether each state has an arc for its token, following default entries like ``TokenAutomaton.step``."""
        has_arc = np.ones(len(state), bool)
        indices = np.arange(len(state))
        copied_at = np.full(len(state), len(self._entered_by))
        while len(active := np.flatnonzero(state != START_STATE)):
            indices = indices[active]
            state = state[active]
            column = column[active]
            copied_at = copied_at[active]
            row = self._entered_by[state]
            added_by = self._added_by[column]
            gadget = self._blanked_by[row * self._automaton.size + column]
            is_blank = (gadget > 0) & (gadget <= np.minimum(state, copied_at))
            has_arc[indices[is_blank]] = False
            column_is_later = added_by > self._added_by[row]
            copied_at = np.where(column_is_later, added_by, copied_at)
            column = np.where(column_is_later, self._default_token[column], column)
            state = np.where(column_is_later, state, self._default_state[state])
            state[is_blank] = START_STATE
        return has_arc

    def _longest_labels(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the label of the longest prefix match in the trie at each position of each word."""
        longest_match = np.full(len(symbols) + 1, NO_TOKEN, np.int32)
        positions = concat_ranges(starts, lengths)
        ends = np.repeat(starts + lengths, lengths)
        node = np.zeros(len(positions), np.int64)
        depth = 0
        while len(positions):
            child = self._child[
                node * self._automaton.size + symbols[positions + depth]
            ]
            node, depth = np.maximum(node, child), depth + 1
            longest_match[positions] = self._label[node]
            active = np.flatnonzero((child > 0) & (positions + depth < ends))
            positions = positions[active]
            ends = ends[active]
            node = node[active]
        return longest_match


class _SparseTable:
    """A linear-probing hash table with vectorized lookups. Missing keys return 0."""

    def __init__(self, entries: dict[int, int]):
        self._bits = len(entries).bit_length() + 2
        self._cells, self._values = np.full(1 << self._bits, _EMPTY_SLOT), np.zeros(
            1 << self._bits, np.int32
        )
        pending_keys, values = (
            np.array(list(entries.items()), np.int64).reshape(-1, 2).T
        )
        slots = self._home(pending_keys)
        while len(pending_keys):
            is_free = self._cells[slots] == _EMPTY_SLOT
            self._cells[slots[is_free]] = pending_keys[is_free]
            is_placed = self._cells[slots] == pending_keys
            self._values[slots[is_placed]] = values[is_placed]
            pending_keys = pending_keys[~is_placed]
            values = values[~is_placed]
            slots = self._next(slots[~is_placed])

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        slots = self._home(keys)
        collisions = np.flatnonzero(self._holds_another(slots, keys))
        while len(collisions):
            slots[collisions] = self._next(slots[collisions])
            collisions = collisions[
                self._holds_another(slots[collisions], keys[collisions])
            ]
        return self._values[slots]

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * _HASH_MULTIPLIER) >> (64 - self._bits)).view(
            np.int64
        )

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._cells) - 1)

    def _holds_another(self, slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        stored_keys = self._cells[slots]
        return (stored_keys != keys) & (stored_keys != _EMPTY_SLOT)
