"""A deterministic finite automaton (DFA) that accepts exactly the token sequences produced by BPE.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization
DFA" (2024). It starts from a single state with a self-loop for every base symbol, and adds one
gadget per merge ``u v -> w``, in priority order:

* every state with an outgoing ``u`` arc gets a ``w`` arc to the state previously reached by ``u v``;
* ``u`` arcs are redirected to a new copy of their target state that has no ``v`` arc.

Every word has exactly one accepting path, whose labels are the word's tokens.

A dense transition table would have billions of entries. However, all arcs for a token share a target,
and a gadget only copies one row and one column and removes one transition. The tables therefore store
only the removed transitions and the source of each copy, and ``step`` follows these default entries.
"""

from collections.abc import Iterable, Sequence

START_STATE = 0
NO_ARC = -1
NO_TOKEN = -1

# Size limit for the cache of resolved transitions.
_RESOLVED_CELLS = 100_000


class TokenAutomaton:
    """A BPE tokenization DFA over token ids below ``size``. Each state shares its id with the gadget that created it."""

    def __init__(
        self, size: int, symbols: Iterable[int], merges: Iterable[tuple[int, int, int]]
    ):
        """Build the DFA from the base ``symbols`` and (left, right, merged) ``merges``, highest priority first."""
        self.size = size
        # Per token: the target state of its arcs, the gadget that added them, and the token whose column they copy.
        self.target = [NO_ARC] * size
        self.added_by = [START_STATE] * size
        self.default_token = [NO_TOKEN] * size
        # Per state: its incoming token, and the state whose row was copied by that token's first target.
        self.entered_by = [NO_TOKEN]
        self.default_state = [START_STATE]
        # Per token pair: the gadget that removed the right token's arc from the left token's target state.
        self.blanked_by: dict[int, int] = {}
        # Lazily populated cache of entries from the full transition table.
        self._resolved: dict[int, int] = {}

        token_symbols = {symbol: (symbol,) for symbol in symbols}
        for symbol in token_symbols:
            self.target[symbol] = START_STATE
        unresolved_merges = []
        for left, right, merged in merges:
            if left not in token_symbols or right not in token_symbols:
                unresolved_merges.append((left, right))
            elif self.step(self.target[left], right) != NO_ARC:
                self._add_gadget(left, right, merged)
                token_symbols[merged] = token_symbols[left] + token_symbols[right]
        if any(
            left in token_symbols and right in token_symbols
            for left, right in unresolved_merges
        ):
            raise ValueError("a merge uses a token that only a later merge makes")
        self._index_labels(token_symbols)

    def step(self, state: int, token: int) -> int:
        """Return the state reached from ``state`` on ``token``, or ``NO_ARC`` if there is no transition."""
        column, copied_at = token, len(self.entered_by)
        while state != START_STATE:
            row = self.entered_by[state]
            gadget = self.blanked_by.get(row * self.size + column)
            if gadget and gadget <= state and gadget <= copied_at:
                return NO_ARC
            # Fall back to the source of the column or the row, whichever was copied most recently.
            if self.added_by[column] > self.added_by[row]:
                column, copied_at = self.default_token[column], self.added_by[column]
            else:
                state = self.default_state[state]
        return self.target[token]

    def path(self, word: Sequence[int]) -> list[int]:
        """Return the tokens on the accepting path for ``word``, a sequence of base symbols.

        The search tries the longest token first and backtracks as needed. Each prefix also has a unique
        accepting path, so no position is reached twice and the runtime is linear in the word length.
        """
        cache = self._resolved
        prefix_token = self.shorter
        length = self.length
        size = self.size
        if len(cache) >= _RESOLVED_CELLS:
            cache.clear()
        tokens, state, position = [], START_STATE, 0
        while position < len(word):
            token = self._longest_label(word, position)
            while True:
                cache_key = state * size + token
                if (target := cache.get(cache_key)) is None:
                    target = cache[cache_key] = self.step(state, token)
                if target != NO_ARC:
                    break
                while prefix_token[token] == NO_TOKEN:
                    token = tokens.pop()
                    position -= length[token]
                    state = self.target[tokens[-1]] if tokens else START_STATE
                token = prefix_token[token]
            tokens.append(token)
            state, position = target, position + length[token]
        return tokens

    def _add_gadget(self, left: int, right: int, merged: int) -> None:
        new_state = len(self.entered_by)
        old_state = self.target[left]
        self.target[merged], self.added_by[merged], self.default_token[merged] = (
            self.target[right],
            new_state,
            left,
        )
        self.default_state.append(
            self.default_state[old_state]
            if self.entered_by[old_state] == left
            else old_state
        )
        self.entered_by.append(left)
        self.blanked_by[left * self.size + right] = new_state
        self.target[left] = new_state

    def _index_labels(self, token_symbols: dict[int, tuple[int, ...]]) -> None:
        """Build the token trie. Each node maps a symbol to (longest matching token, child node)."""
        self.trie: dict[int, tuple[int, dict]] = {}
        self.shorter = [NO_TOKEN] * self.size
        self.length = [0] * self.size
        for token in sorted(token_symbols, key=lambda token: len(token_symbols[token])):
            *prefix, last_symbol = token_symbols[token]
            longest_match, children = NO_TOKEN, self.trie
            for symbol in prefix:
                longest_match, children = children.setdefault(
                    symbol, (longest_match, {})
                )
            children[last_symbol] = (token, {})
            self.shorter[token], self.length[token] = longest_match, len(prefix) + 1

    def _longest_label(self, word: Sequence[int], position: int) -> int:
        longest_match, children = self.trie[word[position]]
        position += 1
        while position < len(word) and (child := children.get(word[position])):
            longest_match, children = child
            position += 1
        return longest_match
