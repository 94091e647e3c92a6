"""Single-pass byte-pair encoding of one piece of text, without applying any merges.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding of its own text.
Each prefix therefore has exactly one possible last token: the vocabulary entry ending at that position that is
compatible with the last token of the preceding prefix. An Aho-Corasick automaton enumerates the entries that end at
each position.
"""

import math
from collections import deque
from collections.abc import Mapping, Sequence

_NONE = -1
_PAIR_CACHE_SIZE = 400_000


class PrefixEncoder:
    """Encodes sequences of ``symbols`` (single-character token ids) using ``merges`` of (left, right, merged) ids."""

    def __init__(self, symbols: Sequence[int], merges: Sequence[tuple[int, int, int]]):
        self._size = 1 + max(
            [*symbols, *(merged for _, _, merged in merges)], default=0
        )
        self._ranks = {
            left * self._size + right: rank
            for rank, (left, right, _) in enumerate(merges)
        }
        self._born, self._lefts, self._rights = ([_NONE] * self._size for _ in range(3))
        self._verdicts: dict[int, bool] = {}
        symbols_by_token = self._reachable_tokens(symbols, merges)
        self._lengths = [
            len(symbols_by_token.get(token, ())) for token in range(self._size)
        ]
        self._build_automaton(symbols_by_token)

    def encode(self, symbols: Sequence[int]) -> list[int]:
        vocab_size = self._size
        transitions = self._moves
        suffix_links = self._fallbacks
        longest_match = self._longest
        lengths = self._lengths
        shorter_match = self._shorter
        pair_cache = self._verdicts
        last_tokens, state = [_NONE], 0
        for symbol in symbols:
            while (next_state := transitions.get(state * vocab_size + symbol)) is None:
                state = suffix_links[state]
            state = next_state
            token = longest_match[state]
            while (prev_token := last_tokens[-lengths[token]]) != _NONE:
                is_compatible = pair_cache.get(prev_token * vocab_size + token)
                if (
                    is_compatible
                    or is_compatible is None
                    and self._remember(prev_token, token)
                ):
                    break
                token = shorter_match[token]
            last_tokens.append(token)
        tokens, end = [], len(symbols)
        while end:
            tokens.append(last_tokens[end])
            end -= lengths[last_tokens[end]]
        return tokens[::-1]

    def _remember(self, left: int, right: int) -> bool:
        if len(self._verdicts) >= _PAIR_CACHE_SIZE:
            self._verdicts.clear()
        is_compatible = self._verdicts[left * self._size + right] = self._stay_apart(
            left, right, math.inf
        )
        return is_compatible

    def _stay_apart(self, left: int, right: int, rank_limit: float) -> bool:
        """Return True if no merge ranked below ``rank_limit`` crosses the boundary between two tokens.

        Undoes the merges that produced the tokens in reverse order. At each step, the two subtokens at the boundary
        must not have a merge of their own with a lower rank. When ranks tie, the leftmost merge applies first.
        """
        merge_ranks = self._born
        while self._ranks.get(left * self._size + right, rank_limit) >= rank_limit:
            if merge_ranks[left] > merge_ranks[right]:
                rank_limit = merge_ranks[left]
                left = self._rights[left]
            elif merge_ranks[right] != _NONE:
                rank_limit = merge_ranks[right] + 1
                right = self._lefts[right]
            else:
                return True
        return False

    def _reachable_tokens(
        self, symbols: Sequence[int], merges: Sequence[tuple[int, int, int]]
    ) -> dict[int, tuple]:
        """Map each token that is the encoding of its own text to its symbols. No other token can be emitted."""
        symbols_by_token = {symbol: (symbol,) for symbol in symbols}
        merge_inputs = set()
        for rank, (left, right, merged) in enumerate(merges):
            merge_inputs.update((left, right))
            is_current = self._ranks[left * self._size + right] == rank
            if (
                is_current
                and left in symbols_by_token
                and right in symbols_by_token
                and self._stay_apart(left, right, rank)
            ):
                if merged in merge_inputs:
                    raise ValueError(
                        f"token {merged} is merged further before the merge that makes it"
                    )
                symbols_by_token[merged] = (
                    symbols_by_token[left] + symbols_by_token[right]
                )
                self._born[merged], self._lefts[merged], self._rights[merged] = (
                    rank,
                    left,
                    right,
                )
        return symbols_by_token

    def _build_automaton(self, symbols_by_token: Mapping[int, tuple]) -> None:
        """Build a trie with suffix links, storing each state's longest match and each token's next shorter match."""
        self._moves, self._longest, children = {}, [_NONE], [[]]
        for token, token_symbols in symbols_by_token.items():
            state = 0
            for symbol in token_symbols:
                next_state = self._moves.setdefault(
                    state * self._size + symbol, len(children)
                )
                if next_state == len(children):
                    children[state].append((symbol, next_state))
                    children.append([])
                    self._longest.append(_NONE)
                state = next_state
            self._longest[state] = token
        self._fallbacks, self._shorter = [0] * len(children), [_NONE] * self._size
        queue = deque(state for _, state in children[0])
        while queue:
            parent = queue.popleft()
            for symbol, state in children[parent]:
                suffix = self._fallbacks[parent]
                while suffix * self._size + symbol not in self._moves:
                    suffix = self._fallbacks[suffix]
                suffix = self._fallbacks[state] = self._moves[
                    suffix * self._size + symbol
                ]
                if self._longest[state] == _NONE:
                    self._longest[state] = self._longest[suffix]
                else:
                    self._shorter[self._longest[state]] = self._longest[suffix]
                queue.append(state)
