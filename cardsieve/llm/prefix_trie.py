"""Batch BPE encoding by depth-first traversal of a trie of the input words.

Removing the last token of an encoding gives the encoding of the remaining prefix. A token sequence is a valid encoding
if and only if every adjacent pair is compatible, meaning it encodes to the same two tokens in isolation (Berglund and
van der Merwe, 2023). So the only state a prefix needs is its last token: the unique token that ends there and is
compatible with the last token of the preceding prefix.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from os.path import commonprefix

_NO_TOKEN = -1
_MAX_CACHED_SUFFIXES = 200_000


class PrefixEncoder:
    """A BPE encoder that indexes tokens by rank: base symbols first, then one token per merge, in merge order."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        word_end: str,
    ) -> None:
        symbols = [
            token for token in vocabulary if len(token.removesuffix(word_end)) == 1
        ]
        tokens = [*symbols, *(left + right for left, right in merges)]
        ranks = {token: rank for rank, token in enumerate(tokens)}
        self._word_end = word_end
        self._ids = [vocabulary[token] for token in tokens]
        self._parts = [None] * len(symbols) + [
            (ranks[left], ranks[right]) for left, right in merges
        ]
        self._merged = {parts: rank for rank, parts in enumerate(self._parts) if parts}
        if len(ranks) < len(tokens) or any(
            max(parts) >= rank for parts, rank in self._merged.items()
        ):
            raise ValueError("each token must come from one merge of older tokens")

        # A token whose text does not encode back to that token is unreachable, so it is left out of ``lengths``.
        lengths = dict.fromkeys(range(len(symbols)), 1)
        for (left, right), rank in self._merged.items():
            if (
                left in lengths
                and right in lengths
                and self._stay_apart(left, right, rank)
            ):
                lengths[rank] = lengths[left] + lengths[right]
        self._usable = {
            tokens[rank]: (rank, length) for rank, length in lengths.items()
        }
        self._beginnings = {
            token[:stop] for token in self._usable for stop in range(len(token) + 1)
        }
        self._known_endings: dict[str, tuple[str, tuple[tuple[int, int], ...]]] = {}

    def encode(self, words: Sequence[str]) -> list[list[int]]:
        """Return the token ids of each word, encoding shared prefixes once. Words must be distinct and non-empty."""
        encodings: list = [None] * len(words)
        max_len = max(map(len, words), default=0)

        # State per depth on the current path: the last token, its start, and the suffix that may begin the next token.
        last_tokens = [_NO_TOKEN] * (max_len + 1)
        starts = [0] * (max_len + 1)
        suffixes = [""] * (max_len + 1)
        suffix_cache = self._known_endings
        is_compatible = self._stay_apart
        stack = [(0, edge) for edge in self._trie(words).values()]
        while stack:
            depth, (label, child) = stack.pop()
            for symbol in label:
                text = suffixes[depth] + symbol
                depth += 1
                suffixes[depth], candidates = suffix_cache.get(text) or self._endings(
                    text
                )
                for token, length in candidates:
                    if length == depth or is_compatible(
                        last_tokens[depth - length], token
                    ):
                        break
                last_tokens[depth], starts[depth] = token, depth - length
            if isinstance(child, dict):
                stack += [(depth, edge) for edge in child.values()]
            else:
                encodings[child] = self._read_back(last_tokens, starts, depth)
        return encodings

    def _trie(self, words: Sequence[str]) -> dict:
        """Build a radix trie in which each node maps the first symbol of an edge to its ``(label, child)`` pair.

        Nodes exist only where words branch or end, so a word of any length adds at most two. A word's last symbol
        includes the end-of-word marker and points to the word's index.
        """
        root: dict = {}
        for word_idx, word in enumerate(words):
            node = root
            rest = word[:-1]
            last_symbol = word[-1] + self._word_end
            while rest:
                label, child = node.get(rest[0]) or node.setdefault(rest[0], (rest, {}))
                if not rest.startswith(label):
                    n_shared = len(commonprefix((rest, label)))
                    label, child = node[rest[0]] = label[:n_shared], {
                        label[n_shared]: (label[n_shared:], child)
                    }
                node, rest = child, rest[len(label) :]
            node[last_symbol] = (last_symbol,), word_idx
        return root

    def _endings(self, text: str) -> tuple[str, tuple[tuple[int, int], ...]]:
        """Return the longest suffix that is a token prefix, and each suffix token's (rank, length), longest first."""
        suffixes = [
            text[start:] for start in range(len(text.removesuffix(self._word_end)))
        ]
        if suffixes[-1] not in self._usable:
            raise ValueError(f"the vocabulary lacks the symbol {suffixes[-1]!r}")
        longest = next(suffix for suffix in suffixes if suffix in self._beginnings)
        if len(self._known_endings) >= _MAX_CACHED_SUFFIXES:
            self._known_endings.clear()
        self._known_endings[text] = longest, tuple(
            self._usable[suffix] for suffix in suffixes if suffix in self._usable
        )
        return self._known_endings[text]

    def _stay_apart(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Check that no merge ranked below ``rank_limit`` crosses the token boundary, undoing merges latest first."""
        merge_ranks, parts = self._merged, self._parts
        while merge_ranks.get((left, right), rank_limit) >= rank_limit:
            if left > right:
                if not parts[left]:
                    return True
                rank_limit, left = left, parts[left][1]
            else:
                if not parts[right]:
                    return True
                # Merges of equal rank apply left to right, so the one that crosses the boundary takes precedence.
                rank_limit, right = right + 1, parts[right][0]
        return False

    def _read_back(
        self, last_tokens: Sequence[int], starts: Sequence[int], depth: int
    ) -> list[int]:
        token_ids = []
        while depth:
            token_ids.append(self._ids[last_tokens[depth]])
            depth = starts[depth]
        return token_ids[::-1]
