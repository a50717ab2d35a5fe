"""Dictionary-encoded text batches, so that Python processes each distinct token once and numpy does the rest."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


class TokenizedTexts(NamedTuple):
    """A batch of tokenized texts. ``codes[offsets[i]:offsets[i + 1]]`` are the ``vocabulary`` indices of text ``i``."""

    vocabulary: list[str]
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize texts on ASCII whitespace."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        non_empty = pc.binary_length(tokens).to_numpy() > 0
        return cls._numbered(
            tokens.filter(non_empty),
            lengths_to_offsets(non_empty)[token_lists.offsets.to_numpy()],
        )

    @classmethod
    def _numbered(cls, tokens: pa.Array, offsets: np.ndarray) -> TokenizedTexts:
        encoded = tokens.dictionary_encode()
        return cls(
            encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
            encoded.indices.to_numpy(),
            offsets,
        )

    @property
    def n_texts(self) -> int:
        return len(self.offsets) - 1

    def text_nos(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(self.n_texts), np.diff(self.offsets))

    def refined(self, split_fn: Callable[[str], list[str]]) -> TokenizedTexts:
        """Replace each token with the subtokens returned by ``split_fn``."""
        subtoken_lists = pa.array(
            list(map(split_fn, self.vocabulary)), pa.list_(pa.string())
        )
        subtokens = self._numbered(
            subtoken_lists.flatten(), subtoken_lists.offsets.to_numpy()
        )
        return TokenizedTexts(
            subtokens.vocabulary, *self.spelled(subtokens.codes, subtokens.offsets)
        )

    def spelled(
        self, values: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand each token to its vocabulary entry's list of values. Return the flat values and per-text offsets."""
        lengths = np.diff(offsets)[self.codes]
        return (
            values[concat_ranges(offsets[self.codes], lengths)],
            lengths_to_offsets(lengths)[self.offsets],
        )


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert list lengths to start offsets in the flattened array, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each pair of start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def count_pairs(
    text_indices: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (text index, 32-bit code) pairs and their counts."""
    pairs, counts = np.unique(text_indices << 32 | codes, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def hash_strings(strings: Sequence[str], seed: int = 0) -> np.ndarray:
    digest = xxhash.xxh3_64_intdigest
    return np.fromiter(
        (digest(string.encode(), seed) for string in strings), np.uint64, len(strings)
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one SplitMix64 step, a bijection on unsigned 64-bit integers with pseudorandom output."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)
