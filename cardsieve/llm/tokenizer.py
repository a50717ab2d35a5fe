"""BPE tokenization with a per-word cache, for ``tokenizers`` JSON files that use an end-of-word suffix.

These tokenizers drop whitespace and never merge across words, so a text's IDs are the concatenation of its words' IDs.
"""

from __future__ import annotations

import gc
import json
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, Tokenizer, pre_tokenizers

from cardsieve.llm.tasks import iter_text_slices
from cardsieve.llm.words import TokenizedTexts

# Required normalizers: NFC, whitespace collapsing and lowercasing.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# Required pre-tokenizer pattern: English contractions, runs of letters, single digits and runs of other symbols.
_WORD_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
)

# Printable ASCII and Latin-1 letters, which behave the same across Unicode versions and regex engines.
_PLAIN_TEXT_PATTERN = re.compile("[!-~À-ÿ]+")

# Fast path for the most common plain-text chunk: a single word with optional trailing punctuation.
_SIMPLE_WORD_PATTERN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")

# A worker resets its word cache when the entry count or the size of the cached IDs exceeds these limits.
_MAX_CACHE_ENTRIES = 400_000
_MAX_CACHE_BYTES = 16 << 20
_ID_LIST_TYPE = pa.list_(pa.int32())


def _build_byte_alphabet() -> str:
    """Build the byte-to-character table. Printable non-space bytes map to themselves, the rest to U+0100 onwards."""
    fallback_chars = map(chr, range(0x100, 0x200))
    return "".join(
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in map(chr, range(0x100))
    )


BYTE_ALPHABET = _build_byte_alphabet()


@contextmanager
def _gc_disabled() -> Iterator[None]:
    """Pause the garbage collector. Encoding allocates many small lists but no cycles, so GC passes only cost time."""
    was_enabled = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if was_enabled:
            gc.enable()


class WordTokenizer:
    """Produces the same IDs as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        model = spec["model"]
        steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        if (
            (spec["normalizer"] or {}).get("normalizers") != _NORMALIZERS
            or [(step["type"], step.get("behavior")) for step in steps]
            != [("Split", "Removed"), ("ByteLevel", None)]
            or steps[0]["pattern"] != {"Regex": _WORD_PATTERN.pattern}
            or not model.get("end_of_word_suffix")
            or any(
                model.get(option)
                for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
            )
            or spec["decoder"]
        ):
            raise ValueError(
                "expected a lower-casing byte-level BPE with word ends and no decoder"
            )
        self.definition = definition
        self.added_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self.n_ids = max([*model["vocab"].values(), *self.added_ids.values()]) + 1
        longest_first = sorted(self.added_ids, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._forget()

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Load a tokenizer from a local file. Its contents are shipped to the executors with the job."""
        return cls(Path(path).read_text(encoding="utf-8"))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        with _gc_disabled():
            words = TokenizedTexts.of(texts).refined(self._split)
            id_lists = self._ids_of(words.vocabulary)
        return words.spelled(id_lists.flatten().to_numpy(), id_lists.offsets.to_numpy())

    def _ids_of(self, words: Sequence[str]) -> pa.ListArray:
        """Return the token IDs of distinct words, encoding only the cache misses."""
        vocabulary = pa.array(words, pa.string())
        if (
            len(self._known_words) > _MAX_CACHE_ENTRIES
            or self._known_ids.nbytes > _MAX_CACHE_BYTES
        ):
            self._forget()
        vocab_indices = pc.index_in(self._known_words, vocabulary)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices.drop_null()] = np.flatnonzero(
            vocab_indices.is_valid()
        )

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known_words) + np.arange(len(misses))
        byte_level_words = [
            words[idx].encode().decode("latin-1").translate(BYTE_ALPHABET)
            for idx in misses.tolist()
        ]
        self._known_words, self._known_ids = (
            pa.concat_arrays([self._known_words, vocabulary.take(misses)]),
            pa.concat_arrays(
                [
                    self._known_ids,
                    pa.array(self.encode_words(byte_level_words), _ID_LIST_TYPE),
                ]
            ),
        )
        return self._known_ids.take(cache_indices)

    def encode_words(self, words: Sequence[str]) -> list[list[int]]:
        """Return the token IDs of each word. Words must be distinct and already mapped to the byte alphabet."""
        tokenize = self._library.model.tokenize
        return [[token.id for token in tokenize(word)] for word in words]

    def documents(
        self, batches: Iterable[pa.RecordBatch], end_id: int
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        """Yield each row's ``doc_id`` and the token IDs of its ``text``, with ``end_id`` appended."""
        end_token = np.array([end_id], np.int32)
        for batch in iter_text_slices(batches):
            ids, offsets = self.encode(batch["text"])
            for doc_id, start, stop in zip(
                batch["doc_id"].to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()
            ):
                yield doc_id, np.concatenate([ids[start:stop], end_token])

    def _forget(self) -> None:
        """Reset the cache to just the added tokens. Arrow arrays hold the words in a fifth of the memory of a dict."""
        self._known_words = pa.array(self.added_ids, pa.string())
        self._known_ids = pa.array(
            [[token_id] for token_id in self.added_ids.values()], _ID_LIST_TYPE
        )

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_str(self.definition)

    @cached_property
    def _splitter(self) -> pre_tokenizers.Split:
        return pre_tokenizers.Split(
            Regex(_WORD_PATTERN.pattern), "removed", invert=True
        )

    def _split(self, chunk: str) -> list[str]:
        """Split a chunk that contains no ASCII whitespace into normalized words and added tokens."""
        if not self._added_pattern.search(chunk):
            if word_match := _SIMPLE_WORD_PATTERN.fullmatch(chunk):
                return (
                    [word_match[1].lower(), word_match[2]]
                    if word_match[2]
                    else [chunk.lower()]
                )
            if _PLAIN_TEXT_PATTERN.fullmatch(chunk):
                return _WORD_PATTERN.findall(chunk.lower())
        words = []
        for part in self._added_pattern.split(chunk):
            if part in self.added_ids:
                words.append(part)
            else:
                normalized = self._library.normalizer.normalize_str(part)
                words += [
                    word for word, _ in self._splitter.pre_tokenize_str(normalized)
                ]
        return words
