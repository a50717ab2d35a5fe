"""BPE encoding and decoding of text columns. No shuffle is needed: each task traverses a trie of its distinct words."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cardsieve.llm.prefix_trie import PrefixEncoder
from cardsieve.llm.tasks import broadcast_value, text_udf
from cardsieve.llm.tokenizer import WordTokenizer
from cardsieve.llm.words import lengths_to_offsets

_DECODE_BATCH_SIZE = 256


class TrieTokenizer(WordTokenizer):
    """A tokenizer that encodes shared word prefixes only once."""

    @cached_property
    def _encoder(self) -> PrefixEncoder:
        model = json.loads(self.definition)["model"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        return PrefixEncoder(model["vocab"], merges, model["end_of_word_suffix"])

    def encode_words(self, words: Sequence[str]) -> list[list[int]]:
        return self._encoder.encode(words)


class BpeCodec:
    """Column functions for the vocabulary in a ``tokenizers`` JSON file. Rows are processed independently."""

    def __init__(self, spark: SparkSession, tokenizer_file: str) -> None:
        tokenizer = TrieTokenizer.from_file(tokenizer_file)
        token_to_id = (
            json.loads(tokenizer.definition)["model"]["vocab"] | tokenizer.added_ids
        )
        id_to_token = {token_id: token for token, token_id in token_to_id.items()}
        self._tokenizer = broadcast_value(spark, tokenizer)
        self._tokens = broadcast_value(
            spark, pa.array(map(id_to_token.get, range(tokenizer.n_ids)), pa.string())
        )

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token IDs, adding no special tokens. Null, empty or blank text gives an empty list."""
        get_tokenizer = self._tokenizer

        def bpe_encode(texts: pa.Array) -> pa.Array:
            token_ids, offsets = get_tokenizer().encode(texts)
            return pa.ListArray.from_arrays(offsets, token_ids)

        return text_udf(bpe_encode, "array<int>")(text)

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token IDs to space-separated tokens, matching the behaviour of a tokenizer file without a decoder.

        Special tokens are kept, null and unknown IDs are skipped, and a null list gives an empty string.
        """
        get_vocab = self._tokens

        @F.arrow_udf("string")
        def bpe_decode(id_lists: pa.Array) -> pa.Array:
            starts = range(0, len(id_lists), _DECODE_BATCH_SIZE)
            chunks = [
                _decode_token_ids(
                    id_lists.slice(start, _DECODE_BATCH_SIZE), get_vocab()
                )
                for start in starts
            ]
            return pa.chunked_array(chunks, pa.string()).combine_chunks()

        return bpe_decode(token_ids)


def _decode_token_ids(id_lists: pa.Array, vocab: pa.Array) -> pa.Array:
    token_ids = id_lists.flatten().fill_null(-1).to_numpy()
    tokens = vocab.take(
        pa.array(token_ids, mask=(token_ids < 0) | (token_ids >= len(vocab)))
    )
    offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    valid_offsets = lengths_to_offsets(
        tokens.is_valid().to_numpy(zero_copy_only=False)
    )[offsets]
    return pc.binary_join(
        pa.ListArray.from_arrays(valid_offsets, tokens.drop_null()), " "
    )
