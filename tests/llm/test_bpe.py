import hashlib
from itertools import product
from random import Random

import pyarrow as pa
import pytest
from hypothesis import strategies
from tokenizers.models import BPE
from cardsieve.llm.prefix_trie import PrefixEncoder
from tests.llm.corpus import EDGE_CASE_ROWS

FRAGMENTS = ["a", "aa", "Hä", "!", ".", "'s", "'", "1", " ", "ß", "×", "Σ", "́", "\x85"]
FRAGMENTS += ["<|endoftext|>", "<|ENDOFTEXT|>"]
TEXT_STRATEGY = strategies.lists(
    strategies.sampled_from(FRAGMENTS) | strategies.text(max_size=3), max_size=20
).map("".join)


@pytest.mark.parametrize("seed", range(20))
def test_prefix_encoder_matches_reference_bpe_with_random_and_unreachable_merges(seed):
    rng = Random(seed)
    tokens = ["a", "b", "a</w>", "b</w>"]
    merges = []
    while len(merges) < 25:
        left, right = rng.choices(
            tokens,
            weights=[3 ** -len(token.removesuffix("</w>")) for token in tokens],
            k=2,
        )
        if not left.endswith("</w>") and left + right not in tokens:
            merges.append((left, right))
            tokens.append(left + right)
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(rng.sample(tokens, len(tokens)))
    }
    words = [
        "".join(letters)
        for length in range(1, 10)
        for letters in product("ab", repeat=length)
    ]
    model = BPE(vocabulary, merges, end_of_word_suffix="</w>")
    expected = [[token.id for token in model.tokenize(word)] for word in words]
    assert PrefixEncoder(vocabulary, merges, "</w>").encode(words) == expected
