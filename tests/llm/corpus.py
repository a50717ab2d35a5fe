"""Synthetic test documents and reference implementations of several operators."""

from functools import cache
from random import Random

import pyarrow as pa
from tokenizers import Tokenizer

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "_salt blob choice component_id count counts digest findings group ids kept label n_near n_shingles node place "
    "rank row score start term text_hash toxic vector weight"
).split()


def generate_text(
    seed,
    n_words,
    syllables=("ka", "lo", "mi", "ren", "tu", "sa", "vo", "ne", "dri", "pol"),
):
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_words(text, *positions):
    return " ".join(
        f"new{position}" if position in positions else word
        for position, word in enumerate(text.split())
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, generate_text(4, 40)),
    (4, generate_text(4, 40)),
    (5, generate_text(4, 40)),
    (6, generate_text(6, 30)),
    (6, generate_text(7, 30)),
    (None, generate_text(8, 30)),
    (-7, "12 ... 345"),
    (2**62, "İstanbul ΟΔΟΣ é  東京 😀\x00\x1c it's <|endoftext|>x"),
    (9, generate_text(9, 30_000)),
]


def documents(spark, rows):
    """Create a multi-partition DataFrame from (doc_id, text) pairs, with extra columns to expose name collisions."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    extra_columns = (f"'x' AS `{name}`" for name in COLLIDING_COLUMN_NAMES)
    return (
        spark.createDataFrame(table)
        .repartition(3, "doc_id")
        .selectExpr("*", *extra_columns)
    )


def least_reachable(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@cache
def library_tokenizer(path):
    return Tokenizer.from_file(path)


def reference_token_ids(path, text):
    return library_tokenizer(path).encode(text or "", add_special_tokens=False).ids
