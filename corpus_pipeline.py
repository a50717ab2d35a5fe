"""Corpus pipeline: quality and language filtering, near-duplicate removal, secret redaction and sequence packing.

Each stage takes a SparkSession, the previous stage's output and the data directory, whose ``documents`` and
``labels`` tables are used to train the two classifiers. Every stage except the last preserves its input columns.
Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.llm.jobs import (
    END_ID,
    GOOD_GRADE,
    MIN_GOOD_PROBABILITY,
    default_tokenizer_file,
    read,
)
from cardsieve.llm.language import LanguageProfiles
from cardsieve.llm.near_duplicates import without_near_duplicates
from cardsieve.llm.packing import pack_documents
from cardsieve.llm.quality import QualityModel
from cardsieve.llm.secrets import SecretLedger, redact
from cardsieve.sources.tables import write_table
from cardsieve.sources.workspace import new_scratch_path

# A text scores below this threshold if most of its frequent n-grams appear in none of the language profiles.
MIN_LANGUAGE_SCORE = 0.4


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out rows with low predicted quality, including null and blank texts. Keep all rows if there are no labels."""
    model = QualityModel.fit(
        read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels")
    )
    return docs.filter(
        model.assess("text", GOOD_GRADE)["tail_probability"] >= MIN_GOOD_PROBABILITY
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out rows whose text has no letters or matches no language profile. The row's ``lang`` value is ignored."""
    profiles = LanguageProfiles.fit(read(spark, sf_dir, "documents"))
    return docs.filter(profiles.identify("text")["score"] >= MIN_LANGUAGE_SCORE)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest ID, per near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles). Drop null IDs."""
    return without_near_duplicates(docs, threshold=0.8, shingle_words=5)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No rows are dropped, and rows without secrets are unchanged."""
    findings_col = f"findings_{uuid.uuid4().hex}"
    scanned_df = SecretLedger(spark, new_scratch_path(spark, "secrets")).scan(
        docs, output=findings_col
    )
    redacted_df = scanned_df.withColumn(
        "text", redact(F.col("text"), F.col(findings_col))
    )
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        redacted_df = redacted_df.withColumn(
            "n_chars",
            F.when(F.size(findings_col) > 0, n_chars).otherwise(F.col("n_chars")),
        )
    return redacted_df.drop(findings_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack their chunks into 4096-token sequences. Null or empty text yields only ``END_ID``."""
    return pack_documents(docs, default_tokenizer_file(), END_ID)


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is written under ``spark.checkpoint.dir`` and read back."""
    docs = read(spark, sf_dir, "documents")
    output_dir = new_scratch_path(spark, "corpus")
    for stage_name, stage_fn in STAGES:
        docs = write_table(stage_fn(spark, docs, sf_dir), output_dir, stage_name)
    return docs
