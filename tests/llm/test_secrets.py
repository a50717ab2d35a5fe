"""Tests for secret scanning and redaction. All credentials in this module are fake."""

import hashlib
import re
from collections import Counter
from dataclasses import replace
from random import Random

import pytest
from pyspark.sql import functions as F
from cardsieve.llm.secrets import BASE_RULES, SecretLedger, redact
from tests.llm.corpus import EDGE_CASE_ROWS, documents

REFERENCE_RULES = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
)


def reference_findings(text, whole_match=False):
    findings = [
        (match.start(0 if whole_match else group), rule_idx, kind, match.end(group))
        for rule_idx, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(findings)]


def test_findings_match_reference_on_random_and_edge_case_texts(spark, tmp_path):
    rng = Random(0)
    fragments = [
        "Token",
        "API_KEY",
        "paſſword",
        "secret=",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
    ]
    fragments += ["AKIA", "Z" * 11, "0a" * 8, "f"]
    rows = EDGE_CASE_ROWS + [
        (100 + i, "".join(rng.choices(fragments, k=rng.randint(1, 25))))
        for i in range(1500)
    ]
    rows.append((10, "é token=abcdefgh " * 5000))
    docs = documents(spark, rows)
    scanned_df = SecretLedger(spark, str(tmp_path), BASE_RULES).scan(docs)
    assert scanned_df.columns == docs.columns
    actual = Counter(
        (row.doc_id, *map(tuple, row.findings)) for row in scanned_df.collect()
    )
    assert actual == Counter(
        (doc_id, *reference_findings(text)) for doc_id, text in rows
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_scans_only_new_blob_and_rule_version_pairs(
    spark, tmp_path, request, broadcast
):
    if not broadcast:
        request.getfixturevalue("without_broadcasts")

    def scan(rules, texts):
        ledger = SecretLedger(spark, str(tmp_path), rules)
        files_df = spark.createDataFrame(
            [(f"file{i}", text) for i, text in enumerate(texts)], ["path", "text"]
        )
        finding_counts = [
            len(row.findings) for row in ledger.scan(files_df).orderBy("path").collect()
        ]
        return (
            finding_counts,
            ledger.entries().selectExpr("sum(size(rule_versions))").first()[0],
        )

    history = ["token=abcdefgh", "clean", "token=abcdefgh"]
    assert scan(BASE_RULES, history) == ([1, 0, 1], 2 * 3)
    assert scan(BASE_RULES, history) == ([1, 0, 1], 2 * 3)
    history += ["token=abcdefghij", "token=abcdefgh"]
    assert scan(BASE_RULES, history) == ([1, 0, 1, 1, 1], 3 * 3)
    stricter_rules = replace(BASE_RULES[0], min_length=10), *BASE_RULES[1:]
    assert scan(stricter_rules, history) == ([0, 0, 0, 1, 0], 3 * 3 + 3)


def test_incomplete_scan_is_rerun(spark, tmp_path):
    ledger = SecretLedger(spark, str(tmp_path))
    docs = documents(spark, [(1, "token=abcdefgh")])
    ledger.update(docs)
    next(tmp_path.glob("*/_SUCCESS")).unlink()
    assert ledger.with_findings(docs).first().findings == []
    assert ledger.scan(docs).first().findings == [("assign", 6, 14)]


def test_redacts_extended_rule_matches_and_merges_overlapping_spans(spark, tmp_path):
    cases = {
        f"é secret: {'ab' * 16}XYZ, AKIA{'Q' * 12}!": "é secret: *, *!",
        "see db://user:hunter@host.example": "see db://user:*@host.example",
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----\nbye": "*\nbye",
        f"ghp_{'x' * 36} xoxb-{'1' * 10} eyJ{'a' * 9}.eyJ{'b' * 9}.{'c' * 9}": "* * *",
        "nothing here": "nothing here",
        None: None,
    }
    scanned_df = SecretLedger(spark, str(tmp_path)).scan(
        documents(spark, list(enumerate(cases)))
    )
    assert (
        dict(
            scanned_df.select(
                "text", redact(F.col("text"), F.col("findings"), "*")
            ).collect()
        )
        == cases
    )


def test_empty_input_returns_no_rows(spark, no_docs, tmp_path):
    assert SecretLedger(spark, str(tmp_path)).scan(no_docs).collect() == []


def test_redaction_of_random_spans_matches_left_to_right_reference(spark):
    rng, rows, expected = Random(0), [], []
    for length in (1, 255, 256, 257, 512, 1500) * 20:
        text = "".join(rng.choices("ab \n\ré東😀", k=length))
        starts = sorted(rng.choices(range(length), k=rng.randint(0, 12)))
        spans = [
            (start, min(length, start + rng.choice((1, 2, 30, 300))))
            for start in starts
        ]
        redacted, position = "", 0
        for start, end in spans:
            redacted += "" if start < position else text[position:start] + "#"
            position = max(position, end)
        rows.append((text, spans))
        expected.append((redacted + text[position:],))
    df = spark.createDataFrame(
        rows, "text string, findings array<struct<start bigint, end bigint>>"
    )
    assert df.select(redact(df.text, df.findings, "#")).collect() == expected


def test_redacts_all_secrets_in_large_document(spark, tmp_path):
    # Simulate a large lock file with fake checksums.
    lines = [f"é{i} {i:032x}" for i in range(30_000)]
    scanned_df = SecretLedger(spark, str(tmp_path)).scan(
        documents(spark, [(1, "\n".join(lines))]), output="spans"
    )
    redacted, colliding_value = scanned_df.select(
        redact(scanned_df.text, scanned_df.spans, "#"), "findings"
    ).first()
    assert (
        redacted.split("\n") == [f"é{i} #" for i in range(30_000)]
        and colliding_value == "x"
    )
