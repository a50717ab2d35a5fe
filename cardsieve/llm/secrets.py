"""Incremental secret scanning, backed by a ledger so that each rule scans the same content only once.

The input is any DataFrame with a ``text`` column, such as documents or file revisions. ``blob`` is the text's SHA-256.
The ledger records which rule versions have scanned each blob and the spans they found, but never the secret values.
Uses only built-in Spark functions; no Python runs on the executors.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.sqltext import quoted
from cardsieve.operators.joins import LookupTable, join_lookups, deduplicate_by_key
from cardsieve.sources.workspace import list_complete_subdirs

_LEDGER_SCHEMA = "blob binary, rule_versions array<bigint>, spans array<struct<rule_version bigint, start bigint, end bigint>>"
_FINDINGS_TYPE = "array<struct<kind string, start bigint, end bigint>>"
_TEXT_SQL = "coalesce(string(text), '')"
_BLOB_HASH_SQL = f"unhex(sha2({_TEXT_SQL}, 256)) AS blob"
_CODE_POINTS_PER_BLOCK = 256


@dataclass(frozen=True)
class SecretRule:
    """A secret detection rule based on a Java regex, which must not match the empty string.

    Capture group ``group`` holds the secret and must end where the match ends. Matches are leftmost and
    non-overlapping; those with a secret shorter than ``min_length`` are then dropped.
    A finding spans only the secret, or the entire match if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> int:
        """Hash of the rule's fields. Any edit changes it, so the ledger rescans every blob with the edited rule."""
        return int.from_bytes(
            hashlib.sha256(repr(astuple(self)).encode()).digest()[:8], signed=True
        )


# Assignments to credential-like names, cloud access key IDs, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# The base rules plus credentials with a documented format.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]++-----END [A-Z ]{11,31}-----)?",
    ),
    SecretRule("forge_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", 1),
)

# Reports flag the whole assignment, whereas redaction leaves the variable name readable.
REPORT_RULES = tuple(
    replace(rule, whole_match=rule in BASE_RULES) for rule in DEFAULT_RULES
)


@dataclass(frozen=True)
class SecretLedger:
    """Scan results stored as one Parquet table per scan. Incomplete tables are ignored, so scans are safe to retry."""

    spark: SparkSession
    folder: str
    rules: Sequence[SecretRule] = DEFAULT_RULES

    def __post_init__(self) -> None:
        if not self.rules or len(set(self.rules)) < len(self.rules):
            raise ValueError("a ledger needs at least one rule, and none twice")

    def scan(self, df: DataFrame, output: str = "findings") -> DataFrame:
        """Update the ledger from ``df`` and return each row with its findings in the ``output`` column.

        Findings are structs of ``kind``, ``start`` and ``end`` (code point offsets, end exclusive), sorted by start
        and then by rule order. Clean, empty or null text gets an empty array. All rows and columns are preserved,
        including duplicate rows and null keys; an existing ``output`` column is overwritten.
        """
        self.update(df)
        return self.with_findings(df, output)

    def entries(self) -> DataFrame:
        """Return one row per scan and ``blob``, with the ``rule_versions`` applied and the ``spans`` they found."""
        scan_paths = [
            f"{self.folder}/{name}"
            for name in list_complete_subdirs(self.spark, self.folder)
        ]
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(*scan_paths)

    def update(self, df: DataFrame) -> None:
        """Scan each distinct blob with only the rules whose current version has not been applied to it."""
        texts_df = df.selectExpr(_BLOB_HASH_SQL, f"{_TEXT_SQL} AS text")
        active_versions = self._rule_versions()
        if list_complete_subdirs(self.spark, self.folder):
            scanned_df = (
                self.entries()
                .groupBy("blob")
                .agg(F.flatten(F.collect_set("rule_versions")).alias("seen"))
            )
            blobs_df = (
                texts_df.select("blob").distinct().join(scanned_df, "blob", "left")
            )
            missing_versions = F.coalesce(
                F.array_except(active_versions, "seen"), active_versions
            ).alias("rule_versions")
            pending = LookupTable.measured(
                blobs_df.select("blob", missing_versions).filter(
                    "size(rule_versions) > 0"
                ),
                ["blob"],
            )
            if pending.table.isEmpty():
                return
            # With few pending blobs, join first to filter rows before the shuffle. Otherwise deduplicate first.
            if pending.is_small:
                to_scan_df = deduplicate_by_key(
                    texts_df.join(pending.hinted(), "blob"), "blob"
                )
            else:
                to_scan_df = deduplicate_by_key(texts_df, "blob").join(
                    pending.table, "blob"
                )
        else:
            to_scan_df = deduplicate_by_key(texts_df, "blob").withColumn(
                "rule_versions", active_versions
            )
        self._scanned(to_scan_df).write.parquet(
            f"{self.folder}/scan-{uuid.uuid4().hex}"
        )

    def with_findings(self, df: DataFrame, output: str = "findings") -> DataFrame:
        """Join the ledger's stored findings for the current rules to every row, without scanning."""
        spans_df = self.entries().selectExpr("blob", "inline(spans)")
        indexed_df = spans_df.withColumn(
            "rule_no", F.array_position(self._rule_versions(), F.col("rule_version"))
        )
        kind = F.element_at(
            F.lit([rule.kind for rule in self.rules]), F.col("rule_no").cast("int")
        ).alias("kind")
        sorted_spans = F.sort_array(
            F.collect_set(F.struct("start", "rule_no", "end", kind))
        )
        findings = F.transform(
            sorted_spans, lambda span: F.struct(span.kind, span.start, span.end)
        ).cast(_FINDINGS_TYPE)
        findings_df = (
            indexed_df.filter("rule_no > 0")
            .groupBy("blob")
            .agg(findings.alias("findings"))
        )

        # Salt on the non-text columns so that rows sharing a blob do not cause skew if the join needs a shuffle.
        salt_cols = [quoted(name) for name in df.columns if name != "text"]
        salt = F.xxhash64(
            F.lit(0), *(F.col(name).cast("string") for name in salt_cols)
        ).alias("place")
        keyed_df = df.select(F.expr(_BLOB_HASH_SQL), salt, F.struct("*").alias("row"))
        joined_df = join_lookups(
            keyed_df,
            LookupTable.measured(findings_df, ["blob"]),
            how="left",
            spread_by="place",
        )
        row = F.col("row").withField(
            quoted(output), F.coalesce("findings", F.array().cast(_FINDINGS_TYPE))
        )
        return joined_df.select(row.alias("row")).select("row.*")

    def _rule_versions(self) -> Column:
        return F.array(*(F.lit(rule.version).cast("bigint") for rule in self.rules))

    def _scanned(self, blobs_df: DataFrame) -> DataFrame:
        """Build ledger entries for distinct blobs. End offsets are the running sum of gap and match lengths."""
        all_matches = F.flatten(
            F.array_compact(F.array(*map(_find_rule_matches, self.rules)))
        )
        matches_df = blobs_df.select(
            "blob", "rule_versions", F.inline_outer(all_matches)
        )
        end = F.expr(
            "sum(advance) OVER (PARTITION BY blob, rule_version ORDER BY match_no ROWS UNBOUNDED PRECEDING)"
        )
        spans = F.expr(
            "collect_list(if(counts, struct(rule_version, end - length AS start, end), NULL)) AS spans"
        )
        return (
            matches_df.withColumn("end", end)
            .groupBy("blob", "rule_versions")
            .agg(spans)
        )


def _find_rule_matches(rule: SecretRule) -> Column:
    """Return an array of match structs, or null if the rule is not pending for the row's blob or does not match."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split("text", pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("match"),
        F.regexp_extract_all("text", pattern, rule.group).alias("secret"),
    )

    def build_match_struct(part: Column, match_idx: Column) -> Column:
        return F.struct(
            F.lit(rule.version).cast("bigint").alias("rule_version"),
            match_idx.alias("match_no"),
            (F.length(part["gap"]) + F.length(part["match"])).alias("advance"),
            F.length(part["match" if rule.whole_match else "secret"]).alias("length"),
            (F.length(part["secret"]) >= rule.min_length).alias("counts"),
        )

    should_extract = F.array_contains("rule_versions", rule.version) & F.regexp_like(
        "text", pattern
    )
    return F.when(should_extract, F.transform(parts, build_match_struct))


def redact(text: Column, findings: Column, mask: str = "[REDACTED]") -> Column:
    """Replace each finding in the text with ``mask``. Overlapping findings share one mask, and null text stays null.

    Starts and ends are sorted separately; the text between an end and the next start is kept unless that start is
    earlier. Spark locates a code point by scanning from the start of the string, so gaps are extracted from short
    blocks rather than from the whole text. This keeps the cost linear regardless of the number of findings.
    """
    gap_starts = F.array_prepend(F.sort_array(findings["end"]), 0).alias("start")
    gap_ends = F.array_append(F.sort_array(findings["start"]), F.length(text)).alias(
        "end"
    )
    gaps = F.filter(
        F.arrays_zip(gap_starts, gap_ends), lambda gap: gap.start <= gap.end
    )

    def extract_gap_text(blocks: Column, gap: Column) -> Column:
        first, last = (
            F.floor(position / _CODE_POINTS_PER_BLOCK).cast("int")
            for position in (gap.start, gap.end)
        )
        block_text = F.array_join(F.slice(blocks, first + 1, last - first + 1), "")
        return F.substring(
            block_text,
            (gap.start % _CODE_POINTS_PER_BLOCK + 1).cast("int"),
            (gap.end - gap.start).cast("int"),
        )

    def apply_mask(blocks: Column) -> Column:
        return F.array_join(
            F.transform(gaps, lambda gap: extract_gap_text(blocks, gap)), mask
        )

    # Binding the blocks to a lambda argument evaluates them once per text instead of once per gap.
    all_blocks = F.regexp_extract_all(
        text, F.lit(f"(?s).{{1,{_CODE_POINTS_PER_BLOCK}}}"), 0
    )
    has_secrets = text.isNotNull() & (F.size(findings) > 0)
    return F.when(
        has_secrets, F.transform(F.array(all_blocks), apply_mask)[0]
    ).otherwise(text)
