import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cardsieve.operators import joins, ranking
from cardsieve.operators.ranking import Ranking, covers, explode_ranked_entries
from tests.brute_force import table
from tests.building import get_physical_plan


@pytest.fixture(autouse=True)
def always_use_ranges(monkeypatch):
    monkeypatch.setattr(ranking, "SMALL_GROUP_ROWS", 0)


@pytest.fixture(scope="module")
def rows():
    """Return skewed data: a third of the rows share one score, a fifth duplicate one row, and one group key is null."""
    rng = np.random.default_rng(0)
    scores = np.where(rng.random(4000) < 0.42, 0.5, rng.normal(size=4000).round(2))
    scores[:6] = [0.0, -0.0, 1e308, -1e308, math.inf, -math.inf]
    ids = rng.permutation(4000) + 2**60
    distinct_pdf = pd.DataFrame(
        {
            "part": rng.choice(["a", "b", None], 4000),
            "id": ids,
            "score": scores,
            "hit": ids % 2,
        }
    )
    return pd.concat([distinct_pdf, distinct_pdf.loc[[10] * 1000]], ignore_index=True)


def expected_entries(pdf, group_cols, tiebreak_cols):
    pdf = pdf.assign(part=pdf.part.fillna("null") if group_cols else "all")
    entries = pdf.groupby(["part", "score", *tiebreak_cols]).hit.agg(["size", "sum"])
    entries = entries.sort_index(
        ascending=[True, False, *(True for _ in tiebreak_cols)]
    )
    running_totals = (
        entries.groupby("part")
        .cumsum()
        .join(entries.groupby("part")["size"].transform("sum").rename("total"))
    )
    return sorted(
        running_totals.reset_index()
        .drop(columns="part")
        .itertuples(index=False, name=None)
    )


@pytest.mark.parametrize("by", [[], ["part"]], ids=["whole", "grouped"])
@pytest.mark.parametrize("tiebreak", [[], ["id"]], ids=["ties together", "ties by id"])
def test_running_totals_match_full_sort(spark, rows, by, tiebreak):
    entries_df = Ranking(
        spark.createDataFrame(rows), "score", *tiebreak, by=by, sums={"hits": "hit"}
    ).entries()
    actual = entries_df.select(
        "score", *tiebreak, "cum_n", "cum_hits", "total_n"
    ).collect()
    assert sorted(actual) == expected_entries(rows, by, tiebreak)


def test_filtered_entries_match_full_sort_when_offsets_exceed_broadcast_threshold(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    entries_df = Ranking(
        spark.createDataFrame(rows), "score", "id", ["part"], {"hits": "hit"}
    ).entries("cum_n - n < 700")
    actual = sorted(
        entries_df.where("cum_n <= 700")
        .select("score", "id", "cum_n", "cum_hits", "total_n")
        .collect()
    )
    assert actual == [
        entry for entry in expected_entries(rows, ["part"], ["id"]) if entry[2] <= 700
    ]


def test_skewed_score_is_sorted_across_multiple_partitions(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    skewed_df = session.range(300_000).selectExpr(
        "id", "if(id % 3 = 0, 0D, double(hash(id))) AS score"
    )
    entries_df = Ranking(skewed_df, "score", "id").entries()
    assert "SinglePartition" not in get_physical_plan(entries_df, capsys)
    partition_sizes_df = entries_df.groupBy(F.spark_partition_id()).agg(
        F.count("cum_n")
    )
    assert max(size for _, size in partition_sizes_df.collect()) < 50_000


def test_low_cardinality_scores_are_ranked_exactly(spark):
    df = spark.range(60_000).selectExpr("id", "double(-(id % 6)) AS score")
    assert (
        Ranking(df, "score", "id")
        .entries()
        .where("cum_n = id % 6 * 10000 + id div 6 + 1")
        .count()
        == 60_000
    )


def test_duplicate_rows_get_consecutive_ranks(spark, rows):
    ranked_pdf = explode_ranked_entries(
        Ranking(spark.createDataFrame(rows), "score", "id").entries(), run_length=64
    ).toPandas()
    expected_pdf = rows.sort_values(["score", "id"], ascending=[False, True])
    assert sorted(ranked_pdf.rank_no) == list(range(1, len(rows) + 1))
    assert ranked_pdf.sort_values("rank_no").id.tolist() == expected_pdf.id.tolist()


def test_empty_input_returns_no_entries(spark):
    assert (
        Ranking(spark.range(0).withColumn("score", F.lit(1.0)), "score", "id")
        .entries(covers("1"))
        .isEmpty()
    )
