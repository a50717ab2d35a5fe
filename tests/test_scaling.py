import numpy as np
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from cardsieve import cli
from cardsieve.features.preprocessor import Preprocessor
from cardsieve.features.scaling import Scaler
from cardsieve.operators.folding import DeterministicSharding, fold
from cardsieve.plans import preparation, preparation_sql
from tests import brute_force
from tests.brute_force import to_pandas_by_id
from tests.building import make_blobs_with_outliers, get_physical_plan, make_vector_df
from tests.comparing import run_sql


@pytest.fixture(scope="module")
def features(awkward_dir):
    """Return the training features with rows sorted by transaction ID and columns sorted by name."""
    pdf = run_sql(awkward_dir, preparation_sql.UNROUNDED_FEATURES).to_pandas()
    return pdf.set_index("transaction_id").sort_index().sort_index(axis=1).astype(float)


@pytest.fixture(scope="module")
def standardised(features):
    has_variance = features.nunique() > 1
    return (
        ((features - features.mean()) / features.std(ddof=0).where(has_variance))
        .fillna(0)
        .to_numpy()
    )


def test_scaler_is_accurate_for_large_means_and_exact_for_constants(spark, tmp_path):
    df = spark.range(0, 6, numPartitions=8).selectExpr(
        "id + 1e12 AS large", "0.1D AS constant"
    )
    Scaler.fit(df).save(spark, tmp_path)
    scaler = Scaler.load(spark, tmp_path)
    assert scaler.columns["large"].std_value == pytest.approx(
        np.arange(6).std(), rel=1e-4
    )
    assert {row.constant for row in scaler.standardise(df).collect()} == {0.0}
    out_of_range_df = spark.range(1).selectExpr(
        "1e12 + 10 AS large", "2.1D AS constant"
    )
    assert scaler.to_unit_range(out_of_range_df).first() == (2.0, 2.0)


def test_fold_merges_partial_aggregates_on_executors(spark):
    def count_and_sum(batches):
        return ((len(batch), batch["id"].to_numpy().sum()) for batch in batches)

    assert fold(
        spark.range(0, 100, numPartitions=40), count_and_sum, n_partitions=40
    ) == (100, 4950)
    with pytest.raises(ValueError, match="no rows"):
        fold(spark.range(0), count_and_sum)


def test_sharding_is_independent_of_input_partitioning_and_wave_reads_only_its_shards(
    spark,
):
    def position_weighted_sum(shard_no, vectors):
        return (
            [shard_no],
            len(vectors),
            shard_no * np.arange(len(vectors)) @ vectors[:, 0],
        )

    df = make_vector_df(spark, make_blobs_with_outliers(1000))
    shards, other_shards = (
        DeterministicSharding.of(df.repartition(n), wave_size=4, shard_rows=25).packed(
            "vector"
        )
        for n in (5, 3)
    )
    total = shards.total(position_weighted_sum)
    assert (
        total[:2] == (list(range(40)), 1000)
        and other_shards.total(position_weighted_sum) == total
    )
    assert shards.n_waves == 10 and shards.total(position_weighted_sum, wave_no=2)[
        0
    ] == [8, 9, 10, 11]


def test_each_arrow_batch_contains_one_shard(spark):
    def take_first_row_per_batch(batches):
        return (batch.slice(0, 1) for batch in batches)

    blocks_df = (
        DeterministicSharding.of(
            make_vector_df(spark, make_blobs_with_outliers(400)), shard_rows=25
        )
        .packed("vector")
        .blocks
    )
    assert (
        blocks_df.mapInArrow(take_first_row_per_batch, blocks_df.schema).count() == 16
    )


@pytest.mark.parametrize("scaling", ["standard", "minmax"])
def test_scale_reduce_columns_matches_svd(spark, awkward_dir, scaling):
    columns = [f"v{i}" for i in range(1, 37)]
    train, test = (
        brute_force.read_joined_transactions(awkward_dir, split)[columns]
        for split in ("train", "test")
    )
    train, test = (pdf.where(np.isfinite(pdf)) for pdf in (train, test))
    train, test = (
        pdf.fillna(train.median().fillna(0)).to_numpy() for pdf in (train, test)
    )
    value_range = np.ptp(train, axis=0)
    scale = np.where(
        value_range > 0, train.std(axis=0) if scaling == "standard" else value_range, 1
    )
    principal_axes = np.linalg.svd(
        (train - train.mean(axis=0)) / scale, full_matrices=False
    )[2][:8]
    centred = (test - train.mean(axis=0)) / scale

    result_pdf = to_pandas_by_id(
        preparation.scale_reduce_columns(spark, awkward_dir).where(
            f"scaling = '{scaling}'"
        )
    )
    assert_allclose(
        abs(np.stack(result_pdf.components)), abs(centred @ principal_axes.T), atol=1e-8
    )
    assert_allclose(
        result_pdf.squared_norm, np.square(centred @ principal_axes.T).sum(axis=1)
    )
    assert_allclose(
        result_pdf.squared_norm + result_pdf.residual, np.square(centred).sum(axis=1)
    )


def test_reduce_command_reuses_saved_model_on_table_without_id_time_or_label(
    spark, tmp_path
):
    def run_reduce(name, rows, *options):
        spark.createDataFrame(rows, "hour double, size double").write.parquet(
            str(tmp_path / name)
        )
        cli.main(
            [
                "reduce",
                str(tmp_path / name),
                "--model",
                str(tmp_path / "model"),
                "--out",
                str(tmp_path),
                *options,
            ]
        )
        return (
            spark.read.parquet(str(tmp_path / "reduced.parquet"))
            .orderBy("size")
            .collect()
        )

    options = "--columns", "hour", "size", "--components", "1", "--scaling", "minmax"
    fitted_rows = run_reduce("old", [(0.0, 10.0), (2.0, 20.0), (4.0, 30.0)], *options)
    assert [row.components[0] for row in fitted_rows] == pytest.approx(
        [-(0.5**0.5), 0, 0.5**0.5]
    )
    (new_row,) = run_reduce("new", [(None, 40.0)])
    assert (new_row.squared_norm, new_row.residual) == pytest.approx((0.5, 0.5))


def test_pairwise_covariance_and_correlation_match_pandas(spark, awkward_dir, features):
    pairs = preparation.feature_covariance(spark, awkward_dir).collect()
    covariance = features.cov()
    correlation = features.corr()
    has_variance = features.nunique() > 1
    assert len(pairs) == 96 * 97 // 2
    for a, b, *stats in pairs:
        assert a <= b
        if has_variance[a] and has_variance[b]:
            assert stats == pytest.approx(
                [covariance[a][b], correlation[a][b]], rel=1e-9, abs=1e-12
            )
        else:
            assert stats == [0.0, None]


def test_pca_components_are_leading_eigenvectors(spark, awkward_dir, standardised):
    pca_pdf = preparation.pca_fit(spark, awkward_dir).orderBy("component_no").toPandas()
    covariance = np.cov(standardised.T)
    principal_axes = np.stack(pca_pdf.loadings).T
    assert_allclose(pca_pdf["variance"], np.linalg.eigvalsh(covariance)[::-1][:64])
    assert_allclose(pca_pdf.variance_share, pca_pdf["variance"] / covariance.trace())
    assert_allclose(
        covariance @ principal_axes,
        principal_axes * pca_pdf["variance"].values,
        atol=1e-10,
    )
    assert_allclose(principal_axes.T @ principal_axes, np.eye(64), atol=1e-10)


def test_pca_projection_matches_svd(spark, awkward_dir, standardised):
    projected_pdf = to_pandas_by_id(preparation.pca_projection(spark, awkward_dir))
    left_vectors, singular_values, _ = np.linalg.svd(standardised, full_matrices=False)
    coordinates = left_vectors * singular_values
    assert_allclose(
        abs(np.stack(projected_pdf.components)), abs(coordinates[:, :64]), atol=1e-8
    )
    assert_allclose(
        projected_pdf.squared_norm, np.square(coordinates[:, :64]).sum(axis=1)
    )
    assert_allclose(projected_pdf.residual, np.square(coordinates[:, 64:]).sum(axis=1))


def test_written_matrices_are_scaled_and_match_saved_preprocessors(
    spark, awkward_dir, tmp_path
):
    preparation.prepare_training_features(spark, awkward_dir, str(tmp_path))
    minmax_pdf, components_pdf = (
        brute_force.table(tmp_path, f"{name}_matrix")
        for name in ("minmax", "component")
    )
    cleaned_pdf = brute_force.table(tmp_path, "cleaned_train")
    expected_minmax, expected_components = brute_force.compute_feature_vectors(
        cleaned_pdf, tmp_path / "preprocessors"
    )
    assert components_pdf.is_fraud.equals(cleaned_pdf.is_fraud)
    assert_allclose(np.stack(minmax_pdf.minmax_features), expected_minmax, atol=1e-12)
    assert_allclose(
        np.stack(components_pdf.components), expected_components, atol=1e-10
    )
    assert_allclose(expected_components.mean(axis=0), 0, atol=1e-10)
    assert_allclose(expected_minmax.min(axis=0), 0, atol=1e-12)
    assert set(expected_minmax.max(axis=0).round(12)) == {0, 1}


def test_pca_projection_reuses_join_materialised_during_fit(spark, awkward_dir, capsys):
    plan = get_physical_plan(preparation.pca_projection(spark, awkward_dir), capsys)
    assert "Join" not in plan and "Exchange" not in plan


def test_minmax_matrix_avoids_python_udf_and_matches_preprocessor_exactly(
    spark, awkward_dir, tmp_path, monkeypatch, capsys
):
    written_dfs = {}
    original_write_table = preparation.write_table

    def spy_write_table(df, folder, name):
        written_dfs[name] = df
        return original_write_table(df, folder, name)

    monkeypatch.setattr(preparation, "write_table", spy_write_table)
    preparation.prepare_training_features(spark, awkward_dir, str(tmp_path))
    assert "ArrowEvalPython" not in get_physical_plan(
        written_dfs["minmax_matrix"], capsys
    )

    preprocessor = Preprocessor.load(spark, tmp_path / "preprocessors")
    features_df = preprocessor.transform(
        spark.read.parquet(str(tmp_path / "cleaned_train.parquet"))
    )
    expected_pdf = to_pandas_by_id(
        features_df.select(
            "transaction_id", preprocessor.minmax_features().alias("scaled")
        )
    )
    actual_pdf = brute_force.table(tmp_path, "minmax_matrix").sort_values(
        "transaction_id"
    )
    assert_array_equal(
        np.stack(actual_pdf.minmax_features), np.stack(expected_pdf.scaled)
    )


def test_prepared_tables_use_lightweight_parquet_encoding_and_caller_writes_keep_defaults(
    spark, small_dir, tmp_path
):
    def read_column_metadata(name):
        footer = pq.read_metadata(max((tmp_path / f"{name}.parquet").glob("*.parquet")))
        return {
            column.path.split(".")[0]: (column, footer.row_group(0).column(i))
            for i, column in enumerate(footer.schema)
        }

    result_df = preparation.prepare_training_features(spark, small_dir, str(tmp_path))
    numeric_cols = {"interim_train": "c1", "cleaned_train": "c1"}
    array_cols = {"component_matrix": "components", "minmax_matrix": "minmax_features"}
    for table, name in (numeric_cols | array_cols).items():
        metadata = read_column_metadata(table)
        column, chunk = metadata[name]
        assert (
            not chunk.has_dictionary_page
            and not chunk.is_stats_set
            and chunk.compression == "ZSTD"
        )
        assert column.path == (f"{name}.array" if table in array_cols else name)
        assert metadata["transaction_id"][1].statistics.has_min_max
    assert read_column_metadata("cleaned_train")["card4"][1].has_dictionary_page

    for table, name in array_cols.items():
        read_by_spark = to_pandas_by_id(
            spark.read.parquet(str(tmp_path / f"{table}.parquet"))
        )
        assert_array_equal(
            np.stack(read_by_spark[name]),
            np.stack(brute_force.table(tmp_path, table)[name]),
        )

    result_df.write.parquet(str(tmp_path / "result.parquet"))
    column, chunk = read_column_metadata("result")["c_values"]
    assert (
        column.path == "c_values.list.element"
        and chunk.has_dictionary_page
        and chunk.is_stats_set
    )
