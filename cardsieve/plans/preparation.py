"""Feature preparation jobs: time features, scaling, PCA, and the training and inference feature matrices."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.config import TrainingConfig
from cardsieve.features.preprocessor import (
    FEATURE_VECTOR_COLUMN,
    FeatureEncoder,
    Preprocessor,
)
from cardsieve.features.reduction import fit_reducers
from cardsieve.features.scaling import (
    SCALINGS,
    Moments,
    Scaler,
    compute_moments,
    compute_principal_axes,
)
from cardsieve.functions.calendar import TIME_FEATURES, payment_time, with_time_features
from cardsieve.operators.cleaning import MedianImputer, upcast_integers
from cardsieve.operators.joins import deduplicate_by_key, with_group_summary
from cardsieve.operators.reshape import pack_numbered_columns
from cardsieve.plans.etl import build_cleaned, read_cleaned
from cardsieve.session import run_concurrently
from cardsieve.sources.schemas import COLUMN_FAMILIES, ID, LABEL
from cardsieve.sources.splits import (
    Split,
    read_joined_transactions,
    read_raw_table,
    read_split,
)
from cardsieve.sources.tables import (
    with_matrix_write_settings,
    create_local_dataframe,
    write_table,
)
from cardsieve.sources.workspace import new_scratch_path, materialize

# Round the hour's sine and cosine in reports so that the sine at noon is 0 rather than 1.2e-16.
_OUTPUT_DECIMALS = 9


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp, calendar features and cyclic features of each training transaction."""
    df = with_time_features(
        read_raw_table(spark, data_dir, "train_transaction"), decimals=_OUTPUT_DECIMALS
    )
    return df.selectExpr(ID, f"{payment_time()} AS payment_time", *TIME_FEATURES)


def fraud_rate_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate and lift over the base rate per weekday and hour, to assess the time features."""
    df = with_time_features(read_raw_table(spark, data_dir, "train_transaction"))
    fraud_count_expr = f"count_if({LABEL} = 1)"
    hourly_df = df.groupBy("dow", "hour").agg(
        F.expr("count(*) AS n_rows"),
        F.expr(f"{fraud_count_expr} AS n_frauds"),
        F.expr(f"{fraud_count_expr} / count(*) AS fraud_rate"),
    )
    rates_df = with_group_summary(
        hourly_df,
        df.selectExpr(f"try_divide({fraud_count_expr}, count(*)) AS base_rate"),
        by=[],
    )
    return rates_df.withColumn("lift", F.try_divide("fraud_rate", "base_rate")).drop(
        "base_rate"
    )


def _fit_numeric_scaler(
    spark: SparkSession, train: Split, model_dir: str
) -> tuple[MedianImputer, Scaler]:
    """Fit and save a median imputer for the numeric columns and a scaler for the imputed values."""
    imputer = MedianImputer.fit(train.column_groups())
    scaler, _ = run_concurrently(
        spark,
        lambda: Scaler.fit(
            [imputer.transform(group) for group in train.column_groups()]
        ),
        lambda: imputer.save(spark, model_dir),
    )
    scaler.save(spark, model_dir)
    return imputer, scaler


def standard_scaling(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Impute the numeric training columns and standardise them to zero mean and unit variance."""
    train = read_split(spark, data_dir, "train")
    imputer, scaler = _fit_numeric_scaler(
        spark, train, work_dir or new_scratch_path(spark, "scaler")
    )
    return pack_numbered_columns(
        scaler.standardise(
            imputer.transform(train.joined().select(ID, *scaler.columns))
        )
    )


def minmax_scaling(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Impute the numeric test columns and min-max scale them using the training ranges, without clipping."""
    train = read_split(spark, data_dir, "train")
    imputer, scaler = _fit_numeric_scaler(
        spark, train, work_dir or new_scratch_path(spark, "scaler")
    )
    test_df = read_joined_transactions(spark, data_dir, "test").select(
        ID, *scaler.columns
    )
    return pack_numbered_columns(scaler.to_unit_range(imputer.transform(test_df)))


def _fit_encoder_and_moments(train: Split) -> tuple[FeatureEncoder, Moments]:
    """Fit the encoder on the full-precision training data and compute the moments of the encoded features."""
    encoder = FeatureEncoder.fit(train.column_groups())
    return encoder, compute_moments(
        encoder.transform(train.joined(spread_out=True)), FEATURE_VECTOR_COLUMN
    )


def scaler_statistics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit and save both scalers, and return each training feature's mean, standard deviation and z-score range."""
    encoder, moments = _fit_encoder_and_moments(read_split(spark, data_dir, "train"))
    stats_df = Scaler.from_moments(encoder.names, moments).save(
        spark, work_dir or new_scratch_path(spark, "scaler")
    )
    z_bound_exprs = (
        f"({bound}_value - mean_value) / std_value AS z_{bound}"
        for bound in ("min", "max")
    )
    return stats_df.selectExpr(
        "feature_name", "mean_value", "std_value", *z_bound_exprs
    )


def feature_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise sample covariance and correlation of training features, to identify redundant columns."""
    encoder, moments = _fit_encoder_and_moments(read_split(spark, data_dir, "train"))
    covariance = moments.covariance
    std_products = np.outer(*[np.sqrt(covariance.diagonal())] * 2)
    sorted_features = sorted((name, index) for index, name in enumerate(encoder.names))
    pairs = [
        (
            name_a,
            name_b,
            covariance[i, j],
            covariance[i, j] / std_products[i, j] if std_products[i, j] else None,
        )
        for (name_a, i), (name_b, j) in combinations_with_replacement(
            sorted_features, 2
        )
    ]
    return create_local_dataframe(
        spark,
        pairs,
        "feature_a string, feature_b string, covariance double, correlation double",
    )


def pca_fit(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    n_components: int = TrainingConfig.n_components,
) -> DataFrame:
    """Fit and save the PCA model. Return each component's variance and its loadings, ordered by feature name."""
    encoder, moments = _fit_encoder_and_moments(read_split(spark, data_dir, "train"))
    Preprocessor.from_moments(encoder, moments, n_components).save(
        spark, work_dir or new_scratch_path(spark, "pca")
    )
    axes = compute_principal_axes(moments, n_components)
    variance_ratios = axes.variances / (axes.total_variance or 1.0)
    components = zip(
        range(n_components),
        axes.variances,
        variance_ratios,
        axes.loadings[np.argsort(encoder.names)].T,
    )
    schema = "component_no int, variance double, variance_share double, loadings array<double>"
    return create_local_dataframe(spark, components, schema)


def pca_projection(
    spark: SparkSession, data_dir: str, n_components: int = TrainingConfig.n_components
) -> DataFrame:
    """Return the leading principal components and the reconstruction error of each training transaction."""
    # Materializing the joined rows uses far less disk than shuffling them a second time.
    train_df = materialize(read_joined_transactions(spark, data_dir, "train"))
    preprocessor = Preprocessor.fit(
        train_df, FeatureEncoder.fit(train_df), n_components
    )
    features_df = preprocessor.transform(train_df)
    return features_df.select(ID, preprocessor.projection().alias("projection")).select(
        ID, "projection.*"
    )


def scale_reduce_columns(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    columns: Sequence[str] = COLUMN_FAMILIES["v_values"],
    n_components: int = 8,
) -> DataFrame:
    """Reduce ``columns`` of the deduplicated test transactions to principal components, once per ``scaling``.

    The reducers are fitted on the training transactions, saved to one directory per scaling, and reloaded before use.
    """
    work_dir = work_dir or new_scratch_path(spark, "reducers")
    fitted_reducers = fit_reducers(
        read_raw_table(spark, data_dir, "train_transaction"),
        columns,
        n_components,
        SCALINGS,
    )

    def save_and_reload(scaling: str) -> Preprocessor:
        fitted_reducers[scaling].save(spark, f"{work_dir}/{scaling}")
        return Preprocessor.load(spark, f"{work_dir}/{scaling}")

    reducers = run_concurrently(
        spark, *(partial(save_and_reload, scaling) for scaling in SCALINGS)
    )
    features_df = reducers[0].transform(
        deduplicate_by_key(read_raw_table(spark, data_dir, "test_transaction"))
    )
    projections_df = features_df.select(
        ID,
        *(
            reducer.projection().alias(name)
            for name, reducer in zip(SCALINGS, reducers)
        ),
    )
    return projections_df.unpivot(ID, SCALINGS, "scaling", "projection").select(
        ID, "scaling", "projection.*"
    )


def prepare_training_features(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Clean the training split, fit and save all preprocessors, and write the detectors' training matrices.

    Writes ``component_matrix`` and ``minmax_matrix``, and returns the unscaled features.
    """
    work_dir = work_dir or new_scratch_path(spark, "features")
    cleaned_df, imputer = build_cleaned(spark, data_dir, work_dir, "train", config)
    encoder = FeatureEncoder.fit(
        cleaned_df.drop(config.label), config.rare_share, imputer, config.missing_level
    )
    # The returned DataFrame does not use this session, so its file format settings do not affect the caller's writes.
    train_df = read_cleaned(
        with_matrix_write_settings(cleaned_df.sparkSession), work_dir, "train"
    )
    preprocessor = Preprocessor.fit(train_df, encoder, config.n_components)
    features_df = preprocessor.transform(train_df)
    components_df = features_df.select(
        ID,
        config.label,
        preprocessor.components(contains_null=False).alias("components"),
    )
    minmax_col = preprocessor.minmax_features(in_python=False)
    minmax_df = features_df.select(
        ID, config.label, minmax_col.alias("minmax_features")
    )
    run_concurrently(
        spark,
        lambda: preprocessor.save(spark, f"{work_dir}/preprocessors"),
        lambda: write_table(components_df, work_dir, "component_matrix"),
        lambda: write_table(minmax_df, work_dir, "minmax_matrix"),
    )
    imputed_df = upcast_integers(MedianImputer(encoder.fills).transform(cleaned_df))
    encoded_df = encoder.levels.encode(
        with_time_features(imputed_df, decimals=_OUTPUT_DECIMALS)
    )
    return pack_numbered_columns(encoded_df.select(ID, config.label, *encoder.names))


def inference_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute min-max features and PCA components for deduplicated test data using only the saved preprocessors."""
    preprocessor = Preprocessor.load(spark, data_dir)
    return preprocessor.transform(
        read_joined_transactions(spark, data_dir, "test")
    ).select(
        ID,
        preprocessor.minmax_features().alias("minmax_features"),
        preprocessor.components().alias("components"),
    )
