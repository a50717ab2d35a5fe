"""Single-machine reference implementations of the model, metrics and CSV parsing. They share no code with the library."""

import math

import numpy as np
import pandas as pd


def table(data_dir, name):
    pdf = pd.read_parquet(f"{data_dir}/{name}.parquet")
    return pdf.sort_values(pdf.columns[0], ignore_index=True)


def to_pandas_by_id(df):
    """Convert a Spark DataFrame to pandas, sorted by transaction ID."""
    return df.toArrow().sort_by("transaction_id").to_pandas()


def read_joined_transactions(data_dir, split):
    """Left-join transactions with identities, returning one row per transaction, sorted by ID."""
    pdfs = (
        table(data_dir, f"{split}_{suffix}") for suffix in ("transaction", "identity")
    )
    return pd.merge(
        *(pdf.drop_duplicates("transaction_id") for pdf in pdfs),
        how="left",
        on="transaction_id",
    )


def compute_feature_vectors(pdf, model_dir):
    """Return the min-max scaled features and principal components of the joined transactions."""
    features = table(model_dir, "model_feature")
    levels = table(model_dir, "model_level")
    time = (
        pd.Timestamp("2017-11-30") + pd.to_timedelta(pdf.transaction_dt, unit="s")
    ).dt
    derived_features = {"dow": time.weekday, "hour": time.hour, "month": time.month}
    derived_features |= {
        "hour_sin": np.sin(time.hour * np.pi / 12),
        "hour_cos": np.cos(time.hour * np.pi / 12),
    }
    for name, column_levels in levels.groupby("column_name"):
        frequencies = dict(zip(column_levels.level_text, column_levels.level_share))
        categories = ["missing" if pd.isna(value) else value for value in pdf[name]]
        derived_features[f"{name}_freq"] = [
            frequencies.get(value, frequencies.get("__rare__", 0))
            for value in categories
        ]
    columns = [
        (
            derived_features[name]
            if name in derived_features
            else pdf[name].astype(float).where(np.isfinite, fill_value)
        )
        for name, fill_value in zip(features.feature_name, features.fill_value)
    ]
    z = (
        np.array(columns, float).T - features.mean_value.values
    ) / features.std_value.values
    return (z - features.z_min.values) / (
        features.z_max - features.z_min
    ).values, z @ np.stack(features.loadings)


def expected_path_length(n_samples):
    return (
        n_samples - 1
        if n_samples <= 2
        else 2 * (math.log(n_samples - 1) + 0.5772156649015329)
        - 2 * (n_samples - 1) / n_samples
    )


def mean_path_lengths(components, trees):
    lengths = np.zeros(len(components))

    def traverse(tree, node, row_indices, depth):
        if tree.left_child[node] < 0:
            lengths[row_indices] += depth + expected_path_length(
                tree.sample_count[node]
            )
        elif len(row_indices):
            left_mask = (
                components[row_indices, tree.split_component[node]]
                <= tree.split_threshold[node]
            )
            traverse(tree, tree.left_child[node], row_indices[left_mask], depth + 1)
            traverse(tree, tree.right_child[node], row_indices[~left_mask], depth + 1)

    for tree in trees:
        traverse(tree, 0, np.arange(len(components)), 0)
    return lengths / len(trees)


def weighted_log_densities(components, mixture_weights, means, variances):
    """Return log(weight * density) for each row, with one column per cluster."""
    means = np.stack(means)
    variances = np.stack(variances)
    exponents = (components[:, None] - means) ** 2 / variances + np.log(
        2 * np.pi * variances
    )
    return np.log(np.asarray(mixture_weights)) - exponents.sum(axis=2) / 2


def load_mixture_params(model_dir):
    clusters = table(model_dir, "model_mixture")
    return clusters.mix_weight, clusters.means, clusters.variances


def squared_reconstruction_errors(minmax_features, model_dir):
    activations = minmax_features
    for layer in table(model_dir, "model_layer").itertuples():
        activations = activations @ np.stack(layer.weights).T + layer.bias
        if len(layer.norm_mean):
            normalized = (activations - layer.norm_mean) / np.sqrt(
                layer.norm_var + 1e-5
            ) * layer.norm_gain + layer.norm_shift
            activations = 1.0507009873554805 * np.where(
                normalized > 0,
                normalized,
                1.6732632423543772 * np.expm1(np.minimum(normalized, 0)),
            )
    return (activations - minmax_features) ** 2


def compute_scores(pdf, model_dir):
    """Return the ID and the four anomaly scores for each joined transaction."""
    minmax_features, components = compute_feature_vectors(pdf, model_dir)
    settings = dict(table(model_dir, "model_setting").values)
    trees = list(table(model_dir, "model_tree").itertuples())
    iso = (
        2
        ** (
            -mean_path_lengths(components, trees)
            / expected_path_length(trees[0].sample_count[0])
        )
        + settings["forest_offset"]
    )
    ae = squared_reconstruction_errors(minmax_features, model_dir).mean(axis=1)
    gmm = -np.logaddexp.reduce(
        weighted_log_densities(components, *load_mixture_params(model_dir)), axis=1
    )
    ensemble = settings["iso"] * iso + settings["ae"] * ae + settings["gmm"] * gmm
    return pdf[["transaction_id"]].assign(
        iso_score=iso, ae_score=ae, gmm_score=gmm, ensemble_score=ensemble
    )


def count_top_k_hits(scores, pdf, k):
    """Count the fraud cases in the top ``k`` rows, ordered by score descending, then ID ascending."""
    return int(
        pdf.is_fraud.to_numpy()[
            np.lexsort((pdf.transaction_id, -np.asarray(scores)))[:k]
        ].sum()
    )


def average_precision(scores, labels):
    scores, labels = np.asarray(scores), np.asarray(labels)
    return np.mean(
        [labels[scores >= fraud_score].mean() for fraud_score in scores[labels == 1]]
    )


def count_grid_hits(pdf, n_steps, k):
    """Count the top-k hits for each ensemble weight combination, keyed by the grid indices of the first two weights."""
    return {
        (i, j): count_top_k_hits(
            i / n_steps * pdf.iso_score
            + j / n_steps * pdf.ae_score
            + (n_steps - i - j) / n_steps * pdf.gmm_score,
            pdf,
            k,
        )
        for i in range(n_steps + 1)
        for j in range(n_steps + 1 - i)
    }


def parse_csv_fields(line):
    """Split a CSV line into fields, or return None if its quoting is malformed."""
    fields, state = [""], "start"
    for character in line:
        if character == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif state == ("plain" if character == '"' else "closed"):
            return None
        else:
            fields[-1] += character
            state = "plain" if state in ("start", "plain") else "quoted"
    return None if state == "quoted" else fields


def _try_parse(target_type, field):
    try:
        return (
            target_type(field)
            if field and set(field) <= set("0123456789+-.eE ")
            else None
        )
    except ValueError:
        return None


def parse_csv_integer(field):
    value = _try_parse(int, field)
    return value if value is not None and -(2**63) <= value < 2**63 else None


def parse_csv_double(field):
    value = _try_parse(float, field)
    return value if value is not None and math.isfinite(value) else None
