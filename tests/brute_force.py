"""Brute-force, single-machine reference implementations of the library's computations."""

import numpy as np
import pandas as pd

from tests.support import read_pandas

MEASURES = ["age", "avg_glucose_level", "bmi"]
FLAGS = ["hypertension", "heart_disease"]
CATEGORIES = ["ever_married", "work_type", "residence_type", "smoking_status"]


def load_cleaned_patients(data_dir):
    patients = read_pandas(data_dir, "patients").set_index("id").sort_index()
    patients[MEASURES] = patients[MEASURES].where(np.isfinite(patients[MEASURES]))
    patients["bmi"] = patients.bmi.fillna(patients.bmi.mean())
    return patients[patients.gender != "Other"]


def model_inputs(data_dir):
    """Return unscaled features and labels, indexed by id, for patients with no missing measures."""
    patients = load_cleaned_patients(data_dir).dropna(subset=MEASURES)
    age_labels = np.array(["none", "Child", "Adult", "Middle-aged", "Senior", "none"])
    patients["age_group"] = age_labels[np.digitize(patients.age, [0, 18, 45, 65, 100])]
    features = {name: patients[name] for name in MEASURES + FLAGS}
    for column in ["age_group", "gender", *CATEGORIES]:
        for value in sorted(patients[column].dropna().unique())[1:]:
            features[f"{column}_{value}"] = patients[column] == value
    return pd.DataFrame(features).astype(float), patients.stroke


def standardise(features, train_features):
    measures = train_features[MEASURES]
    scale = measures.std(ddof=0).where(measures.nunique() > 1, 1.0)
    return features.assign(**((features[MEASURES] - measures.mean()) / scale))


def pairwise_distances(points):
    """Return the Euclidean distance matrix, with infinity on the diagonal."""
    points = np.asarray(points)
    distances = np.array([np.linalg.norm(points - point, axis=1) for point in points])
    np.fill_diagonal(distances, np.inf)
    return distances


def roc_auc(labels, scores):
    labels, scores = np.asarray(labels), np.asarray(scores)
    negatives = scores[labels == 0]
    concordance = [
        np.mean((negatives < score) + (negatives == score) / 2)
        for score in scores[labels == 1]
    ]
    return np.mean(concordance)


def fit_weighted_logistic(features, labels, c):
    """Return the intercept and coefficients, fitted to convergence with damped Newton steps."""
    design = np.column_stack([np.ones(len(labels)), features])
    labels = np.asarray(labels)
    weights = c * len(labels) / (2 * np.bincount(labels)[labels])
    penalty = np.diag([0.0] + [1.0] * features.shape[1])
    coefficients = np.zeros(design.shape[1])
    for _ in range(1000):
        probability = 1 / (1 + np.exp(-design @ coefficients))
        gradient = (
            design.T @ (weights * (probability - labels)) + penalty @ coefficients
        )
        if np.abs(gradient).max() < 1e-7:
            return coefficients
        hessian = (
            design.T * weights * probability * (1 - probability)
        ) @ design + penalty
        coefficients -= 0.3 * np.linalg.solve(hessian, gradient)
    raise AssertionError("no convergence")


def _find_best_split(features, residuals, row_indices):
    """Return the split of ``row_indices`` with the lowest squared error, by exhaustive search."""

    def squared_error(split):
        return sum(residuals[child].var() * len(child) for child in split)

    candidate_splits = [
        (row_indices[column <= threshold], row_indices[column > threshold])
        for column in features[row_indices].T
        for threshold in np.unique(column)[:-1]
    ]
    return min(candidate_splits, key=squared_error, default=[row_indices])


def boosted_scores(features, labels, learning_rate, num_trees, max_depth):
    """Return training scores from gradient boosting with log loss, assuming balanced classes."""
    log_odds = np.zeros(len(labels))
    for _ in range(num_trees):
        probability = 1 / (1 + np.exp(-log_odds))
        residuals, leaves = labels - probability, [np.arange(len(labels))]
        for _ in range(max_depth):
            leaves = [
                child
                for leaf in leaves
                for child in _find_best_split(features, residuals, leaf)
            ]
        hessian = probability * (1 - probability)
        for leaf in leaves:
            log_odds[leaf] += (
                learning_rate * residuals[leaf].sum() / hessian[leaf].sum()
            )
    return 1 / (1 + np.exp(-log_odds))
