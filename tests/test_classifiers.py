"""Test the classifiers against locally computed reference solutions."""

import numpy as np
import pytest

from clickloom.models.classifiers import logistic_probabilities
from clickloom.plans.learning import examples, examples_sql
from tests.brute_force import compute_roc_and_pr_auc
from tests.support import read_data_lines, run_sql


def sigmoid(margins):
    return 1 / (1 + np.exp(-margins))


def fit_newton_weights(features, labels, penalty):
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        probabilities = sigmoid(features @ weights)
        hessian = (features.T * probabilities * (1 - probabilities)) @ features / len(
            labels
        ) + penalty * np.eye(len(weights))
        weights -= np.linalg.solve(
            hessian,
            features.T @ (probabilities - labels) / len(labels) + penalty * weights,
        )
    return weights


def run_and_validate_job(job, spark, source_dir, output_dir, score_col):
    """Run a job, validate its split and AUC metrics, and return the result, dense features and training mask."""
    result = job(spark, source_dir, str(output_dir)).toPandas().sort_values("line_id")
    query = f"""
        SELECT line_id, label, feature_indices, feature_values, width FROM ({examples_sql.SPARSE_EXAMPLES})
        WHERE label IS NOT NULL ORDER BY line_id
    """
    parsed_examples = run_sql(source_dir, query).fetchall()
    features = np.zeros((len(parsed_examples), parsed_examples[0][-1]))
    for row, (_, _, indices, values, _) in zip(features, parsed_examples):
        row[indices] = values
    assert list(zip(result.line_id, result.label)) == [
        example[:2] for example in parsed_examples
    ]

    test_split = result[result.split_name == "test"]
    assert len(test_split) / len(result) == pytest.approx(0.4, abs=0.06)
    assert read_data_lines(output_dir / "sizes") == [
        f"train\t{len(result) - len(test_split)}",
        f"test\t{len(test_split)}",
    ]
    expected_aucs = compute_roc_and_pr_auc(
        test_split[score_col].to_numpy(), test_split.label.to_numpy()
    )
    assert np.allclose(result[["test_roc_auc", "test_pr_auc"]], expected_aucs)
    assert expected_aucs[0] > 0.85
    return result, features, (result.split_name == "train").to_numpy()


def test_logistic_regression_converges_to_optimum(spark, sample, tmp_path):
    result, features, train_mask = run_and_validate_job(
        examples.train_logistic_classifier, spark, sample, tmp_path, "probability"
    )
    weights = fit_newton_weights(
        features[train_mask], result.label.to_numpy()[train_mask], 0.1
    )
    assert np.abs(sigmoid(features @ weights) - result.probability).max() < 1e-3


def test_svm_converges_to_optimum(spark, sample, tmp_path):
    result, features, train_mask = run_and_validate_job(
        examples.train_svm_classifier, spark, sample, tmp_path, "margin"
    )
    signed_features = features[train_mask] * (
        2 * result.label.to_numpy()[train_mask, None] - 1
    )

    def objective(weights):
        return (
            np.maximum(0, 1 - signed_features @ weights).mean()
            + 0.05 * weights @ weights
        )

    reference_weights = np.zeros(features.shape[1])
    for step in range(1, 3_000):
        reference_weights -= (
            reference_weights
            - 10
            * signed_features[signed_features @ reference_weights < 1].sum(axis=0)
            / len(signed_features)
        ) / step
    fitted_weights = np.linalg.lstsq(features, result.margin)[0]
    assert np.allclose(features @ fitted_weights, result.margin)
    assert objective(fitted_weights) < 1.01 * objective(reference_weights)
    assert (result.predicted == (result.margin > 0)).all()


@pytest.mark.parametrize("penalty", [0.0, 0.1])
def test_logistic_regression_fits_constant_and_extreme_scale_features(table, penalty):
    rng = np.random.default_rng(1)
    features = np.column_stack(
        [
            np.ones(300),
            rng.normal(size=(300, 3)) * [1, 1e-2 if penalty == 0 else 1e-6, 1e3],
        ]
    )
    labels = (rng.random(300) < sigmoid(features @ [1, 1, 0, 1e-3])).astype(int)
    rows = [
        (i, int(labels[i]), "train", [0, 1, 2, 3], features[i].tolist())
        for i in range(300)
    ]
    schema = "id int, label int, split_name string, feature_indices array<int>, feature_values array<double>"

    predictions = (
        logistic_probabilities(table(rows, schema), penalty)
        .toPandas()
        .sort_values("id")
    )
    assert (
        np.abs(
            sigmoid(features @ fit_newton_weights(features, labels, penalty))
            - predictions.probability
        ).max()
        < 1e-3
    )


def test_empty_input_returns_no_rows(spark, empty):
    assert examples.train_logistic_classifier(spark, empty).collect() == []
    assert examples.train_svm_classifier(spark, empty).collect() == []
