"""Tests for model training, scoring and evaluation on held-out orders."""

import hashlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from bazaarlens.ml import split
from bazaarlens.ml.effects import effect_coefficients
from bazaarlens.plans import baseline, features, models, preparation, streams
from bazaarlens.schemas import BATCH_TABLES
from bazaarlens.sources.tables import Tables
from bazaarlens.streaming.events import decode_messages
from bazaarlens.streaming.job import StreamSettings
from bazaarlens.streaming.scoring import EVENT_FEATURES
from bazaarlens.streaming.transport import read_messages
from tests.support import (
    brute_force_auc,
    append_messages,
    rows,
    sample_dir,
    sorted_rows,
    write_tables,
)


def held_out_auc(predictions):
    scored = np.array(rows(predictions, "label", "probability", "prediction"))
    labels, probabilities, predicted_labels = scored.T
    assert ((0 <= probabilities) & (probabilities <= 1)).all()
    assert (predicted_labels == (probabilities > 0.5)).all()
    return brute_force_auc(labels, probabilities)


@pytest.fixture(scope="module")
def rule(spark):
    return baseline.roc_auc(spark, sample_dir("sf0.1")).first()


@pytest.mark.parametrize(
    "job",
    [
        models.train_logistic_regression,
        models.train_decision_tree,
        models.train_random_forest,
        models.train_gradient_boosted_trees,
    ],
)
def test_classifier_outperforms_rule_based_baseline(spark, rule, job):
    predictions = job(spark, sample_dir("sf0.1"))
    assert predictions.count() == rule.positives + rule.negatives
    assert held_out_auc(predictions) > rule.roc_auc > 0.62


def test_checkout_model_meets_min_auc_without_delivery_outcomes(spark):
    assert (
        held_out_auc(models.checkout_satisfaction_model(spark, sample_dir("sf0.1")))
        > 0.6
    )


def probabilities(predictions):
    return dict(rows(predictions, "order_id", "probability"))


def read_small_tables(data_dir=None):
    folder = Path(data_dir or sample_dir("sf0.001"))
    return {
        name: pq.read_table(folder / f"{name}.parquet").to_pylist()
        for name in BATCH_TABLES
    }


def test_classifiers_learn_synthetic_labels_on_edge_case_data(
    spark, tmp_path, awkward_dir
):
    orders = features.order_features(spark, awkward_dir)
    reviews = [
        {"order_id": order_id, "review_score": "5" if is_late == 0 else "n/a"}
        for order_id, is_late in rows(orders, "order_id", "is_late_delivery")
    ]
    data_dir = write_tables(
        tmp_path, **read_small_tables(awkward_dir) | {"order_reviews": reviews}
    )
    auc_by_model = dict(
        rows(models.satisfaction_model_job(spark, data_dir), "model", "roc_auc")
    )
    assert len(auc_by_model) == 4 and min(auc_by_model.values()) > 0.95


def test_random_forest_is_invariant_to_test_labels_and_row_order(spark, tmp_path):
    splits = dict(
        rows(preparation.train_test_split(spark, sample_dir("sf0.001")).drop("label"))
    )
    tables = {name: records[::-1] for name, records in read_small_tables().items()}
    for review in tables["order_reviews"]:
        if splits.get(review["order_id"]) == "test":
            review["review_score"] = "1"
    changed = models.train_random_forest(spark, write_tables(tmp_path, **tables))
    original = models.train_random_forest(spark, sample_dir("sf0.001"))
    assert probabilities(changed) == pytest.approx(probabilities(original))


def test_checkout_model_has_no_post_checkout_leakage(spark, tmp_path):
    tables = read_small_tables()
    post_checkout_cols = [
        "order_status",
        "order_approved_at",
        "order_delivered_customer_date",
    ]
    for order in tables["shop_orders"]:
        order.update(dict.fromkeys(post_checkout_cols))
    changed = models.checkout_satisfaction_model(
        spark, write_tables(tmp_path, **tables)
    )
    original = models.checkout_satisfaction_model(spark, sample_dir("sf0.001"))
    assert probabilities(changed) == pytest.approx(probabilities(original))


def test_saved_model_scores_all_orders_and_matches_in_memory_model(spark, tmp_path):
    data_dir = sample_dir("sf0.001")
    for _ in range(2):
        scored = models.score_orders_with_saved_model(spark, data_dir, str(tmp_path))
    assert scored.dropna().count() == len(read_small_tables()["shop_orders"])
    assert (
        scored.filter("reviewed").count()
        == features.training_table(spark, data_dir).count()
    )
    saved = probabilities(scored)
    in_memory = probabilities(models.train_logistic_regression(spark, data_dir))
    assert {order_id: saved[order_id] for order_id in in_memory} == pytest.approx(
        in_memory
    )


def test_training_on_empty_input_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="no training rows"):
        models.train_decision_tree(spark, write_tables(tmp_path))


def test_sample_predictions_returns_first_test_orders_before_imputation(spark):
    data_dir = sample_dir("sf0.001")
    sample = models.sample_predictions(spark, data_dir, n=50)
    _, test = split.train_test_split(features.training_table(spark, data_dir))
    inputs = sample.drop("prediction")
    assert rows(inputs) == rows(test.orderBy("order_id").limit(50), *inputs.columns)
    assert set(rows(sample, "prediction")) <= {(0.0,), (1.0,)}


def test_model_jobs_return_empty_results_on_empty_input(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    for job, num_columns in [
        (models.sample_predictions, 14),
        (models.model_predictions_job, 17),
        (models.tune_satisfaction_model, 9),
        (models.satisfaction_feature_importance, 3),
        (streams.stream_score_orders, 6),
    ]:
        result = job(spark, data_dir)
        assert (len(result.columns), rows(result)) == (num_columns, [])


def make_synthetic_orders(spark, num_rows, num_partitions):
    return spark.range(num_rows, numPartitions=num_partitions).selectExpr(
        "string(id) AS order_id",
        "double(pmod(hash(id), 50)) AS x",
        "string(id % 7) AS kind",
        "double(pmod(hash(id), 50) + id % 7 > pmod(xxhash64(id), 45)) AS label",
    )


def test_feature_importance_favors_delivery_over_calendar_features(spark):
    ranked = rows(models.satisfaction_feature_importance(spark, sample_dir("sf0.01")))
    scores = {name: importance for name, importance, _ in ranked}
    assert [row[2] for row in ranked] == list(range(1, 33))
    assert list(scores.values()) == sorted(scores.values(), reverse=True)
    assert (
        sum(scores.values()) == pytest.approx(1)
        and scores["product_category_name_english"] > 0
    )
    assert sum(scores[name] for name in scores if "delivery" in name) > 0.3
    assert sum(scores[name] for name in scores if name.startswith("purchase")) < 0.1


def fit_logistic_newton(labels, values):
    """Return coefficients and intercept of a class-balanced, L2-regularised logistic regression."""
    for column in values.T:
        observed = np.sort(column[~np.isnan(column)])
        column[np.isnan(column)] = observed[(len(observed) - 1) // 2]
    weights = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (1 - labels).sum())
    penalty = np.diag([*(0.05 * weights @ (values - weights @ values) ** 2), 0])
    design = np.column_stack([values, np.ones(len(values))])
    beta = np.zeros(design.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ beta))
        gradient = design.T @ (weights * (p - labels)) + penalty @ beta
        beta -= np.linalg.solve(
            (design.T * weights * p * (1 - p)) @ design + penalty, gradient
        )
    return beta


@pytest.mark.parametrize("sample", ["sf0.001", "sf0.1"])
def test_delivery_effect_coefficients_match_reference_solver(spark, sample):
    coefficients = dict(
        rows(models.delivery_effect_coefficients(spark, sample_dir(sample)))
    )
    feature_cols = [
        "delivery_days",
        "delivery_delay_days",
        "is_late_delivery",
        "has_delivery_info",
    ]
    train, _ = split.train_test_split(
        features.training_table(spark, sample_dir(sample))
    )
    data = np.array(rows(train, "label", *feature_cols), dtype=float)
    optimum = fit_logistic_newton(data[:, 0], data[:, 1:])
    expected = dict(zip([*feature_cols, "intercept"], optimum, strict=True))
    assert coefficients == pytest.approx(expected, rel=1e-4)


def test_stream_scores_match_reference_without_duplicates_after_restart(
    spark, tmp_path
):
    data_dir = sample_dir("sf0.001")
    train, _ = split.train_test_split(features.training_table(spark, data_dir))
    train = rows(train, "label", *EVENT_FEATURES.numeric, *EVENT_FEATURES.categorical)
    categories = sorted({(index, row[4 + index]) for row in train for index in (0, 1)})

    def encode(values):
        return [*values[:3], *[values[3 + index] == name for index, name in categories]]

    design = np.array([encode(row[1:]) for row in train], dtype=float)
    medians = np.nanquantile(design, 0.5, axis=0, method="lower")
    *coefficients, intercept = fit_logistic_newton(
        np.array([row[0] for row in train]), design
    )

    translations = dict(rows(Tables(spark, data_dir).translation))
    expected = []
    events = decode_messages(read_messages(spark, data_dir)).dropna(subset="order_id")
    for event in events.collect():
        raw_names = (event.product_category_name or "").split(", ")
        name = next(
            (translations[n] for n in raw_names if translations.get(n) is not None),
            None,
        )
        levels = [
            v if (v or "").strip(" ") else "Unknown" for v in (event.payment_type, name)
        ]
        num_products = (
            None if event.product_id is None else len(set(event.product_id.split(", ")))
        )
        values = np.array(
            encode([event.price, event.freight_value, num_products, *levels]),
            dtype=float,
        )
        logit = np.where(np.isnan(values), medians, values) @ coefficients + intercept
        probability = pytest.approx(1 / (1 + np.exp(-logit)), abs=1e-4)
        ids = event.message_id, event.order_id
        expected.append((*ids, num_products, levels[1], probability, logit > 0))

    messages = pq.read_table(f"{data_dir}/order_messages.parquet")
    settings = StreamSettings(str(tmp_path / "output"))
    for batch in (messages[:100], messages[100:]):
        scores = streams.stream_score_orders(
            spark, append_messages(tmp_path, batch), settings, data_dir
        )
    assert sorted_rows(scores) == sorted(expected)


def test_constant_features_have_zero_coefficients(spark):
    pairs = [(0.0, 1.0), (0.0, 4.0), (1.0, 2.0), (1.0, None), (1.0, 7.0)]
    train = spark.createDataFrame(
        [(*pair, 5.0, None) for pair in pairs],
        "label double, x double, same double, empty double",
    )
    data = np.array(pairs, dtype=float)
    slope, intercept = fit_logistic_newton(data[:, 0], data[:, 1:])
    expected = {"x": slope, "same": 0, "empty": 0, "intercept": intercept}
    coefficients = dict(rows(effect_coefficients(train, ["x", "same", "empty"])))
    assert coefficients == pytest.approx(expected, rel=1e-4)
    assert dict(rows(effect_coefficients(train, ["same"]))) == {
        "same": 0,
        "intercept": 0,
    }
    assert rows(effect_coefficients(train.filter("label = 1"), ["x"])) == []
