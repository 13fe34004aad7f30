"""Tests for model predictions and mined rules, evaluated on held-out tables or injected errors."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from statistics import mean

import pytest
from pyspark.sql import functions as F

from assayer import Rule
from assayer.learning import classifier
from assayer.learning.anomalies import order_anomaly_scores
from assayer.learning.classifier import PII_FLAG, SECURITY_CLASS
from assayer.learning.glossary import suggest_terms
from assayer.learning.rule_mining import suggest_rules
from assayer.operators.cleansing import cleanse, trim_strings
from assayer.operators.rules import failing_rows
from assayer.plans.labelling import predict_labels, train_label_model, train_term_model
from assayer.queries.snapshot import Snapshot
from assayer.session import overridden
from assayer.standards.catalog import SECURITY_CLASSES, STANDARD_FIELDS
from assayer.standards.entities import ORDERS, PRODUCTS
from tests.comparing import to_multiset, collect_by_key, values
from tests.rows import table

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture(scope="module")
def catalog(spark, medium_dir):
    return Snapshot(spark, medium_dir).read("bronze_metadata")


def held_out(rows, prediction_col: str) -> tuple[list, list, list]:
    """Return test labels, predictions and a baseline (most frequent training label per column name)."""
    label_counts = defaultdict(Counter)
    column_names = [(row.column_name or "").strip().lower() for row in rows]
    for name, row in zip(column_names, rows):
        if row.split == "train":
            label_counts[name][row.label] += 1
    test_examples = [
        (
            row.label,
            row[prediction_col],
            max(sorted(label_counts[name]), key=label_counts[name].get, default=None),
        )
        for name, row in zip(column_names, rows)
        if row.split == "test"
    ]
    assert len(test_examples) >= 500
    return tuple(map(list, zip(*test_examples)))


def accuracy(labels: list, predictions: list) -> float:
    return mean(label == prediction for label, prediction in zip(labels, predictions))


def compute_f1_score(labels: list, predictions: list) -> float:
    return (
        2
        * list(zip(labels, predictions)).count((1, 1))
        / (labels.count(1) + predictions.count(1))
    )


def generate_catalog_rows(spark, num_rows: int, **column_exprs: str):
    """Generate catalog rows numbered by ``id`` from SQL expressions. Unspecified columns are null."""
    null_columns = {
        name: F.lit(None).cast(data_type) for name, data_type in STANDARD_FIELDS.items()
    }
    return spark.range(num_rows).withColumns(
        null_columns | {name: F.expr(sql) for name, sql in column_exprs.items()}
    )


def test_pii_classifier_beats_baseline_and_saved_model_reproduces_predictions(
    lakehouse, catalog
):
    predictions_df = train_label_model(lakehouse, catalog, PII_FLAG)
    rows = predictions_df.collect()
    labels, predictions, baseline = held_out(rows, "predicted_pii")
    assert compute_f1_score(labels, predictions) > max(
        compute_f1_score(labels, baseline), 0.85
    )
    assert to_multiset([row[:2] for row in rows]) == to_multiset(
        catalog.select("column_id", "column_name")
    )
    assert all(
        0 <= prob <= 1 and prediction == (prob >= 0.5) for *_, prob, prediction in rows
    )

    report = lakehouse.audit.read("pii_flag_report").filter("label = 1").first()
    assert 2 / (1 / report.precision + 1 / report.recall) == pytest.approx(
        compute_f1_score(labels, predictions)
    )
    assert to_multiset(predict_labels(lakehouse, catalog, PII_FLAG)) == to_multiset(
        rows
    )


def test_security_classifier_beats_baseline(lakehouse, catalog):
    rows = train_label_model(lakehouse, catalog, SECURITY_CLASS).collect()
    labels, predictions, baseline = held_out(rows, "predicted_class")
    assert accuracy(labels, predictions) > max(accuracy(labels, baseline), 0.85)
    assert all(0 <= row.confidence <= 1 for row in rows)

    recall = collect_by_key(
        lakehouse.audit.read("security_class_report"), "label", "recall"
    )
    true_positives = Counter(
        label for label, prediction in zip(labels, predictions) if label == prediction
    )
    assert recall == pytest.approx(
        {label: true_positives[label] / n for label, n in Counter(labels).items()}
    )


def test_term_model_beats_baseline_and_suggests_only_training_terms(lakehouse, catalog):
    rows = train_term_model(lakehouse, catalog).collect()
    labels, predictions, baseline = held_out(rows, "suggested_term")
    training_terms = {row.label for row in rows if row.split == "train"}
    max_accuracy = mean(label in training_terms for label in labels)
    assert accuracy(labels, predictions) > max(
        accuracy(labels, baseline), 0.85 * max_accuracy
    )
    assert to_multiset([row[:2] for row in rows]) == to_multiset(
        catalog.select("column_id", "column_name")
    )
    assert all(
        term in training_terms and 0 < score < 1 or term is score is None
        for *_, term, score in rows
    )
    report = lakehouse.audit.read("glossary_term_report").first()
    assert report.accuracy == pytest.approx(accuracy(labels, predictions))


@pytest.mark.parametrize("task", [PII_FLAG, SECURITY_CLASS], ids=lambda task: task.name)
def test_classifier_memorizes_100k_distinct_column_names(spark, task):
    df = generate_catalog_rows(
        spark,
        200_000,
        column_name="concat('c', id DIV 2)",
        table_id="id % 2",
        pii_flag="string(pmod(hash(id DIV 2), 5) = 0)",
        security_classification=f"array{SECURITY_CLASSES}[pmod(hash(id DIV 2), 4)]",
    )
    test_df = classifier.predict(df, task, classifier.fit(df, task)).filter(
        "split = 'test'"
    )
    assert test_df.selectExpr(
        "count(*)", f"count_if(label <> {task.verdict})"
    ).first() == (10**5, 0)


@pytest.mark.parametrize("task", [SECURITY_CLASS, PII_FLAG], ids=lambda task: task.name)
def test_fit_limits_partitions_by_row_count_relative_to_gradient_size(
    spark, monkeypatch, task
):
    def intercept_fit(_, train_df):
        raise InterruptedError(train_df.rdd.getNumPartitions(), train_df.count())

    monkeypatch.setattr(classifier.LogisticRegression, "fit", intercept_fit)
    df = generate_catalog_rows(
        spark,
        80_000,
        column_name="concat('c', id)",
        pii_flag="string(id % 2 = 0)",
        security_classification=f"array{SECURITY_CLASSES}[int(id % 4)]",
    )
    coalescing_disabled = overridden(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    with coalescing_disabled, pytest.raises(InterruptedError) as exc_info:
        classifier.fit(df, task)
    assert exc_info.value.args == (3, 80_000)


def test_term_suggestions_are_robust_to_table_prefixes_and_noise_words(spark):
    prefixed_tables_df = generate_catalog_rows(
        spark,
        300,
        table_id="id DIV 30",
        table_name="concat(if(id DIV 30 % 5 = 0, 'stg_', 'raw_'), 'topic', id % 30, 's')",
        column_name="'status'",
        term_name="concat('topic', id % 30, ' status')",
    )
    noisy_descriptions_df = generate_catalog_rows(
        spark,
        6000,
        table_id="id DIV 600",
        column_name="concat('c', id)",
        column_desc="concat('filler', id % 599, ' thing', id % 40)",
        term_name="concat('thing', id % 40)",
    )
    test_df = suggest_terms(
        prefixed_tables_df.unionByName(noisy_descriptions_df)
    ).filter("split = 'test'")
    assert test_df.selectExpr(
        "count(*)", "count_if(label = suggested_term)"
    ).first() == (1260, 1260)


def test_held_out_tables_do_not_leak_into_training(small_hot_keys):
    df = table(
        "metadata",
        *[{"table_id": None, "pii_flag": " TRUE", "security_classification": "Public"}]
        * 4,
        *[
            {
                "table_id": -5,
                "security_classification": "Restricted",
                "term_name": "Leak",
            }
        ]
        * 9,
        {"pii_flag": "Y", "term_name": " ", "column_name": None, "column_desc": None},
    )
    pii_predictions_df = classifier.predict(df, PII_FLAG, classifier.fit(df, PII_FLAG))
    class_predictions_df = classifier.predict(
        df, SECURITY_CLASS, classifier.fit(df, SECURITY_CLASS)
    )
    assert Counter(values(pii_predictions_df, "split")) == {
        "train": 4,
        "test": 9,
        "unlabelled": 1,
    }
    assert set(values(pii_predictions_df, "predicted_pii")) == {1}
    assert set(values(class_predictions_df, "predicted_class")) == {"public"}
    assert Counter(values(suggest_terms(df), "suggested_term")) == {"text": 13, None: 1}


def test_empty_training_set_yields_null_or_zero_predictions(lakehouse):
    held_out_row = {
        "table_id": 5,
        "pii_flag": "true",
        "security_classification": "public",
    }
    df = table("metadata", held_out_row)
    assert train_label_model(lakehouse, df, PII_FLAG).first()[2:] == (1, "test", 0.0, 0)
    train_label_model(lakehouse, df, SECURITY_CLASS)
    class_predictions_df = predict_labels(lakehouse, df, SECURITY_CLASS)
    assert class_predictions_df.first()[2:] == ("public", "test", None, None)
    assert suggest_terms(df).first()[2:] == ("text", "test", None, None)


def test_detects_injected_order_anomalies_with_reasons(small_hot_keys):
    rng = random.Random(6)
    prices = {1: 2.5, 2: 40.0, 3: 900.0, 4: 10.0}

    def make_order(
        product=1, quantity=2, price_factor=1.0, total_factor=1.0, customer=1
    ) -> dict:
        price = prices[product] * price_factor
        return {
            "customer_id": customer,
            "product_id": product,
            "quantity": quantity,
            "unit_price": price,
            "total_amount": price * quantity * total_factor,
        }

    anomalies = [
        (make_order(price_factor=100), "price"),
        (make_order(product=3, price_factor=0.01), "price"),
        (make_order(product=4, price_factor=100), "price"),
        (make_order(price_factor=0), "price"),
        (make_order(quantity=999), "quantity"),
        (make_order(quantity=999, total_factor=0.002), "quantity"),
        (make_order(total_factor=100), "total"),
        (make_order(total_factor=math.nan), "total"),
    ]
    normal_orders = [
        *(
            make_order(rng.randint(1, 3), rng.randint(1, 6), rng.choice([1, 0.9]))
            for _ in range(200)
        ),
        *(make_order(quantity=rng.randint(800, 1200), customer=2) for _ in range(8)),
        {
            "product_id": None,
            "quantity": None,
            "unit_price": None,
            "total_amount": None,
        },
        {"product_id": 99},
    ]
    orders_df = table(
        "orders", *(row for row, _ in anomalies), *normal_orders, make_order(quantity=0)
    )
    products_df = table(
        "products",
        *({"product_id": key, "unit_price": price} for key, price in prices.items()),
    )
    scores_df = order_anomaly_scores(
        cleanse(orders_df, ORDERS), cleanse(products_df, PRODUCTS)
    )

    detected = collect_by_key(scores_df.filter("is_anomaly = 1"), "order_id", "reason")
    assert detected == {
        order_id: reason for order_id, (_, reason) in enumerate(anomalies)
    }
    all_scores = values(scores_df, "anomaly_score")
    assert len(all_scores) == len(anomalies) + len(normal_orders) and all(
        map(math.isfinite, all_scores)
    )


def test_anomaly_scores_report_price_basis():
    prices = {1: [5.0] * 3, 2: [5.0], 3: [5.0, 5e9], 4: [5.0]}
    rows = [
        {"product_id": key, "unit_price": price}
        for key in prices
        for price in prices[key]
    ]
    products_df = cleanse(
        table("products", {"product_id": 2, "unit_price": 2.5}), PRODUCTS
    )
    scores_df = order_anomaly_scores(
        cleanse(table("orders", *rows), ORDERS), products_df, min_history=3
    )
    assert to_multiset(
        scores_df.select("product_id", "price_basis", "price_factor")
    ) == {
        (1, "history", 1): 3,
        (2, "list_price", 2): 1,
        (3, "short_history", 1): 1,
        (3, "short_history", 1e9): 1,
        (4, "none", None): 1,
    }


def test_rule_mining_keeps_large_value_sets_and_rare_codes_and_reports_skipped_columns(
    spark,
):
    df = spark.range(60_000).selectExpr(
        "concat('code', id % 200) AS wide",
        "if(id < 300, 'rare', if(id = 300, 'typo', 'usual')) AS lopsided",
        "if(id < 10, 'x', NULL) AS sparse",
        "translate(string(id), '0123456789', '!#$%&()*+,') AS free",
    )
    suggestions_df = suggest_rules(df, PRODUCTS).filter("kind <> 'required'")
    assert to_multiset(
        suggestions_df.select("column_name", "kind", "failed", "note")
    ) == to_multiset(
        [
            ("wide", "allowed_values", 0, None),
            ("lopsided", "allowed_values", 1, "rare: 'rare'"),
            ("sparse", "skipped", None, "only 10 cells are filled"),
            ("free", "skipped", None, "0 values cover 0 cells, and 0 shapes 0"),
        ]
    )


def test_suggested_rules_flag_exactly_the_injected_errors():
    rng = random.Random(7)
    injected_errors = [
        {"category": "tyos"},
        {"product_name": "??"},
        {"unit_price": 9e5},
        {"unit_price": -1.0},
        {"created_date": "31/12/2024"},
        {"category": None},
    ]
    valid_rows = [
        {
            "product_name": f"Sku ({rng.randrange(10**6)}).b",
            "unit_price": rng.uniform(5, 50),
            "stock_quantity": rng.choice([None, 3]),
            "category": rng.choice(["toys", " Home", "chef's"]),
        }
        for _ in range(400)
    ]
    products_df = table(
        "products",
        *({**row, **error} for row, error in zip(valid_rows, injected_errors)),
        *valid_rows,
    )
    suggestions_df = suggest_rules(products_df, PRODUCTS).filter("kind <> 'skipped'")

    rules = [
        Rule(*rule)
        for rule in collect_by_key(suggestions_df, "rule", "condition").items()
    ]
    assert collect_by_key(
        failing_rows(trim_strings(products_df), rules), "product_id", "failed_rules"
    ) == {
        0: "category_allowed_values",
        1: "product_name_pattern",
        2: "unit_price_range",
        3: "unit_price_range",
        4: "created_date_valid_date",
        5: "category_required",
    }
    assert sum(values(suggestions_df, "failed")) == len(injected_errors)
    assert set(values(suggestions_df.filter("column_has_rule = 0"), "column_name")) == {
        "category"
    }
