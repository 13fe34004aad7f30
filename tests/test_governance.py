"""Tests for catalog compliance checks and governance labels."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from assayer import KeywordPolicy
from assayer.operators import catalog_reports, governance
from assayer.operators.compliance import assess_metadata, standardize_metadata
from assayer.operators.rules import rule_metrics
from assayer.queries.snapshot import Snapshot
from assayer.standards.catalog import CATALOG_RULES, STANDARD_FIELDS
from tests.comparing import to_multiset, collect_by_key, values
from tests.rows import table, make_df_with_values

pytestmark = pytest.mark.usefixtures("spark")


def assess_column_values(column: str, *column_values):
    return assess_metadata(make_df_with_values("metadata", column, *column_values))


def test_standardize_reorders_fields_and_drops_extras():
    df = table("metadata", {}).select(
        F.lit(1).alias("extra"), *reversed(STANDARD_FIELDS)
    )
    assert standardize_metadata(df).columns == list(STANDARD_FIELDS)


def test_standardize_error_lists_missing_fields():
    with pytest.raises(ValueError, match="pii_flag, location"):
        standardize_metadata(table("metadata", {}).drop("location", "pii_flag"))


def test_invalid_rate_must_be_non_null_and_strictly_below_threshold(either_sql_mode):
    counts = [(99, 1000), (100, 1000), (0, 0), (None, 10), (-1, 10), (5, -1), (30, 10)]
    df = table(
        "metadata",
        *(
            {"invalid_record_count": invalid, "total_record_count": total}
            for invalid, total in counts
        ),
    )
    silver_df = assess_metadata(df)
    assert values(silver_df, "dq_invalid_rate") == [
        0.099,
        0.1,
        None,
        None,
        -0.1,
        None,
        3.0,
    ]
    assert values(silver_df, "flag_dq_pass") == [1, 0, 0, 0, 1, 0, 0]
    assert values(assess_metadata(df, threshold=0.5), "is_compliant") == [
        1,
        1,
        0,
        0,
        1,
        0,
        0,
    ]


def test_missing_elements_are_ordered_and_each_reduces_score_by_one_eighth():
    df = table("metadata", {"tag_name": " ", "table_desc": None}, {"table_name": None})
    scored_df = governance.score(assess_metadata(df))
    assert collect_by_key(scored_df, "missing_elements", "quality_score") == {
        "table_description, source_system_tag": 75.0,
        "": 100.0,
    }


def test_blank_classification_passes_rule_but_fails_compliance():
    silver_df = assess_column_values("security_classification", " ")
    assert sum(values(rule_metrics(silver_df, CATALOG_RULES), "failed")) == 0
    assert values(silver_df, "missing_elements") == ["security_classification"]


def test_only_true_counts_as_pii_and_only_null_as_missing():
    silver_df = assess_column_values("pii_flag", " TRUE ", "Y", "1", "", None)
    assert values(governance.pii(silver_df), "pii_flag") == ["TRUE"]
    assert values(silver_df, "is_compliant") == [1, 1, 1, 1, 0]
    priorities = values(governance.enrich(silver_df), "metadata_priority")
    assert priorities == ["High", "Low", "Low", "Low", "Medium"]


def test_supports_boolean_pii_flag():
    df = make_df_with_values("metadata", "pii_flag", "true", "false", None)
    silver_df = assess_metadata(
        df.withColumn("pii_flag", F.col("pii_flag").cast("boolean"))
    )
    assert values(governance.governed_catalog(silver_df), "is_pii") == [1, 0, 0]


@pytest.mark.parametrize(
    ("name", "labels"),
    [
        ("phone_or_EMAIL", (1, "Sensitive", "Customer email address", "PII")),
        ("headphones", (1, "Sensitive", "Customer phone number", "Sensitive")),
        ("classname", (1, "Sensitive", "Social Security Number", "Standard")),
        ("account_id", (0, "Sensitive", "Account identifier", "Standard")),
        ("birth_date", (0, "Sensitive", "General business attribute", "Standard")),
        ("valid_from", (0, "Internal", "General business attribute", "Standard")),
        ("e_mail", (0, "Public", "General business attribute", "Standard")),
        (None, (0, "Public", "General business attribute", "Standard")),
    ],
)
def test_keywords_match_substrings_in_priority_order(name, labels):
    governed_df = governance.governed_catalog(assess_column_values("column_name", name))
    columns = [
        "is_sensitive",
        "data_classification",
        "business_definition",
        "metadata_tag",
    ]
    assert governed_df.select(*columns).first() == labels


def test_assigns_owner_by_first_matching_policy_keyword():
    silver_df = assess_column_values(
        "table_name", "customer_payments", "order_payments", "recorders", None
    )
    owners = values(governance.assign_owner(silver_df), "data_owner")
    assert [owner.split()[0] for owner in owners] == [
        "Customer",
        "Finance",
        "Sales",
        "General",
    ]


def test_custom_policy_overrides_default():
    policy = KeywordPolicy("location", {"Regulated": ("EU", "ch")}, default="Free")
    classified_df = governance.classify(
        assess_column_values("location", "zone-eu-1", "us"), policy
    )
    assert values(classified_df, "data_classification") == ["Regulated", "Free"]


def test_glossary_search_treats_wildcards_as_literals():
    silver_df = assess_column_values("column_name", "A_B%c", "axbc", None)
    assert values(
        catalog_reports.search_glossary(silver_df, "a_B%"), "column_name"
    ) == ["A_B%c"]


def test_worklist_counts_open_tasks_before_applying_limit():
    incomplete_rows = [{"term_name": None}] * 3 + [
        {"term_name": None, "tag_name": None}
    ]
    df = table("metadata", *incomplete_rows, {"term_name": None, "pii_flag": "true"})
    worklist_df = catalog_reports.steward_worklist(
        assess_metadata(df.unionAll(df)), size=3
    )
    assert collect_by_key(worklist_df, "task_rank", "column_id") == {1: 4, 2: 3, 3: 0}
    assert set(values(worklist_df, "open_tasks")) == {5}


def test_catalog_views_are_consistent(spark, medium_dir):
    silver_df = Snapshot(spark, medium_dir).catalog()
    combined_df = governance.compliant(silver_df).unionAll(
        governance.non_compliant(silver_df)
    )
    assert to_multiset(combined_df) == to_multiset(silver_df)
    compliance_flags_df = governance.score(silver_df).selectExpr(
        "is_compliant = 1", "missing_elements = ''", "quality_score = 100"
    )
    assert set(to_multiset(compliance_flags_df)) == {
        (True, True, True),
        (False, False, False),
    }
    sensitive_df = governance.classify(governance.sensitive(silver_df))
    assert set(values(sensitive_df, "data_classification")) == {"Sensitive"}


def test_rankings_are_sorted_descending(spark, medium_dir):
    silver_df = Snapshot(spark, medium_dir).catalog()
    scores = values(catalog_reports.score_distribution(silver_df), "quality_score")
    counts = values(catalog_reports.sensitive_by_table(silver_df), "record_count")
    assert scores == sorted(scores, reverse=True) and len(scores) > 1
    assert counts == sorted(counts, reverse=True) and counts[0] > counts[-1]
