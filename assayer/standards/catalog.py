"""Schema, compliance requirements and labelling policies for the metadata catalog.

Each catalog row describes one column of a table in a source system.
"""

from __future__ import annotations

from assayer.functions import checks
from assayer.model import ComplianceElement, KeywordPolicy, Rule

BRONZE_CATALOG = "bronze_metadata"
SILVER_CATALOG = "silver_metadata"

# The 26 fields of the standard catalog schema, in order.
STANDARD_FIELDS = {
    "column_id": "bigint",
    "column_name": "string",
    "column_desc": "string",
    "term_name": "string",
    "term_description": "string",
    "security_classification": "string",
    "critical_data_element_flag": "boolean",
    "pii_flag": "string",
    "term_subdomain": "string",
    "data_steward": "string",
    "table_id": "bigint",
    "table_name": "string",
    "table_desc": "string",
    "table_owner_in_source": "string",
    "schema_id": "bigint",
    "schema_name": "string",
    "database_id": "bigint",
    "database_name": "string",
    "system_id": "bigint",
    "system_name": "string",
    "location": "string",
    "total_record_count": "bigint",
    "invalid_record_count": "bigint",
    "tag_name": "string",
    "tag_value": "string",
    "certification_level": "string",
}

# Each id should uniquely determine its name and parent id.
FUNCTIONAL_DEPENDENCIES = {
    "column_id": ("column_name", "table_id"),
    "table_id": ("table_name", "schema_id"),
    "schema_id": ("schema_name", "database_id"),
    "database_id": ("database_name", "system_id"),
    "system_id": ("system_name",),
}

# A catalogued column is compliant only if its invalid-record rate is below this threshold.
INVALID_RATE_LIMIT = 0.10

# Minimum number of columns a table needs to meet the structural standard.
MIN_TABLE_COLUMNS = 10

SECURITY_CLASSES = ("public", "internal", "confidential", "restricted")

# Rules whose pass counts are tracked. They differ from the compliance elements: a blank
# classification or tag passes here, and a missing table name does not affect compliance.
CATALOG_RULES = (
    Rule("table_name_present", checks.present("table_name")),
    Rule("table_description_present", checks.present("table_desc")),
    Rule("column_description_present", checks.present("column_desc")),
    Rule("term_name_present", checks.present("term_name")),
    Rule("data_steward_present", checks.present("data_steward")),
    Rule("security_classification_present", checks.not_null("security_classification")),
    Rule("source_system_tag_present", checks.not_null("tag_name")),
    Rule("pii_flag_present", checks.not_null("pii_flag")),
)

# Metadata required for compliance, in the order in which gaps are reported.
PRESENCE_ELEMENTS = (
    ComplianceElement(
        "table_description", "flag_table_desc", checks.present("table_desc")
    ),
    ComplianceElement(
        "column_description", "flag_column_desc", checks.present("column_desc")
    ),
    ComplianceElement("term_name", "flag_term_name", checks.present("term_name")),
    ComplianceElement(
        "data_steward", "flag_data_steward", checks.present("data_steward")
    ),
    ComplianceElement(
        "security_classification",
        "flag_security_classification",
        checks.present("security_classification"),
    ),
    ComplianceElement(
        "source_system_tag", "flag_source_system_tag", checks.present("tag_name")
    ),
    ComplianceElement("pii_flag", "flag_pii_flag", checks.not_null("pii_flag")),
)


def build_quality_element(limit: float = INVALID_RATE_LIMIT) -> ComplianceElement:
    """Build the last compliance element: a non-null invalid-record rate strictly below ``limit``."""
    condition = f"dq_invalid_rate < double({limit!r})"
    return ComplianceElement("data_quality_below_threshold", "flag_dq_pass", condition)


ELEMENTS = (*PRESENCE_ELEMENTS, build_quality_element())

# Keyword lists for the gold tables. Each is specific to one table, so they differ intentionally.
SENSITIVE_KEYWORDS = ("email", "phone", "ssn")

CLASSIFICATION = KeywordPolicy(
    column="column_name",
    labels={
        "Sensitive": ("email", "phone", "ssn", "account", "birth"),
        "Internal": ("id",),
    },
    default="Public",
)

GLOSSARY = KeywordPolicy(
    column="column_name",
    labels={
        "Customer email address": ("email",),
        "Customer phone number": ("phone",),
        "Social Security Number": ("ssn",),
        "Account identifier": ("account",),
    },
    default="General business attribute",
)

OWNERSHIP = KeywordPolicy(
    column="table_name",
    labels={
        "Customer Data Owner": ("customer",),
        "Finance Data Owner": ("payment",),
        "Sales Data Owner": ("order",),
    },
    default="General Data Owner",
)

TAGGING = KeywordPolicy(
    column="column_name",
    labels={"PII": ("email",), "Sensitive": ("phone",)},
    default="Standard",
)
