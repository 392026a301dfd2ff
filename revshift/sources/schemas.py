"""Declared column types of every source table.

These are the columns and Spark SQL types the jobs read. ``check_sources``
compares them with what is on disk so a run can stop before any write when a
column is missing or has another type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from revshift.sources.tables import read_table

_SUBSCRIPTION_COMMON = [
    ("account_number", "string"),
    ("portfolio_id", "string"),
    ("subscription_id", "string"),
    ("subscription_created_dt", "timestamp"),
    ("effective_from_dt", "timestamp"),
    ("effective_to_dt", "timestamp"),
    ("history_order", "int"),
    ("status", "string"),
    ("status_code", "string"),
    ("catalogue_product_name", "string"),
    ("entitlement", "string"),
    ("sub_type", "string"),
    ("catalogue_product_price", "decimal(18,2)"),
    ("currency_code", "string"),
]

COUNTER_COLUMNS = [
    "ta_calls", "platform_calls", "service_calls", "upgrade_calls", "Value_calls",
    "billing_calls", "comms_bbcoe_calls", "dort_calls", "rtm_calls", "winback_calls",
    "total_calls", "ta_web",
]
ROUTE_COLUMNS = ["tv_latest_order_rtm_1", "tv_latest_acquisition_rtm_1"]
ATTRIBUTE_COLUMNS = [
    "customer_affluence", "customer_income_band", "customer_age_band",
    "comms_bb_tenure_latest", "tv_tenure_latest", "customer_product_holding_type",
    "comms_bb_current_hub_type",
]

SOURCE_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "subscription_tv": _SUBSCRIPTION_COMMON[:2] + [("account_type", "string")] + _SUBSCRIPTION_COMMON[2:],
    "subscription_broadband": list(_SUBSCRIPTION_COMMON),
    "subscription_talk": list(_SUBSCRIPTION_COMMON),
    "agreement_item": [
        ("id", "string"),
        ("subscription_id", "string"),
        ("created_dt", "timestamp"),
        ("start_dt", "timestamp"),
        ("end_dt", "timestamp"),
        ("calculated_minimum_term_end_dt", "timestamp"),
        ("minimum_term_months", "int"),
    ],
    "offer_history": [
        ("account_number", "string"),
        ("portfolio_id", "string"),
        ("subscription_id", "string"),
        ("offer_detail_id", "string"),
        ("effective_from_dt", "timestamp"),
        ("effective_to_dt", "timestamp"),
        ("discount_type", "string"),
        ("active_flag", "boolean"),
        ("in_contract_offer_flag", "boolean"),
        ("discount_value", "decimal(18,2)"),
    ],
    "account_history": [
        ("account_number", "string"),
        ("portfolio_id", "string"),
        ("effective_from_dt", "timestamp"),
        ("effective_to_dt", "timestamp"),
        ("account_sub_type", "string"),
    ],
    "contact_monthly": [("account_number", "string"), ("event_dt", "date")]
    + [(c, "string") for c in ROUTE_COLUMNS]
    + [(c, "bigint") for c in COUNTER_COLUMNS],
    "customer_monthly": [("account_number", "string"), ("event_dt", "date")]
    + [(c, "string") for c in ATTRIBUTE_COLUMNS],
    "bridging_cohort": [
        ("account_number", "string"),
        ("eow", "date"),
        ("cohort_2", "int"),
        ("weeks_rel_eoo", "int"),
    ],
    "product_rate_map": [
        ("entitlement", "string"),
        ("effective_month", "date"),
        ("bb_speed_category", "string"),
        ("bb_tech_category", "string"),
        ("speed", "decimal(10,2)"),
        ("rate", "decimal(18,2)"),
    ],
    "funded_offer": [("offer_id", "bigint")],
}


def source_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per declared (table, column): found, type as read, type matches.

    Only table footers are read (``spark.read.parquet(...).schema``), so the
    check costs one metadata read per table however large the data.
    """
    rows = []
    for table, columns in SOURCE_SCHEMAS.items():
        schema = read_table(spark, source_dir, table).schema
        found = {f.name: f.dataType.simpleString() for f in schema.fields}
        for name, expected in columns:
            found_type = found.get(name)
            rows.append((table, name, found_type is not None, found_type, found_type == expected))
    out_schema = T.StructType([
        T.StructField("table_name", T.StringType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("found", T.BooleanType(), False),
        T.StructField("found_type", T.StringType(), True),
        T.StructField("type_ok", T.BooleanType(), False),
    ])
    return spark.createDataFrame(rows, out_schema)


def require_sources(spark: SparkSession, source_dir: str, tables=None) -> None:
    """Raise before any write when a declared column is missing or mistyped."""
    bad = []
    for table, columns in SOURCE_SCHEMAS.items():
        if tables is not None and table not in tables:
            continue
        schema = read_table(spark, source_dir, table).schema
        found = {f.name: f.dataType.simpleString() for f in schema.fields}
        for name, expected in columns:
            if found.get(name) != expected:
                bad.append(f"{table}.{name}: expected {expected}, found {found.get(name)}")
    if bad:
        raise ValueError("source schema check failed: " + "; ".join(bad))
