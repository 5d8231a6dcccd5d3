"""Column names and schemas of the transaction tables, layer by layer.

Bronze keeps the export's names (``Time``, ``V1``..``V28``, ``Amount``, ``Class``) plus the load
time. Silver and Gold use descriptive names. Every relation is one flat, nullable ``StructType``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Principal-component columns of the export, in file order.
COMPONENTS: list[str] = [f"V{i}" for i in range(1, 29)]

# The 31 columns every CSV export must carry (order in the file is free).
REQUIRED_COLUMNS: list[str] = ["Time", *COMPONENTS, "Amount", "Class"]

# Bronze = the export's columns plus the loader's timestamp, in this order.
BRONZE_COLUMNS: list[str] = [*REQUIRED_COLUMNS, "ingested_at"]

# Columns that are doubles in Bronze.
DOUBLE_COLUMNS: list[str] = ["Time", *COMPONENTS, "Amount"]

BRONZE_SCHEMA = T.StructType(
    [T.StructField(c, T.DoubleType(), True) for c in DOUBLE_COLUMNS]
    + [
        T.StructField("Class", T.ShortType(), True),
        T.StructField("ingested_at", T.TimestampNTZType(), True),
    ]
)

# Bronze name -> staging name.
STAGING_NAMES: dict[str, str] = {
    "Time": "transaction_time_seconds",
    "Amount": "transaction_amount",
    "Class": "is_fraud",
    **{f"V{i}": f"pca_feature_{i:02d}" for i in range(1, 29)},
    "ingested_at": "ingested_at",
}

# Staging column order: time, amount, label, the 28 components, load time.
STAGING_COLUMNS: list[str] = [
    "transaction_time_seconds",
    "transaction_amount",
    "is_fraud",
    *[f"pca_feature_{i:02d}" for i in range(1, 29)],
    "ingested_at",
]

FEATURE_COLUMNS: list[str] = [*STAGING_COLUMNS, "transaction_hour", "amount_bucket", "velocity_1h"]

# Components carried into the investigation mart.
MART_COMPONENTS: list[str] = [f"pca_feature_{i:02d}" for i in (1, 2, 3, 4, 5, 14, 17)]

FRAUD_MART_COLUMNS: list[str] = [
    "transaction_time_seconds",
    "transaction_hour",
    "transaction_amount",
    "amount_bucket",
    "velocity_1h",
    "is_fraud",
    *MART_COMPONENTS,
    "risk_score",
    "ingested_at",
]

REPORT_COLUMNS: list[str] = [
    "transaction_hour",
    "total_transactions",
    "total_fraud_transactions",
    "fraud_rate_pct",
    "avg_transaction_amount",
    "total_transaction_volume",
    "total_fraud_volume",
    "high_risk_count",
    "medium_risk_count",
    "low_risk_count",
]

# Order of rows within an hour that defines velocity: time, amount, label, components, load time.
VELOCITY_ORDER_BRONZE: list[str] = ["Time", "Amount", "Class", *COMPONENTS, "ingested_at"]
VELOCITY_ORDER_STAGED: list[str] = [STAGING_NAMES[c] for c in VELOCITY_ORDER_BRONZE]

# Spend tiers and risk scores, as the checks accept them.
AMOUNT_TIERS: list[str] = ["micro", "small", "medium", "large"]
RISK_SCORES: list[str] = ["LOW", "MEDIUM", "HIGH"]

# Transactions that carry card and merchant ids.
KEYED_SCHEMA = (
    "txn_id bigint, card_id bigint, merchant_id bigint, Time double, Amount double, Class smallint, ingested_at timestamp_ntz"
)
