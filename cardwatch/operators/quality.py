"""Data-quality checks as aggregate expressions.

A suite over one table is evaluated in **one** aggregation pass: every check contributes one or two
aggregate expressions, and the result row is reshaped into one row per check. Result rows have
the columns of :data:`CHECK_RESULT_COLUMNS`; the verdict of a suite is the AND of ``success``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.functions.columns import count_where, rate_pct
from cardwatch.schema import REQUIRED_COLUMNS

CHECK_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("observed", T.DoubleType()),
        T.StructField("success", T.BooleanType()),
    ]
)
CHECK_RESULT_COLUMNS = [f.name for f in CHECK_RESULT_SCHEMA.fields]

# Default bounds of the raw row-count check: the daily export carries about 285,000 rows.
DEFAULT_MIN_ROWS = 280_000
DEFAULT_MAX_ROWS = 290_000
# The fraud-rate guard fails at or above this percentage (after rounding to four decimals).
DEFAULT_MAX_FRAUD_RATE = 5.0


class QualityGateError(RuntimeError):
    """Raised when a suite fails and the run must stop."""


@dataclass(frozen=True)
class Check:
    """One check: ``kind`` is row_count_between, not_null, accepted_values, values_between,
    unique or fraud_rate_below.

    ``distinct`` makes accepted_values count distinct bad values instead of bad rows.
    """

    kind: str
    column: str | None = None
    min_value: float | None = None
    max_value: float | None = None
    values: tuple = field(default_factory=tuple)
    distinct: bool = False
    check_id: int | None = None


def _written(c: Column) -> Column:
    """A value as the text a value set lists: whole numbers without a fraction."""
    as_double = c.cast("double")
    whole = as_double == F.floor(as_double)
    return F.when(whole, as_double.cast("long").cast("string")).otherwise(c.cast("string"))


def _observed_and_success(check: Check, schema: T.StructType) -> tuple[Column, Column]:
    """Aggregate expressions for a check's observed value and its success flag."""
    if check.kind == "row_count_between":
        n = F.count(F.lit(1))
        ok = F.lit(True)
        if check.min_value is not None:
            ok = ok & (n >= F.lit(check.min_value))
        if check.max_value is not None:
            ok = ok & (n <= F.lit(check.max_value))
        return n.cast("double"), ok
    c = F.col(check.column)
    if check.kind == "not_null":
        bad = count_where(c.isNull())
    elif check.kind == "accepted_values":
        dtype = schema[check.column].dataType
        text = c if isinstance(dtype, T.StringType) else _written(c)
        is_bad = c.isNotNull() & ~text.isin(*[str(v) for v in check.values])
        # Distinct bad values are collected as a set; the set is bounded by the column's domain
        # (labels, tiers, scores), and it merges per task like any partial aggregate.
        bad = F.size(F.collect_set(F.when(is_bad, c))) if check.distinct else count_where(is_bad)
    elif check.kind == "values_between":
        outside = F.lit(False)
        if check.min_value is not None:
            outside = outside | (c < F.lit(check.min_value))
        if check.max_value is not None:
            outside = outside | (c > F.lit(check.max_value))
        bad = count_where(c.isNotNull() & outside)
    elif check.kind == "fraud_rate_below":
        rate = rate_pct(F.sum(c), F.count(c))
        limit = check.max_value if check.max_value is not None else DEFAULT_MAX_FRAUD_RATE
        return rate.cast("double"), F.coalesce(rate < F.lit(limit), F.lit(True))
    else:
        raise ValueError(f"not an aggregate check: {check.kind}")
    return bad.cast("double"), bad == 0


def evaluate(df: DataFrame, checks: list[Check], table_name: str) -> DataFrame:
    """All aggregate checks on ``df`` in one pass; ``unique`` checks add one grouped pass each.

    Returns one row per check, in the given order, plus ``check_id`` when the checks carry one.
    """
    parts = []
    agg_checks = [(i, c) for i, c in enumerate(checks) if c.kind != "unique"]
    if agg_checks:
        exprs = []
        for i, c in agg_checks:
            obs, ok = _observed_and_success(c, df.schema)
            exprs += [obs.alias(f"o{i}"), ok.alias(f"s{i}")]
        row = df.agg(*exprs)
        entries = [
            F.struct(
                F.lit(i).alias("pos"),
                F.lit(c.check_id).cast("int").alias("check_id"),
                F.lit(c.kind).alias("check_name"),
                F.lit(c.column).cast("string").alias("column_name"),
                F.col(f"o{i}").alias("observed"),
                F.col(f"s{i}").alias("success"),
            )
            for i, c in agg_checks
        ]
        parts.append(row.select(F.inline(F.array(*entries))))
    for i, c in [(i, c) for i, c in enumerate(checks) if c.kind == "unique"]:
        repeated = df.filter(F.col(c.column).isNotNull()).groupBy(c.column).count().filter("count > 1")
        n = repeated.agg(F.count(F.lit(1)).cast("double").alias("observed"))
        parts.append(
            n.select(
                F.lit(i).alias("pos"),
                F.lit(c.check_id).cast("int").alias("check_id"),
                F.lit("unique").alias("check_name"),
                F.lit(c.column).alias("column_name"),
                "observed",
                (F.col("observed") == 0).alias("success"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.lit(table_name).alias("table_name"), "*")


def raw_checks(min_rows: float | None = DEFAULT_MIN_ROWS, max_rows: float | None = DEFAULT_MAX_ROWS) -> list[Check]:
    """The 35 raw checks: row count, not-null on the 31 columns, label set, amount and time >= 0."""
    return [
        Check("row_count_between", None, min_rows, max_rows),
        *[Check("not_null", c) for c in REQUIRED_COLUMNS],
        Check("accepted_values", "Class", values=("0", "1")),
        Check("values_between", "Amount", min_value=0.0),
        Check("values_between", "Time", min_value=0.0),
    ]


def raw_suite(
    bronze: DataFrame,
    min_rows: float | None = DEFAULT_MIN_ROWS,
    max_rows: float | None = DEFAULT_MAX_ROWS,
) -> DataFrame:
    """The 35 raw checks on Bronze rows (NaN already null) as result rows, one pass."""
    # One aggregate row reshaped by ``inline`` keeps the checks in their listed order.
    res = evaluate(bronze, raw_checks(min_rows, max_rows), "transactions")
    return res.select(*CHECK_RESULT_COLUMNS)


# The model checks, per model: (table, [checks]).
def model_checks() -> list[tuple[str, list[Check]]]:
    binary = ("0", "1")
    return [
        (
            "stg_transactions",
            [
                *[Check("not_null", c) for c in ("transaction_time_seconds", "transaction_amount", "is_fraud", "ingested_at")],
                Check("accepted_values", "is_fraud", values=binary, distinct=True),
            ],
        ),
        (
            "int_fraud_features",
            [
                *[
                    Check("not_null", c)
                    for c in (
                        "transaction_time_seconds",
                        "transaction_amount",
                        "is_fraud",
                        "transaction_hour",
                        "amount_bucket",
                        "velocity_1h",
                    )
                ],
                Check("accepted_values", "is_fraud", values=binary, distinct=True),
                Check("accepted_values", "amount_bucket", values=("micro", "small", "medium", "large"), distinct=True),
                Check("fraud_rate_below", "is_fraud", max_value=DEFAULT_MAX_FRAUD_RATE),
            ],
        ),
        (
            "fraud_mart",
            [
                *[
                    Check("not_null", c)
                    for c in ("transaction_time_seconds", "is_fraud", "risk_score", "transaction_amount", "ingested_at")
                ],
                Check("accepted_values", "is_fraud", values=binary, distinct=True),
                Check("accepted_values", "risk_score", values=("LOW", "MEDIUM", "HIGH"), distinct=True),
            ],
        ),
        (
            "reporting_mart",
            [
                *[Check("not_null", c) for c in ("transaction_hour", "total_transactions", "fraud_rate_pct")],
                Check("unique", "transaction_hour"),
            ],
        ),
    ]


def model_suite(models: dict[str, DataFrame]) -> DataFrame:
    """The 25 model checks over {table name: DataFrame}, one result row each."""
    parts = []
    for t, (name, checks) in enumerate(model_checks()):
        res = evaluate(models[name], checks, name).withColumn("tpos", F.lit(t))
        parts.append(res)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*CHECK_RESULT_COLUMNS)


def suite_passed(results: DataFrame) -> bool:
    """AND of ``success`` over result rows (an empty result passes)."""
    row = results.agg(F.bool_and("success").alias("ok")).first()
    return row is None or row["ok"] is None or bool(row["ok"])


def failed_checks(results: DataFrame) -> DataFrame:
    return results.filter(~F.col("success"))


def missing_columns(columns: list[str], required: list[str] | None = None) -> list[str]:
    """Required column names absent from ``columns`` (exact, case-sensitive), in required order."""
    have = set(columns)
    return [c for c in (required or REQUIRED_COLUMNS) if c not in have]


def extra_columns(columns: list[str], required: list[str] | None = None) -> list[str]:
    need = set(required or REQUIRED_COLUMNS)
    return [c for c in columns if c not in need]


def require_columns(columns: list[str], required: list[str] | None = None) -> None:
    """Stop a load that lacks a required column, naming every missing one."""
    missing = missing_columns(columns, required)
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")


def bad_label_count(df: DataFrame, column: str = "Class") -> Column:
    """Aggregate: rows whose label is not exactly 0 or 1 (null counts as bad)."""
    return count_where(~F.coalesce(F.col(column).cast("double").isin(0.0, 1.0), F.lit(False)))


def null_profile(df: DataFrame) -> DataFrame:
    """Null count per column of ``df`` (table order), only columns with nulls; one pass."""
    counts = df.agg(*[count_where(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(df.columns)])
    entries = [
        F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column_name"), F.col(f"c{i}").alias("null_count"))
        for i, c in enumerate(df.columns)
    ]
    return (
        counts.select(F.inline(F.array(*entries)))
        .filter(F.col("null_count") > 0)
        .select("column_name", "null_count")
    )


def row_count_between(df: DataFrame, lo: float = DEFAULT_MIN_ROWS, hi: float = DEFAULT_MAX_ROWS) -> DataFrame:
    n = F.count(F.lit(1))
    return df.agg(n.alias("observed"), ((n >= F.lit(lo)) & (n <= F.lit(hi))).alias("success"))


def checks_from_table(expectations: DataFrame, suite: str = "raw") -> list[Check]:
    """Checks listed in an expectations table (a small, fixed configuration table)."""
    rows = expectations.filter(F.col("suite") == suite).orderBy("check_id").collect()
    return [
        Check(
            r["check_type"],
            r["column_name"],
            r["min_value"],
            r["max_value"],
            tuple(r["value_set"] or ()),
            check_id=r["check_id"],
        )
        for r in rows
    ]


def expectation_table_suite(bronze: DataFrame, expectations: DataFrame, suite: str = "raw") -> DataFrame:
    """Run the checks an expectations table lists; one row per check with its id."""
    checks = checks_from_table(expectations, suite)
    if not checks:
        spark = SparkSession.getActiveSession()
        return spark.createDataFrame(
            [], "check_id int, check_type string, column_name string, observed bigint, success boolean"
        )
    res = evaluate(bronze, checks, "transactions")
    return res.select(
        "check_id",
        F.col("check_name").alias("check_type"),
        "column_name",
        F.col("observed").cast("long").alias("observed"),
        "success",
    )


# Reasons a raw row is quarantined, in report order.
QUARANTINE_REASONS = [
    "null_time",
    "null_amount",
    "null_class",
    "null_component",
    "negative_time",
    "negative_amount",
    "bad_class",
]


def quarantine_reasons(components: list[str]) -> Column:
    """Array of every reason a Bronze row (NaN already null) fails the raw checks; empty if clean."""
    conds = [
        F.col("Time").isNull(),
        F.col("Amount").isNull(),
        F.col("Class").isNull(),
        F.greatest(*[F.col(c).isNull() for c in components]),
        F.col("Time") < 0,
        F.col("Amount") < 0,
        F.col("Class").isNotNull() & ~F.col("Class").isin(0, 1),
    ]
    tagged = [F.when(F.coalesce(c, F.lit(False)), F.lit(r)) for c, r in zip(conds, QUARANTINE_REASONS)]
    return F.array_compact(F.array(*tagged))
