"""Export CSV files read with Spark's CSV source and conformed to Bronze.

The export's header names the 31 columns in any order. Spark's CSV reader binds an explicit schema
by *position*, which would silently swap reordered columns, and type inference turns a column
holding ``NA`` into strings. So every cell is read as a string, columns are bound by *name*,
``""``, ``NA`` and ``NaN`` become null, and values are cast to the Bronze types. The label goes
through double first, so ``1.0`` loads as 1, and is checked before it is narrowed, so 0.6 cannot
silently become 0.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators.quality import bad_label_count, extra_columns, quarantine_reasons, require_columns
from cardwatch.schema import BRONZE_COLUMNS, COMPONENTS, REQUIRED_COLUMNS
from cardwatch.sources.landed import NULL_TOKENS


class BadLabels(ValueError):
    """The batch holds labels other than 0 and 1."""


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Headed CSV files of one header layout (a file, a folder with its subfolders, or a glob) with every
    column as a string."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .option("recursiveFileLookup", True)
        .csv(path)
    )


def _value(c: str):
    text = F.trim(F.col(f"`{c}`"))
    return F.when(text.isin(*NULL_TOKENS) | text.isNull(), F.lit(None)).otherwise(text)


def _check_header(names: list[str]) -> None:
    """Raises ``ValueError`` naming missing columns, or naming extra ones."""
    require_columns(names)
    extra = extra_columns(names)
    if extra:
        raise ValueError(f"unexpected columns: {', '.join(extra)}")


def conform(raw: DataFrame, ingested_at: str) -> DataFrame:
    """Checked, typed Bronze rows from string columns, stamped with one load time.

    Raises ``ValueError`` naming missing columns, or naming extra columns (before any write), and
    :class:`BadLabels` when a label is not numerically 0 or 1. Unreadable numbers fail the cast
    under ANSI mode, so the load fails instead of loading nulls.
    """
    _check_header(raw.columns)
    typed = raw.select(
        *[_value(c).cast("double").alias(c) for c in REQUIRED_COLUMNS if c != "Class"],
        _value("Class").cast("double").alias("Class"),
    )
    bad = typed.agg(bad_label_count(typed)).first()[0]
    if bad:
        raise BadLabels(f"{bad} rows have a label other than 0 or 1")
    stamped = typed.withColumn("Class", F.col("Class").cast("smallint")).withColumn(
        "ingested_at", F.lit(ingested_at).cast("timestamp_ntz")
    )
    return stamped.select(*BRONZE_COLUMNS)


def csv_scan(spark: SparkSession, path: str, ingested_at: str) -> DataFrame:
    """Read export CSV files at ``path`` into Bronze rows (see :func:`conform`)."""
    return conform(read_export(spark, path), ingested_at)


def scan_layouts(spark: SparkSession, folders: list[str], ingested_at: str) -> DataFrame:
    """Bronze rows of export files sorted into one folder per header layout; each folder is one scan."""
    return reduce(DataFrame.unionByName, [csv_scan(spark, folder, ingested_at) for folder in folders])


def conform_with_reasons(raw: DataFrame, ingested_at: str) -> DataFrame:
    """Bronze rows from string columns, each with the ``reasons`` why it should be set aside.

    Unlike :func:`conform`, a bad row doesn't stop the load and needs no scan of its own: a cell that is no
    number becomes null with the reason ``unreadable_<column>``, and so does a label with a fraction.
    """
    _check_header(raw.columns)
    numbers = {c: _value(c).try_cast("double") for c in REQUIRED_COLUMNS}
    label = numbers["Class"]
    numbers["Class"] = F.when(label == F.floor(label), label).try_cast("smallint")
    unreadable = [F.when(_value(c).isNotNull() & numbers[c].isNull(), F.lit(f"unreadable_{c}")) for c in REQUIRED_COLUMNS]
    stamp = F.lit(ingested_at).cast("timestamp_ntz").alias("ingested_at")
    typed = raw.select(*[v.alias(c) for c, v in numbers.items()], stamp, F.array_compact(F.array(*unreadable)).alias("unreadable"))
    return typed.select(*BRONZE_COLUMNS, F.concat("unreadable", quarantine_reasons(COMPONENTS)).alias("reasons"))


def scan_with_reasons(spark: SparkSession, folders: list[str], ingested_at: str) -> DataFrame:
    """Rows of export files with their reasons to be set aside; one folder per header layout, one scan each."""
    return reduce(DataFrame.unionByName, [conform_with_reasons(read_export(spark, f), ingested_at) for f in folders])
