"""Reading the Bronze transactions table and the other stored tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.columns import nan_to_null
from cardwatch.schema import BRONZE_COLUMNS, DOUBLE_COLUMNS


def table_path(tables_dir: str, name: str) -> str:
    """Location of one stored table inside a data folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def normalize_nan(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace NaN by null in the given double columns (all Bronze doubles by default).

    The export treats NaN as a missing value; Spark would otherwise order it above every number
    and floor it into hour 0.
    """
    cols = set(columns if columns is not None else DOUBLE_COLUMNS)
    return df.select(*[nan_to_null(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def bronze(df: DataFrame, nan_as_null: bool = True) -> DataFrame:
    """The Bronze columns of ``df`` in table order, NaN shown as null unless asked otherwise."""
    out = df.select(*BRONZE_COLUMNS)
    return normalize_nan(out) if nan_as_null else out


def read_bronze(spark: SparkSession, tables_dir: str, nan_as_null: bool = True) -> DataFrame:
    """The loaded transactions (``card_txns``) of a data folder as Bronze rows."""
    return bronze(read_table(spark, tables_dir, "card_txns"), nan_as_null=nan_as_null)
