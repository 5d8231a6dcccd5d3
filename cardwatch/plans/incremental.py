"""Incremental maintenance of the Silver and Gold tables, one Bronze load at a time.

A new load only changes the hours its rows fall into: velocity, score and report of every other
hour stay as they were. So each load is applied as

1. its rows are added to the Bronze history, partitioned by hour, then load; applying the same load
   again replaces them, which makes a repeated apply harmless;
2. the touched hours are recomputed from the whole history of those hours;
3. the recomputed hours replace theirs in the feature, mart and report tables, which are
   partitioned by hour and written with dynamic partition overwrite, so the files of untouched
   hours are not rewritten.

Recomputing a touched hour re-ranks all of its rows, which the per-row feature and mart tables
need. The streaming report (:mod:`cardwatch.streaming.hourly_report`) needs only the report, and
keeps additive sums and each hour's ten-row head instead.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.functions.columns import hour_bucket
from cardwatch.operators import models
from cardwatch.plans.warehouse import Warehouse, job_warehouse
from cardwatch.schema import BRONZE_COLUMNS, BRONZE_SCHEMA, FEATURE_COLUMNS, FRAUD_MART_COLUMNS, REPORT_COLUMNS
from cardwatch.sources.bronze import normalize_nan, read_bronze


class HourlyTables:
    """Paths of the hour-partitioned history, feature, mart and report tables under a warehouse."""

    def __init__(self, warehouse: Warehouse):
        self.wh = warehouse
        self.spark = warehouse.spark
        root = warehouse.root
        self.history = f"{root}/raw/transactions_history"
        self.features = f"{root}/silver/int_fraud_features_by_hour"
        self.mart = f"{root}/gold/fraud_mart_by_hour"
        self.report = f"{root}/gold/reporting_mart_by_hour"

    def _read(self, path: str, columns: list[str]) -> DataFrame | None:
        try:
            df = self.spark.read.parquet(path)
        except AnalysisException:
            return None
        return df.select(*columns)

    def history_rows(self, hours: Column) -> DataFrame:
        """Bronze rows of every load so far in the hours for which ``hours`` holds."""
        schema = T.StructType(
            [*BRONZE_SCHEMA.fields, T.StructField("transaction_hour", T.IntegerType()), T.StructField("load", T.StringType())]
        )
        return self.spark.read.schema(schema).parquet(self.history).filter(hours).select(*BRONZE_COLUMNS)

    def report_rows(self) -> DataFrame | None:
        df = self._read(self.report, REPORT_COLUMNS)
        return None if df is None else df.withColumn("transaction_hour", F.col("transaction_hour").cast("int"))

    def feature_rows(self) -> DataFrame | None:
        return self._read(self.features, FEATURE_COLUMNS)

    def mart_rows(self) -> DataFrame | None:
        return self._read(self.mart, FRAUD_MART_COLUMNS)


def _replace_partitions(df: DataFrame, path: str, *columns: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*columns)
        .parquet(path)
    )


def touched_hours(rows: DataFrame) -> Column:
    """Condition on ``transaction_hour``: the hours that hold any of ``rows``. It lists them, at most
    one number for each hour of the data's time span, so that scans can leave out other partitions."""
    hours = [r[0] for r in rows.select(hour_bucket("Time")).distinct().collect()]
    known = F.col("transaction_hour").isin([h for h in hours if h is not None])
    return known | F.col("transaction_hour").isNull() if None in hours else known


def apply_batch(tables: HourlyTables, rows: DataFrame, load: str) -> None:
    """Fold Bronze ``rows`` (one load or one micro-batch, NaN already null) into the tables.

    ``load`` names the rows in the history; applying the same load again replaces them instead of
    adding them twice. Only partitions of the hours that the load touches are read or written.
    """
    hours = touched_hours(rows)
    named = rows.select(*BRONZE_COLUMNS, hour_bucket("Time").alias("transaction_hour"), F.lit(load).alias("load"))
    # Sorted ranges give few files per hour and still split an hour that holds much of the load.
    ranges = named.repartitionByRange("transaction_hour", "Time", "Amount")
    _replace_partitions(ranges, tables.history, "transaction_hour", "load")

    feats = models.fraud_features(models.stage_transactions(normalize_nan(tables.history_rows(hours))))
    _replace_partitions(feats, tables.features, "transaction_hour")
    # The mart and the report of the touched hours are derived from the features just written.
    mart = models.fraud_mart(tables.feature_rows().filter(hours))
    _replace_partitions(mart, tables.mart, "transaction_hour")
    _replace_partitions(models.reporting_mart(mart), tables.report, "transaction_hour")


def load_times(bronze: DataFrame) -> list[str]:
    """Distinct load times, oldest first (one per daily load, so a short list)."""
    rows = bronze.select(F.col("ingested_at").cast("string").alias("t")).distinct().orderBy("t").collect()
    return [r["t"] for r in rows]


def merge_loads(bronze: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Apply every load of ``bronze`` oldest first; return the hourly report after the last."""
    tables = HourlyTables(warehouse)
    for ts in load_times(bronze):
        batch = bronze.filter(F.col("ingested_at").cast("string") == F.lit(ts))
        apply_batch(tables, batch, ts.replace(" ", "T").replace(":", ""))
    return tables.report_rows()


def incremental_hour_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report after folding the folder's loads in one at a time; equals a full rebuild."""
    wh = job_warehouse(spark, "incremental_hour_merge", tables_dir)
    return merge_loads(read_bronze(spark, tables_dir), wh)
