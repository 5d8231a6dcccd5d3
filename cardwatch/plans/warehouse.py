"""Layered tables in the Spark catalog: Bronze (``raw``), Silver (``silver``) and Gold (``gold``).

Each table is an external Parquet table whose files live in one of two slot folders,
``<root>/<layer>/<table>/slot=a`` and ``slot=b``. A rebuild writes the slot that is *not* live and
then points the table at it with ``ALTER TABLE ... SET LOCATION``: a single catalog change, so a
reader sees either the old rows or the new rows, never an empty or half-written table, and a
failed or stopped write leaves the published table as it was. Views are stored SQL and resolve
their base table on every query, so they follow a swap without being rebuilt.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

LAYERS = ("raw", "silver", "gold")
SLOTS = ("a", "b")


class Warehouse:
    """Tables of one deployment under ``root``; ``prefix`` namespaces the layer databases."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        for layer in LAYERS:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.database(layer)} LOCATION '{self.root}/{layer}'"
            )

    def database(self, layer: str) -> str:
        if layer not in LAYERS and layer != "meta":
            raise ValueError(f"unknown layer {layer}")
        return f"{self.prefix}{layer}"

    def name(self, layer: str, table: str) -> str:
        return f"{self.database(layer)}.{table}"

    def slot_path(self, layer: str, table: str, slot: str) -> str:
        return f"{self.root}/{layer}/{table}/slot={slot}"

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database(layer)}.{table}")

    def live_slot(self, layer: str, table: str) -> str | None:
        """The slot a table currently points at, or None if it is not published."""
        if not self.exists(layer, table):
            return None
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(layer, table)}").collect()
        location = next((r["data_type"] for r in rows if r["col_name"] == "Location"), "")
        return "b" if location.rstrip("/").endswith("slot=b") else "a"

    def table(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.name(layer, table))

    def write_candidate(self, df: DataFrame, layer: str, table: str, partition_by: list[str] | None = None) -> str:
        """Write ``df`` into the table's idle slot and return that folder; nothing is published."""
        live = self.live_slot(layer, table)
        idle = "b" if live == "a" else "a"
        path = self.slot_path(layer, table, idle)
        writer = df.write.mode("overwrite").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        return path

    def promote(self, layer: str, table: str, path: str) -> None:
        """Point the table at ``path`` (a slot folder written by :meth:`write_candidate`)."""
        name = self.name(layer, table)
        if self.exists(layer, table):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            self.spark.catalog.refreshTable(name)
        else:
            self.spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")

    def publish(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        """Rebuild a table in full: write the idle slot, then swap. Returns the published table."""
        self.promote(layer, table, self.write_candidate(df, layer, table))
        return self.table(layer, table)

    def publish_view(self, layer: str, view: str, select_sql: str) -> DataFrame:
        """Create or replace a stored view in ``layer``."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(layer, view)} AS {select_sql}")
        return self.table(layer, view)


def select_sql(columns: list[tuple[str, str]], source: str) -> str:
    """``SELECT src AS dst, ... FROM source`` with quoted identifiers."""
    cols = ", ".join(f"`{src}` AS `{dst}`" for src, dst in columns)
    return f"SELECT {cols} FROM {source}"


def default_root(spark: SparkSession, job: str, scope: str = "") -> str:
    """Folder for a job's tables: ``cardwatch.warehouse.dir`` if set, else the session's
    ``spark.sql.warehouse.dir``, then ``cardwatch/<job>/<scope digest>`` below it."""
    base = spark.conf.get("cardwatch.warehouse.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/cardwatch/{job}/{scope_tag(scope)}"


def scope_tag(scope: str) -> str:
    """Short stable tag of an input location, so that runs over different inputs never share
    tables while reruns over the same input do."""
    return hashlib.sha1(scope.encode()).hexdigest()[:10]


def job_warehouse(spark: SparkSession, job: str, scope: str = "") -> Warehouse:
    """The warehouse a named job publishes to for one input; databases carry job and scope."""
    root = default_root(spark, job, scope)
    return Warehouse(spark, root, prefix=f"{job}_{scope_tag(root)}_")
