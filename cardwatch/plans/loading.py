"""Loading jobs: landed CSV deliveries into Bronze, delivery audits, and relational copies.

``ingest_landed_csv`` is the daily full refresh: it replaces Bronze with the rows of each file
name's latest accepted delivery. ``merge_deliveries`` is the incremental form: it folds a batch of
deliveries into an existing Bronze table by file name, so that the result does not depend on how
deliveries are batched or in which order batches arrive.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import types as T
from pyspark.sql import functions as F

from cardwatch.functions.columns import rate_pct
from cardwatch.operators import quality
from cardwatch.plans.warehouse import Warehouse, job_warehouse, scope_tag
from cardwatch.schema import BRONZE_COLUMNS, BRONZE_SCHEMA, REQUIRED_COLUMNS
from cardwatch.sources import landed
from cardwatch.sources.bronze import normalize_nan, read_bronze, read_table

log = logging.getLogger(__name__)

UPSERT_COLUMNS = ["file_name", "delivery_id", "line_no", *BRONZE_COLUMNS]


@dataclass
class LoadReport:
    """What a load read, rejected and wrote."""

    rows_read: int = 0
    columns: int = 0
    rows_loaded: int = 0
    fraud_rate_pct: float | None = None
    null_counts: dict[str, int] = field(default_factory=dict)
    rejected_count: int = 0
    rejected: DataFrame | None = None


def ts_literal(ts: str):
    """A load time as a timestamp without zone; ``ts`` is an ISO string fixed once per run."""
    return F.lit(ts).cast("timestamp_ntz")


def latest_delivery_time(files: DataFrame) -> str:
    """The latest ``delivered_at`` of a delivery table, as ISO text (a default load time)."""
    row = files.agg(F.max("delivered_at").cast("string").alias("t")).first()
    return row["t"] if row and row["t"] else "1970-01-01 00:00:00"


def rejection_reason() -> Column:
    """Why an audited delivery was rejected, in words."""
    parts = [
        F.when(F.size("missing_columns") > 0, F.concat(F.lit("missing columns "), F.array_join("missing_columns", ", "))),
        F.when(F.size("extra_columns") > 0, F.concat(F.lit("extra columns "), F.array_join("extra_columns", ", "))),
        F.when(F.col("bad_cells") > 0, F.concat("bad_cells", F.lit(" unreadable cells"))),
        F.when(F.col("bad_labels") > 0, F.concat("bad_labels", F.lit(" labels not 0 or 1"))),
    ]
    text = F.concat_ws("; ", *parts)
    return F.when(text == "", "repeated column names").otherwise(text).alias("reason")


def load_landed(
    files: DataFrame,
    lines: DataFrame,
    warehouse: Warehouse,
    ingested_at: str,
    table: str = "transactions",
) -> LoadReport:
    """Full refresh of Bronze from landed deliveries.

    Files missing a required column, carrying an extra column, holding unreadable cells or labels
    other than 0 and 1 are rejected (``rejected`` lists them all) before anything is written. The new
    Bronze rows go to the table's idle slot; only a finished write is published, so a failed load
    leaves the published table untouched. Row count, null counts and fraud rate are observed on
    the write itself, without another scan.
    """
    report = LoadReport(columns=len(REQUIRED_COLUMNS))
    # The audit (one row per delivery) is written once and read back: the rejection report and
    # the choice of counting deliveries then share it instead of re-deriving it from the lines.
    audit = warehouse.publish(landed.delivery_audit(files, lines), "raw", "delivery_audit")
    status = landed.file_status(audit)
    summary = status.agg(
        F.sum("data_lines").alias("rows_read"),
        F.count_if(F.col("status") == "rejected").alias("rejected"),
    ).first()
    report.rows_read = int(summary["rows_read"] or 0)
    report.rejected_count = int(summary["rejected"])
    report.rejected = status.filter(F.col("status") == "rejected").select("delivery_id", "file_name", rejection_reason())
    if report.rejected_count:
        log.warning("rejected %d deliveries; see %s", report.rejected_count, warehouse.name("raw", "delivery_audit"))
    rows = landed.bronze_rows(files, lines, ts_literal(ingested_at), audit)
    obs = Observation("bronze_load")
    observed = rows.observe(
        obs,
        F.count(F.lit(1)).alias("rows"),
        rate_pct(F.sum("Class"), F.count("Class")).cast("double").alias("fraud_rate_pct"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in BRONZE_COLUMNS],
    )
    path = warehouse.write_candidate(observed, "raw", table)
    stats = obs.get
    warehouse.promote("raw", table, path)
    report.rows_loaded = int(stats["rows"])
    report.fraud_rate_pct = stats["fraud_rate_pct"]
    report.null_counts = {c: int(stats[f"null_{c}"]) for c in BRONZE_COLUMNS if stats[f"null_{c}"]}
    log.info("read %d rows in %d columns, loaded %d rows", report.rows_read, report.columns, report.rows_loaded)
    if report.null_counts:
        log.warning("null values per column: %s", report.null_counts)
    log.info("fraud rate of the load: %s%%", report.fraud_rate_pct)
    return report


def ingest_landed_csv(spark: SparkSession, tables_dir: str, ingested_at: str | None = None) -> DataFrame:
    """Full-refresh Bronze from the folder's landed deliveries; return the new Bronze table."""
    files = read_table(spark, tables_dir, "landed_files")
    lines = read_table(spark, tables_dir, "landed_lines")
    wh = job_warehouse(spark, "ingest_landed_csv", tables_dir)
    load_landed(files, lines, wh, ingested_at or latest_delivery_time(files))
    return wh.table("raw", "transactions").select(*BRONZE_COLUMNS)


def load_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = read_table(spark, tables_dir, "landed_files")
    lines = read_table(spark, tables_dir, "landed_lines")
    return landed.load_file_audit(files, lines)


def delivery_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transactions that each new delivery of a CSV file added to or removed from the one before it."""
    files = read_table(spark, tables_dir, "landed_files")
    lines = read_table(spark, tables_dir, "landed_lines")
    return landed.delivery_changes(files, lines)


def csv_cell_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine unreadable cells into a table beside the load; return the quarantined cells."""
    lines = read_table(spark, tables_dir, "landed_lines")
    wh = job_warehouse(spark, "csv_cell_errors", tables_dir)
    return wh.publish(landed.cell_errors(lines), "raw", "csv_cell_errors")


def header_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = read_table(spark, tables_dir, "landed_files")
    lines = read_table(spark, tables_dir, "landed_lines")
    return landed.header_layouts(files, lines)


# ---- incremental merge by file name -------------------------------------------------------------


def export_day(file_name):
    """The export day written in a delivery's file name (its first run of eight digits); Bronze-by-file
    rows are partitioned by it. Names without a day are spread over 64 groups, so that one changed file
    does not rewrite all of them."""
    day = F.regexp_extract(file_name, r"([0-9]{8})", 1)
    group = F.concat(F.lit("unknown-"), F.pmod(F.hash(file_name), F.lit(64)).cast("string"))
    return F.when(day == "", group).otherwise(day)


class FileBronze:
    """Bronze rows by file name, in Parquet partitioned by export day, plus the small table of
    each file name's counting delivery."""

    def __init__(self, warehouse: Warehouse, table: str = "transactions_by_file"):
        self.wh = warehouse
        self.spark = warehouse.spark
        self.table = table
        self.state_table = f"{table}_state"
        self.path = f"{warehouse.root}/raw/{table}_by_day"
        self.staging = f"{warehouse.root}/raw/{table}_staging"

    def read(self, path: str) -> DataFrame | None:
        """Rows with their ``export_day`` (read with the fixed schema), or None if never written."""
        schema = T.StructType([*_upsert_struct().fields, T.StructField("export_day", T.StringType())])
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException:
            return None

    def rows(self) -> DataFrame:
        """Current rows (marker rows of emptied days left out)."""
        df = self.read(self.path)
        if df is None:
            return self.spark.createDataFrame([], _upsert_schema())
        return df.filter(F.col("file_name").isNotNull()).select(*UPSERT_COLUMNS)

    def rows_with_days(self) -> DataFrame | None:
        return self.read(self.path)


def merge_deliveries(warehouse: Warehouse, files: DataFrame, lines: DataFrame, table: str = "transactions_by_file") -> DataFrame:
    """Fold a batch of deliveries into Bronze so that each file name holds exactly the rows of its
    latest accepted delivery; rows carry ``file_name``, ``delivery_id``, ``line_no`` and the
    delivery time as ``ingested_at``. Returns the batch's delivery audit.

    The winner per file name is the latest (``delivered_at``, ``delivery_id``) over the current
    state and the batch's accepted deliveries, so merging is order- and batch-independent, and a
    rerun of a batch changes nothing. A rejected delivery never replaces rows.

    Only the export days of file names whose delivery changed are rewritten: their new content
    (kept rows plus the new deliveries' rows, and one marker row per day so that a day left
    without rows is still replaced) is staged, then swapped in with dynamic partition overwrite.
    Untouched days are not read or written.
    """
    spark = files.sparkSession
    store = FileBronze(warehouse, table)
    audit = warehouse.publish(landed.delivery_audit(files, lines), "raw", f"{table}_batch_audit")
    accepted = audit.filter("accepted").select("file_name", "delivery_id", "delivered_at")
    if warehouse.exists("raw", store.state_table):
        state = warehouse.table("raw", store.state_table)
    else:
        state = spark.createDataFrame([], "file_name string, delivery_id bigint, delivered_at timestamp_ntz")
    latest_first = Window.partitionBy("file_name").orderBy(F.col("delivered_at").desc(), F.col("delivery_id").desc())
    winners = (
        state.withColumn("fresh", F.lit(False))
        .unionByName(accepted.withColumn("fresh", F.lit(True)))
        .withColumn("rn", F.row_number().over(latest_first))
        .filter("rn = 1")
        .drop("rn")
    )
    changed = winners.join(state.select("delivery_id"), "delivery_id", "left_anti").filter("fresh")
    changed = changed.withColumn("export_day", export_day(F.col("file_name")))
    days = changed.select("export_day").distinct()
    new_rows = (
        landed.rows_of(lines, changed.select("delivery_id", "file_name", "delivered_at", "export_day"))
        .withColumn("ingested_at", F.col("delivered_at"))
        .select(*UPSERT_COLUMNS, "export_day")
    )
    markers = days.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in _upsert_struct().fields], "export_day")
    content = new_rows.unionByName(markers)
    current = store.rows_with_days()
    if current is not None:
        kept = (
            current.filter(F.col("file_name").isNotNull())
            .join(days, "export_day", "left_semi")
            .join(changed.select("file_name"), "file_name", "left_anti")
            .select(*UPSERT_COLUMNS, "export_day")
        )
        content = content.unionByName(kept)
    content.write.mode("overwrite").partitionBy("export_day").parquet(store.staging)
    (
        store.read(store.staging)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("export_day")
        .parquet(store.path)
    )
    warehouse.publish(winners.select("file_name", "delivery_id", "delivered_at"), "raw", store.state_table)
    return audit


def _upsert_struct() -> T.StructType:
    return T.StructType(
        [
            T.StructField("file_name", T.StringType()),
            T.StructField("delivery_id", T.LongType()),
            T.StructField("line_no", T.IntegerType()),
            *BRONZE_SCHEMA.fields,
        ]
    )


def _upsert_schema() -> T.StructType:
    return _upsert_struct()


def delivery_batch(files: DataFrame, batches: int) -> Column:
    """Number of a delivery's batch, from 0, when ``files`` are cut by delivery time into ``batches``
    of about equal size; deliveries without a time are in the first."""
    shares = [i / batches for i in range(1, batches)]
    cuts = files.agg(F.percentile_approx("delivered_at", shares).cast("array<string>")).first()[0] if shares else None
    later = [F.coalesce(F.col("delivered_at") > ts_literal(cut), F.lit(False)).cast("int") for cut in cuts or []]
    return sum(later, F.lit(0))


def latest_delivery_upsert(spark: SparkSession, tables_dir: str, batches: int = 2) -> DataFrame:
    """Merge the folder's deliveries into Bronze in ``batches`` batches by delivery time (each
    batch a Spark job over its deliveries); return Bronze after the last merge."""
    files = read_table(spark, tables_dir, "landed_files")
    lines = read_table(spark, tables_dir, "landed_lines")
    wh = job_warehouse(spark, "latest_delivery_upsert", tables_dir)
    numbered = files.withColumn("batch", delivery_batch(files, batches))
    for b in range(batches):
        batch_files = numbered.filter(F.col("batch") == b).drop("batch")
        batch_lines = lines.join(batch_files.select("delivery_id"), "delivery_id", "left_semi")
        merge_deliveries(wh, batch_files, batch_lines)
    return FileBronze(wh).rows()


# ---- relational copies ---------------------------------------------------------------------------

# In-process Derby database: an embedded JDBC target that needs no server.
DERBY_URL = "jdbc:derby:memory:cardwatch;create=true"
DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"
INSERT_BATCH = 10_000


def jdbc_options(url: str, driver: str | None) -> dict[str, str]:
    opts = {"url": url}
    if driver:
        opts["driver"] = driver
    return opts


def export_to_jdbc(
    bronze: DataFrame,
    table: str,
    url: str = DERBY_URL,
    driver: str | None = DERBY_DRIVER,
    batch_size: int = INSERT_BATCH,
    num_partitions: int | None = None,
) -> int:
    """Empty the relational ``table`` (keeping its definition) and insert every row once, in
    batches of ``batch_size``. Returns the loaded row count, observed on the write."""
    obs = Observation("jdbc_export")
    df = bronze.select(*BRONZE_COLUMNS)
    if num_partitions:
        df = df.repartition(num_partitions)
    counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    (
        counted.write.format("jdbc")
        .options(**jdbc_options(url, driver))
        .option("dbtable", table)
        .option("batchsize", batch_size)
        .option("truncate", "true")
        .option("isolationLevel", "READ_COMMITTED")
        .mode("overwrite")
        .save()
    )
    return int(obs.get["rows"])


def balanced_ranges(values: DataFrame, column: str, n: int) -> list[str]:
    """At most ``n`` SQL conditions on a numeric column that share out its rows evenly, each row once.

    The cuts are measured quantiles, so a few extreme values don't leave most rows to one range. Rows where
    the column is null are in the first. Only rows with one and the same value can't be parted.
    """
    shares = [i / n for i in range(1, n)]
    cuts = sorted(set(values.select(F.col(column).cast("double").alias("v")).approxQuantile("v", shares, 1 / (8 * n)))) if shares else []
    name, texts = f'"{column}"', [f"{cut:.17e}" for cut in cuts]
    if not texts:
        return ["1 = 1"]
    between = [f"{name} >= {low} AND {name} < {high}" for low, high in zip(texts, texts[1:])]
    return [f"{name} < {texts[0]} OR {name} IS NULL", *between, f"{name} >= {texts[-1]}"]


def read_jdbc_query(
    spark: SparkSession,
    query: str,
    url: str = DERBY_URL,
    driver: str | None = DERBY_DRIVER,
    split_by: str | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """The result of a SQL query against a relational database, as a DataFrame.

    With ``split_by``, a numeric column of the result, that column is read first, and then the whole
    result over ``num_partitions`` connections in ranges of about equal row counts.
    """
    options = {**jdbc_options(url, driver), "preferTimestampNTZ": "true"}
    if not split_by:
        return spark.read.format("jdbc").options(**options, query=query).load()
    values = spark.read.format("jdbc").options(**options, query=f'SELECT "{split_by}" FROM ({query}) batch').load()
    return spark.read.jdbc(url, f"({query}) batch", predicates=balanced_ranges(values, split_by, num_partitions), properties=options)


def as_bronze(df: DataFrame) -> DataFrame:
    """Rows read back from a relational copy, cast to the Bronze types (names matched exactly or
    upper-cased, as databases report them)."""
    upper = {c.upper(): c for c in df.columns}
    cols = []
    for f in BRONZE_SCHEMA.fields:
        src = f.name if f.name in df.columns else upper[f.name.upper()]
        cols.append(F.col(src).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def copy_name(job: str, tables_dir: str) -> str:
    """Name of the relational table that holds ``job``'s copy of one input."""
    return f"{job}_{scope_tag(tables_dir)}"


def jdbc_bronze_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy Bronze into a relational table (truncate, then batched inserts); return it read back."""
    table = copy_name("bronze_export", tables_dir)
    # NaN is not a value in most databases; it is exported as null.
    n = export_to_jdbc(read_bronze(spark, tables_dir), table)
    log.info("exported %d rows", n)
    return as_bronze(read_jdbc_query(spark, f"SELECT * FROM {table}", split_by="Time"))


def jdbc_parallel_query(spark: SparkSession, tables_dir: str, connections: int = 8) -> DataFrame:
    """Every row that a SQL query returns from a relational copy of Bronze, read over several connections."""
    table = copy_name("bronze_query", tables_dir)
    export_to_jdbc(read_bronze(spark, tables_dir), table)
    return as_bronze(read_jdbc_query(spark, f"SELECT * FROM {table}", split_by="Time", num_partitions=connections))


def jdbc_source_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 35 raw checks on a batch read by a SQL query from a relational copy of Bronze."""
    table = copy_name("bronze_source", tables_dir)
    export_to_jdbc(read_bronze(spark, tables_dir), table)
    batch = as_bronze(read_jdbc_query(spark, f"SELECT * FROM {table}", split_by="Time"))
    return quality.raw_suite(normalize_nan(batch))


def binary_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed data lines whose label is not exactly 0 or 1 (null counts), read before labels are
    narrowed to whole numbers, so that 0.6 is seen as it was delivered."""
    checks = landed.line_checks(landed.bound_lines(read_table(spark, tables_dir, "landed_lines")))
    return checks.agg(F.count_if("bad_label").alias("bad_labels"), F.count(F.lit(1)).alias("rows"))


def required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed delivery, the required columns its header lacks (a load stops on any)."""
    files = read_table(spark, tables_dir, "landed_files")
    lines = read_table(spark, tables_dir, "landed_lines")
    audit = landed.load_file_audit(files, lines)
    return audit.select("delivery_id", "file_name", "missing_columns").filter(F.size("missing_columns") > 0)


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a full-refresh load of the folder's deliveries read, rejected and loaded."""
    files = read_table(spark, tables_dir, "landed_files")
    lines = read_table(spark, tables_dir, "landed_lines")
    wh = job_warehouse(spark, "load_audit", tables_dir)
    rep = load_landed(files, lines, wh, latest_delivery_time(files))
    return spark.createDataFrame(
        [(rep.rows_read, rep.columns, rep.rows_loaded, rep.rejected_count, rep.fraud_rate_pct)],
        "rows_read long, columns int, rows_loaded long, rejected_deliveries int, fraud_rate_pct double",
    )
