"""Diagnostics by load on small made-up loads."""

from pyspark.sql import functions as F

from cardwatch.operators import loads
from cardwatch.schema import BRONZE_SCHEMA


def test_late_rows_of_one_load_stay_in_many_tasks(spark):
    values = [F.lit(None).cast(f.dataType).alias(f.name) for f in BRONZE_SCHEMA.fields if f.name not in ("Time", "ingested_at")]
    day = F.when(F.col("id") == 0, "2026-05-12").otherwise("2026-05-13").cast("timestamp_ntz").alias("ingested_at")
    time = F.when(F.col("id") == 0, 1000).otherwise(F.col("id")).cast("double").alias("Time")
    raw = spark.range(0, 400, 1, 8).select(time, day, *values).select(*BRONZE_SCHEMA.names)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the loads were large
    try:
        late = loads.late_rows(raw).select("Time", "watermark", "lag_seconds", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted((r.Time, r.watermark, r.lag_seconds) for r in late) == [(float(i), 1000.0, 1000.0 - i) for i in range(1, 400)]
    assert len({r.task for r in late}) == 8
