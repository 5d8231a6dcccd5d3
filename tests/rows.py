"""Small Bronze inputs built by the tests; every value is made up for the test."""

from __future__ import annotations

import datetime as dt

from cardwatch.schema import BRONZE_SCHEMA, COMPONENTS

LOAD = dt.datetime(2026, 5, 12, 2, 15)


def bronze_rows(spark, rows, components=None, ingested_at=LOAD):
    """Bronze DataFrame from (Time, Amount, Class) triples; components default to 0.0."""
    data = []
    for i, (t, a, c) in enumerate(rows):
        comps = components[i] if components else [0.0] * len(COMPONENTS)
        data.append((t, *comps, a, c, ingested_at))
    return spark.createDataFrame(data, BRONZE_SCHEMA)
