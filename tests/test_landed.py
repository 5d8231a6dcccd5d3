"""Landed CSV deliveries: parsing, acceptance, latest-delivery choice and merging.

All deliveries below are made up for the test.
"""

import datetime as dt

import pytest

from pyspark.sql import functions as F

from cardwatch.plans import loading
from cardwatch.plans.warehouse import Warehouse
from cardwatch.schema import COMPONENTS, REQUIRED_COLUMNS

HEADER = ",".join(REQUIRED_COLUMNS)


def row(t, amount, label, v=0.5):
    return ",".join([str(t), *[str(v)] * 28, str(amount), str(label)])


def deliveries(spark, spec):
    """spec: list of (delivery_id, file_name, delivered_at hour, [lines])."""
    files, lines = [], []
    for did, name, hour, body in spec:
        files.append((did, name, dt.datetime(2026, 5, 12, hour), sum(len(x) + 1 for x in body), "00"))
        lines += [(did, i + 1, text) for i, text in enumerate(body)]
    f = spark.createDataFrame(files, "delivery_id bigint, file_name string, delivered_at timestamp_ntz, n_bytes bigint, sha256 string")
    ln = spark.createDataFrame(lines, "delivery_id bigint, line_no int, line string")
    return f, ln


def reordered_header():
    cols = ["Amount", "Class", *reversed(REQUIRED_COLUMNS[:29])]
    return ",".join(cols), lambda t, a, c: ",".join([str(a), str(c), *["0.5"] * 28, str(t)])


def spec_all(spark):
    rh, rrow = reordered_header()
    quoted = ",".join(f'"{c}"' for c in REQUIRED_COLUMNS)
    return [
        (1, "f_plain.csv", 1, [HEADER, row(1, 10.5, 0), row(2, 20.0, 1), row(2, 20.0, 1)]),
        (2, "f_reordered.csv", 1, [rh, rrow(3, 5.0, 0)]),
        (3, "f_quoted.csv", 1, [quoted + "\r", row(4, 1.0, '"0"') + "\r", row(5, 2.0, "1.0") + "\r", ""]),
        (4, "f_na.csv", 1, [HEADER, row(6, "NA", 0), row(7, "", 0), row(8, "NaN", 1)]),
        (5, "f_missing.csv", 1, [HEADER.replace(",V28", ""), ",".join(["9", *["0"] * 27, "1", "0"])]),
        (6, "f_lower.csv", 1, [HEADER.replace("Amount", "amount"), row(10, 1.0, 0)]),
        (7, "f_extra.csv", 1, [HEADER + ",merchant_note", row(11, 1.0, 0) + ",a long note"]),
        (8, "f_fraction.csv", 1, [HEADER, row(12, 1.0, 0.6)]),
        (9, "f_text.csv", 1, [HEADER, row(13, '"12,50"', 0)]),
        (10, "f_header_only.csv", 1, [HEADER]),
        (11, "f_empty.csv", 1, []),
        (12, "f_plain.csv", 3, [HEADER, row(1, 10.5, 0), row(2, 21.0, 1), row(14, 1.0, 0)]),
        (13, "f_reordered.csv", 4, [HEADER, row(15, 1.0, 0.6)]),
    ]


def test_full_refresh_load_twice_leaves_one_copy_and_failures_keep_bronze(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), prefix="landtest_")
    files, lines = deliveries(spark, spec_all(spark))
    first = loading.load_landed(files, lines, wh, "2026-05-13 00:00:00")
    loading.load_landed(files, lines, wh, "2026-05-13 00:00:00")
    bronze = wh.table("raw", "transactions")
    assert bronze.count() == first.rows_loaded == 9
    assert {r.delivery_id for r in first.rejected.collect()} == {5, 6, 7, 8, 9, 11, 13}
    # A load whose write fails (an unreadable load time under ANSI casts) publishes nothing.
    with pytest.raises(Exception):
        loading.load_landed(files, lines, wh, "not a time")
    assert wh.table("raw", "transactions").count() == 9


def test_merge_is_independent_of_batching_and_order(spark, tmp_path):
    spec = spec_all(spark)
    files, lines = deliveries(spark, spec)
    one = Warehouse(spark, str(tmp_path / "one"), prefix="m1_")
    loading.merge_deliveries(one, files, lines)
    many = Warehouse(spark, str(tmp_path / "many"), prefix="m2_")
    for did in [12, 1, 13, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11]:
        bf = files.filter(F.col("delivery_id") == did)
        loading.merge_deliveries(many, bf, lines.join(bf.select("delivery_id"), "delivery_id", "left_semi"))
    loading.merge_deliveries(many, files, lines)
    a = loading.FileBronze(one).rows()
    b = loading.FileBronze(many).rows()
    assert a.count() == 9
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert {r["delivery_id"] for r in a.collect()} == {2, 3, 4, 12}
