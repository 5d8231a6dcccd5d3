"""Card features kept from a stream against plain Python. All rows are made up for the test."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from cardwatch.operators import cards
from cardwatch.schema import KEYED_SCHEMA
from cardwatch.streaming import card_features, sources

LOAD = dt.datetime(2026, 5, 12, 2, 15)


def transactions(n=600, seed=3):
    rng = random.Random(seed)
    times = [None, float("nan"), -3600.0, 0.0, 0.25, 3600.0]
    return [
        (
            i,
            rng.choice([7, 7, 7, 1, 2, 3, -4, None]),
            rng.choice([7, 7, 11, 12, 13, None]),
            rng.choice([*times, float(rng.randrange(-4000, 9000)), float(rng.randrange(5000, 9000))]),
            rng.choice([None, float("nan"), -1.5, 0.005, 12.345, 99.99]),
            rng.choice([0, 1, 2, None]),
            LOAD,
        )
        for i in range(n)
    ]


def expected(rows):
    out = {}
    known = [r for r in rows if r[1] is not None and r[3] is not None and r[3] == r[3]]
    for card in {r[1] for r in known}:
        own = [r for r in known if r[1] == card]
        last = max(r[3] for r in own)
        amounts = [Decimal(repr(r[4])).quantize(Decimal("0.01"), ROUND_HALF_UP) for r in own if r[4] is not None and r[4] == r[4]]
        mean = (sum(amounts) / len(amounts)).quantize(Decimal("0.01"), ROUND_HALF_UP) if amounts else None
        out[card] = (len(own), last, sum(last - 3600 < r[3] for r in own), mean, len({r[2] for r in own} - {None}))
    return out


def found(df):
    return {r.card_id: tuple(r)[1:] for r in df.collect()}


def test_stream_equals_brute_force_through_restarts_and_merges(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(card_features, "MERGE_EVERY", 2)
    rows = transactions()
    arrivals, state = str(tmp_path / "arrivals"), str(tmp_path / "features")
    for start in range(0, 600, 200):  # the query stops after each part and starts again
        for part in range(start, start + 200, 50):
            spark.createDataFrame(rows[part : part + 50], KEYED_SCHEMA).coalesce(1).write.mode("append").parquet(arrivals)
        card_features.start(sources.keyed_stream(spark, arrivals), state, str(tmp_path / "checkpoint")).awaitTermination()
        assert found(card_features.features(spark, state)) == expected(rows[: start + 200])
    assert len(list((tmp_path / "features").glob("slot=*"))) == 6  # 12 batches took turns


def test_replayed_batch_counts_once(spark, tmp_path):
    rows, path = transactions(80), str(tmp_path / "features")
    assert card_features.features(spark, path).isEmpty()
    for batch_id, part in [(0, rows[:40]), (1, rows[40:]), (1, rows[40:])]:
        card_features.process_batch(path, spark.createDataFrame(part, KEYED_SCHEMA), batch_id)
    assert found(card_features.features(spark, path)) == expected(rows)


def test_features_are_the_history_of_a_next_payment(spark):
    rows = [r for r in transactions() if r[3] is None or r[3] == r[3]]
    txns = spark.createDataFrame([tuple(None if v != v else v for v in r) for r in rows], KEYED_SCHEMA)
    now = card_features.features_from(card_features.batch_pieces(txns))
    coming = now.selectExpr("-card_id - 100 AS txn_id", "card_id", "7L AS merchant_id", "last_time + 1 AS Time", "1D AS Amount", "0S AS Class", "TIMESTAMP_NTZ'2026-05-13' AS ingested_at")
    history = cards.card_history(txns.unionByName(coming)).filter("txn_id < 0")
    same = ["card_id", "prior_txns", "prior_avg_amount", "prior_merchants"]
    assert {tuple(r) for r in history.select(*same).collect()} == {tuple(r) for r in now.select("card_id", "txns", "avg_amount", "merchants").collect()}
