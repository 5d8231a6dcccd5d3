"""Card and merchant measures against plain Python, with ties, nulls and one card and merchant that have
most rows. All rows are made up for the test."""

import random
from decimal import ROUND_HALF_UP, Decimal

import pytest

from cardwatch.operators import cards, skew
from cardwatch.operators.components import connected_components

SCHEMA = "txn_id long, card_id long, merchant_id long, Time double, Amount double, Class smallint"


def transactions(n=700, seed=1):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        card = rng.choice([7, 7, 7, 1, 2, 3, 4, 5, 6, None])
        merchant = rng.choice([7, 7, 7, 7, 11, 12, 13, 14, None])
        time = rng.choice([None, -3600.0, 0.0, 0.25, float(rng.randrange(0, 90) * 600), float(rng.randrange(-4000, 9000))])
        rows.append((i, card, merchant, time, rng.choice([None, -1.5, 0.005, 12.345, 99.99]), rng.choice([0, 0, 0, 1, 2, None])))
    return rows


@pytest.fixture(scope="module")
def rows():
    return transactions()


@pytest.fixture(scope="module")
def txns(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def money(x):
    return Decimal(repr(x)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def history(rows, row):
    """The expected features of one row."""
    _, card, merchant, time, _, _ = row
    if card is None or time is None:
        return (None,) * 5
    seen = [r for r in rows if r[1] == card and r[3] is not None and r[3] < time]
    amounts = [money(r[4]) for r in seen if r[4] is not None]
    merchants = {r[2] for r in seen} - {None}
    return (
        len(seen),
        time - max(r[3] for r in seen) if seen else None,
        (sum(amounts) / len(amounts)).quantize(Decimal("0.01"), ROUND_HALF_UP) if amounts else None,
        len(merchants),
        None if merchant is None else merchant not in merchants,
    )


def test_history_equals_brute_force(txns, rows):
    found = {r.txn_id: tuple(r)[3:] for r in cards.card_history(txns).collect()}
    assert found == {r[0]: history(rows, r) for r in rows}


def test_later_rows_never_change_the_history(spark, txns, rows):
    later = [(10_000 + i, r[1], r[2], 9e6 + i, r[4], r[5]) for i, r in enumerate(rows)]
    grown = cards.card_history(txns.union(spark.createDataFrame(later, SCHEMA))).filter("txn_id < 10000")
    assert grown.exceptAll(cards.card_history(txns)).isEmpty()


def test_velocity_equals_brute_force(txns, rows):
    def count(row, key):
        if row[key] is None or row[3] is None:
            return None
        return sum(r[key] == row[key] and r[3] is not None and row[3] - 3600 < r[3] <= row[3] for r in rows)

    found = {r.txn_id: (r.card_velocity_1h, r.merchant_velocity_1h) for r in cards.velocity(txns).collect()}
    assert found == {r[0]: (count(r, 1), count(r, 2)) for r in rows}


def test_rings_equal_brute_force(spark):
    rng = random.Random(2)
    links = [(rng.randrange(60), rng.randrange(40)) for _ in range(45)] + [(c, 500) for c in range(100, 140)] + [(3, 3), (3, 3)]
    rows = [(i, c, m, 0.0, 1.0, 1) for i, (c, m) in enumerate(links)]
    rows += [(900, 3, 500, 0.0, 1.0, 0), (901, None, 500, 0.0, 1.0, 1), (902, 3, None, 0.0, 1.0, 1)]
    ring = {("c", c): ("c", c) for c, _ in links} | {("m", m): ("m", m) for _, m in links}

    def top(x):
        while ring[x] != x:
            x = ring[x]
        return x

    for c, m in links:
        ring[top(("c", c))] = top(("m", m))
    want = set()
    for c in {c for c, _ in links}:
        own = [(a, b) for a, b in links if top(("c", a)) == top(("c", c))]
        want.add((c, min(a for a, _ in own), len({a for a, _ in own}), len({b for _, b in own}), len(own)))
    found = cards.fraud_rings(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_components_with_hot_nodes(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_ROWS", 20)
    monkeypatch.setattr(skew, "HOT_PART", 10)
    edges = [(0, i) for i in range(1, 300)] + [(299, 400), (401, 400), (500, 501), (502, 502)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(300)} | {400: 0, 401: 0, 500: 500, 501: 500}


def test_empty_table(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    for job in (cards.card_history, cards.velocity, cards.compromised_merchants, cards.cards_to_replace, cards.fraud_rings):
        assert job(nothing).isEmpty()
    assert [tuple(r)[1:] for r in cards.block_savings(nothing).collect()] == [(0, 0, 0, 0, 0, 0)] * 5
