"""The chance that open slips are paid, on made-up slips with known chances and on hand-worked ones."""

import datetime as dt
import random
from decimal import Decimal as D

import pytest

from quorum.plans import collection
from quorum.sources.schemas import DEBT_SLIPS, FIRMS, PAYMENTS, PROFESSIONALS

START, AS_OF = dt.date(2020, 1, 1), dt.date(2022, 1, 1)


def tables(spark, slips, payments):
    lines = [(n, s, issued, ledger, reg, 7, 1, 3, issued, amount) for n, (s, reg, issued, ledger, amount) in enumerate(slips)]
    received = [(s, "h03", dt.datetime.combine(paid, dt.time()), D(100), None, dt.datetime.combine(known, dt.time())) for s, paid, known in payments]
    return (spark.createDataFrame(lines, DEBT_SLIPS), spark.createDataFrame(received, PAYMENTS),
            spark.createDataFrame([("P1", "x", 1, 1, 1, "O", None)], PROFESSIONALS), spark.createDataFrame([("F1", "z", 1, 1, "O", None)], FIRMS))


@pytest.fixture(scope="module")
def random_slips():
    """Made-up slips: each month, ledger a02 pays with a chance of 0.3 and ledger a01 with 0.03."""
    draw = random.Random(5)
    slips, payments = [], []
    for i in range(6000):
        ledger, chance = (("a01", 0.03), ("a02", 0.3))[i % 2]
        issued = START + dt.timedelta(days=draw.randrange(720))
        slips.append((f"S{i}", f"Q{i}", issued, ledger, D(100)))
        month = next((m for m in range(40) if draw.random() < chance), None)
        if month is not None:
            paid = issued + dt.timedelta(days=30 * month + draw.randrange(30))
            payments.append((f"s{i} ", paid, paid))
    return slips, payments


def test_chances_are_those_of_the_ledger(spark, random_slips):
    found = collection.slip_payment_risk(*tables(spark, *random_slips), as_of=AS_OF, months=6)
    mean = {r["ledger"]: r["p"] for r in found.groupBy("ledger").agg({"probability": "avg"}).toDF("ledger", "p").collect()}
    assert mean["a01"] == pytest.approx(1 - 0.97**6, abs=0.04)
    assert mean["a02"] == pytest.approx(1 - 0.7**6, abs=0.05)


def test_earlier_chances_agree_with_later_payments(spark, random_slips):
    found = collection.slip_payment_backtest(*tables(spark, *random_slips), as_of=AS_OF, months=6).collect()
    assert max(r["predicted"] for r in found) > 0.7 and min(r["predicted"] for r in found) < 0.25
    for row in found:
        if row["slips"] >= 200:
            assert row["paid"] == pytest.approx(row["predicted"], abs=0.08)


def test_every_open_slip_is_scored_once_from_what_was_known(spark):
    day = dt.date(2021, 5, 1)
    slips = [("A", "P1", day, "a01", D(10)), ("a ", "P1", day, "a01", D(5)), ("B", "f1 ", day, "a02", D(7)), ("C", None, None, "zz", None),
             ("D", "F1", day, "a02", D(1)), ("E", "F1", AS_OF, "a02", D(1)), (" ", "F1", day, "a02", D(1)), (None, "F1", day, "a02", D(1))]
    payments = [("B", day, day), ("D", day, AS_OF)]  # the payment of D was recorded too late, E is issued later
    found = {r["slip_no"]: r for r in collection.slip_payment_risk(*tables(spark, slips, payments), as_of=AS_OF.isoformat()).collect()}
    assert set(found) == {"A", "C", "D"}
    assert all(0 <= r["probability"] <= 1 for r in found.values())
    assert found["A"]["amount"] == D(15) and found["C"]["amount"] == 0
    assert found["A"]["expected"] == pytest.approx(15 * found["A"]["probability"])


def test_without_slips_or_payments(spark):
    assert collection.slip_payment_risk(*tables(spark, [], [])).collect() == []
    assert collection.slip_payment_backtest(*tables(spark, [], [])).collect() == []
    unpaid = collection.slip_payment_risk(*tables(spark, [("A", "P1", START, "a01", D(10))], [])).collect()
    assert [r["slip_no"] for r in unpaid] == ["A"] and 0 <= unpaid[0]["probability"] <= 1


def test_history_counts_slips_of_earlier_quarters(spark):
    # made-up debtor: two slips in January, one of them paid in February, one slip in May
    slips = [("A", "P1", dt.date(2021, 1, 5), "a01", D(1)), ("B", "P1", dt.date(2021, 1, 9), "a01", D(1)), ("C", "P1", dt.date(2021, 5, 9), "a01", D(1))]
    paid = dt.date(2021, 2, 1)
    found = collection.issued_slips(*tables(spark, slips, [("A", paid, paid)]), AS_OF)
    assert {r["slip_no"]: (r["history"], r["membership"]) for r in found.collect()} == {"A": (0, 2), "B": (0, 2), "C": (3, 2)}  # (1 + 1) of (2 + 3)
