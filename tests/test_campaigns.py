"""Billing and court runs, slip balances, the collection curve and slip announcements, on small made-up tables."""

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest

from compare import compare, duck
from quorum.plans import campaigns, caseflow, slips
from quorum.sources.schemas import CASE_MOVEMENTS, CASES, DEBT_SLIPS, DEBTS, PAYMENTS
from quorum.streaming import slips as slip_streams

DUE, DAY = dt.date(2020, 2, 29), dt.date(2021, 7, 1)


def debts(spark, *rows):
    # (reg_no, debit_code, due_on, amount, enforced_on)
    return spark.createDataFrame([("a01", r, c, 0, 0, d, a, e, None) for r, c, d, a, e in rows], DEBTS)


def bills(spark, *rows):
    # (slip_no, reg_no, debit_code, due_on, amount, issued_on)
    return spark.createDataFrame([(n, s, i, "a01", r, c, 0, 0, d, a) for n, (s, r, c, d, a, i) in enumerate(rows)], DEBT_SLIPS)


def payments(spark, *rows):
    # (slip_no, amount, paid_on, recorded_at)
    return spark.createDataFrame([(s, "h03", p, a, None, k) for s, a, p, k in rows], PAYMENTS)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def at(month, day=1, year=2021):
    return dt.datetime(year, month, day)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_billed_totals_match_reference_sql(spark, data_root, folder):
    found = campaigns.run_billing_run(spark, f"{data_root}/{folder}")
    assert found.select("slip_no").distinct().count() == found.count()
    ok, message = compare(found.select("reg_no", "debt_count", "total"), duck(f"{data_root}/{folder}"), campaigns.BILLED_TOTALS_SQL)
    assert ok, message


def test_money_covers_the_oldest_lines_first(spark, monkeypatch):
    monkeypatch.setattr(slips, "ID_RUN", 2)
    later = dt.date(2020, 5, 1)
    billed = bills(spark, ("A", "P1", 1, None, D(9), None), ("a ", "P1", 1, later, D(5), None), ("A", "P1", 1, DUE, D(4), None), ("A", "P1", 1, DUE, None, None),
                   ("A", "P1", 1, DUE, D(-3), None), (" ", "P1", 1, DUE, D(2), None), (None, "P1", 1, DUE, D(2), None), ("B", "P1", 1, DUE, D(2), None), ("C", "P1", 1, DUE, D(2), None))
    received = payments(spark, ("A", D(10), at(1), at(1)), ("A", D(10), at(1), at(2)), ("B", D(-1), at(1), at(1)), (" ", D(5), at(1), at(1)))
    found = {r["line_id"]: (r["applied"], r["still_open"]) for r in slips.billed_debt_balances(billed, received).collect()}
    assert found == {0: (D(1), D(8)), 1: (D(5), D(0)), 2: (D(4), D(0)), 3: (D(0), None), 4: (D(0), D(-3)), 5: (D(0), D(2)), 6: (D(0), D(2)), 7: (D(0), D(2)), 8: (D(0), D(2))}


def test_curve_has_every_month_up_to_the_day(spark):
    billed = bills(spark, ("A", "P1", 1, DUE, D(8), dt.date(2021, 5, 20)), ("A", "P1", 2, DUE, D(2), dt.date(2021, 6, 2)), ("B", "P1", 1, DUE, None, dt.date(2021, 6, 30)),
                   ("C", "P1", 1, DUE, D(2), None), ("D", "P1", 1, DUE, D(2), dt.date(2021, 7, 2)))
    received = payments(spark, ("A", D(4), at(4), at(4)), ("A", D(1), at(7), at(7)), ("A", D(5), at(7, 2), at(7, 2)), ("C", D(2), at(6), at(6)), ("B", D(3), at(6), at(6)))
    may, june = dt.date(2021, 5, 1), dt.date(2021, 6, 1)
    assert rows(slips.slip_collection_curve(billed, received, DAY)) == [
        (may, 0, D(10), D(4), D(4), 0.4), (may, 1, D(10), D(0), D(4), 0.4), (may, 2, D(10), D(1), D(5), 0.5),
        (june, 0, D(0), D(3), D(3), None), (june, 1, D(0), D(0), D(3), None)]


def test_a_stay_lasts_until_the_case_moves_elsewhere(spark):
    cases = spark.createDataFrame([(1, 3005, at(1), "ADM", 7, 3001, None), (2, 3005, at(1), "adm ", 7, 3001, None), (3, 3005, at(1), "FIS", 7, 3001, None)], CASES)
    # (movement_id, case_id, moved_at, state_code, location_code); case 1 returns after it was closed.
    moves = [(1, 1, at(1), None, None), (2, 1, at(1, 3), None, None), (3, 1, at(1, 5), 3001, 7), (4, 1, at(1, 9), 3010, 7), (5, 1, at(2), 3001, 7),
             (6, 2, at(1, 2), 3001, 7), (7, 2, at(1, 12), 3001, 8), (8, 2, None, 3001, 9), (9, 3, at(1), 3001, 7)]
    assert rows(caseflow.case_waiting_times(cases, spark.createDataFrame(moves, CASE_MOVEMENTS))) == [
        (7, 3001, 2, 7.0, 7.0, 1, dt.date(2021, 2, 1)), (8, 3001, 0, None, None, 1, dt.date(2021, 1, 12)), (None, None, 1, 4.0, 4.0, 0, None)]


def test_a_slip_is_announced_once_when_it_is_covered(spark):
    work = tempfile.mkdtemp(prefix="run-")
    billed = bills(spark, ("A", "P1", 1, DUE, D(10), DUE), ("B", "P1", 1, DUE, D(10), DUE), ("C", "P1", 1, DUE, D(0), DUE), ("D", "P1", 1, DUE, D(5), DUE))
    # B is overpaid and reversed at one moment, so it is covered later; copies of a payment count once.
    pieces = [[("A", D(6), at(1), at(1)), ("B", D(10), at(1), at(1)), ("B", D(-1), at(1), at(1)), ("C", D(5), at(1), at(1)), ("D", D(5), at(1), at(2)), ("D", None, at(1), at(1))],
              [("a ", D(6), at(1), at(3)), ("D", D(-5), at(3), at(3)), ("A", D(4), at(1), at(4)), ("A", D(4), at(1), at(3, 5))],
              [("A", D(-9), at(5), at(5)), ("A", D(9), at(6), at(6)), ("D", D(9), at(6), at(6)), ("B", D(1), None, at(6))]]
    expected = [[("D", at(2))], [("A", at(3, 5)), ("D", at(2))], [("A", at(3, 5)), ("B", at(6)), ("D", at(2))]]
    for i, (piece, known) in enumerate(zip(pieces, expected)):
        payments(spark, *piece).write.parquet(f"{work}/source/piece_{i}")
        slip_streams.start_slip_paid_stream(spark, billed, f"{work}/source/*", f"{work}/store", f"{work}/checkpoint").awaitTermination()
        assert rows(slip_streams.slips_paid_table(spark, f"{work}/store").select("slip_no", "covered_at")) == known


def test_slips_are_announced_without_python_per_slip(spark):
    work = tempfile.mkdtemp(prefix="run-")
    payments(spark, ("A", D(10), at(1), at(1))).write.parquet(f"{work}/source/piece")
    billed = bills(spark, ("A", "P1", 1, DUE, D(10), DUE))
    query = slip_streams.start_slip_paid_stream(spark, billed, f"{work}/source/*", f"{work}/store", f"{work}/checkpoint")
    query.awaitTermination()
    assert rows(slip_streams.slips_paid_table(spark, f"{work}/store")) == [("A", D(10), at(1))]
    assert "Pandas" not in query._jsq.explainInternal(False)
