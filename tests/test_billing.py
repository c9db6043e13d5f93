"""Hand-worked cases for slips, debts, forecasts and case histories, on small made-up tables."""

import datetime as dt
from decimal import Decimal as D

from quorum.plans import billing, caseflow
from quorum.sources.schemas import (CASE_MOVEMENTS, CASES, DEBIT_CODES, DEBT_SLIPS, DEBTS, FIRMS, PAYMENTS,
                                    PROFESSIONALS)

PAST, SOON = dt.date(2021, 5, 10), dt.date(2021, 7, 20)
AS_OF = dt.date(2021, 7, 1)


def debts(spark, *rows):
    # (reg_no, installment_no, due_on, amount)
    return spark.createDataFrame([("a01", r, 7, i, 3, d, a, None, None) for r, i, d, a in rows], DEBTS)


def slips(spark, *rows):
    # (slip_no, reg_no, installment_no, due_on, amount)
    return spark.createDataFrame([(n, s, None, "a01", r, 7, i, 3, d, a) for n, (s, r, i, d, a) in enumerate(rows)], DEBT_SLIPS)


def payments(spark, *rows):
    # (slip_no, source, paid_on, amount, reg_no, recorded_at)
    return spark.createDataFrame(list(rows), PAYMENTS)


def paid(slip, amount, source="h03", reg_no=None, day=dt.datetime(2021, 5, 9), known=dt.datetime(2021, 5, 12)):
    return slip, source, day, amount, reg_no, known


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_slips_are_compared_by_their_totals(spark):
    billed = slips(spark, ("A", "1", 1, PAST, D(10)), ("a ", "1", 2, PAST, D(5)), ("B", "1", 3, PAST, D(9)),
                   ("C", "2", 1, PAST, None), ("  ", "2", 2, PAST, D(3)), ("E", "2", 3, PAST, D(1)))
    received = payments(spark, paid("A", D(15)), paid("a ", D(15)), paid("B", D(8)), paid("E", D(2)), paid("F", None),
                        paid("B", D(1), "h05"), paid(None, D(4)), paid("F", None, day=None))
    assert rows(billing.slip_reconciliation(billed, received)) == [
        ("A", D(15), D(15), "settled"), ("B", D(9), D(8), "short"), ("C", D(0), None, "open"),
        ("E", D(1), D(2), "over"), ("F", None, D(0), "unbilled")]


def test_a_debt_takes_the_best_status_of_its_slips(spark):
    owed = debts(spark, ("1", 1, PAST, D(10)), ("1", 1, PAST, D(10)), ("1", 2, PAST, D(7)), (None, 1, None, None), ("3", 1, PAST, D(2)), ("4", 1, PAST, D(1)))
    billed = slips(spark, ("A", "1 ", 1, PAST, D(10)), ("B", "1", 1, PAST, D(11)), ("C", "1", 2, PAST, D(7)), (None, None, 1, None, D(1)), ("D", "4", 1, PAST, D(1)))
    received = payments(spark, paid("A", D(10)), paid("C", D(3)))
    assert rows(billing.receivables_reconciliation(owed, billed, received)) == [
        ("a01", 2021, "paid", 2, D(20)), ("a01", 2021, "part_paid", 1, D(7)), ("a01", 2021, "unbilled", 1, D(2)),
        ("a01", 2021, "unpaid", 1, D(1)), ("a01", None, "unpaid", 1, D(0))]


def test_forecast_scales_instalments_by_the_share_paid_in_time(spark):
    owed = debts(spark, ("1", 1, PAST, D(30)), ("1", 2, PAST, D(10)), ("1", 3, SOON, D(100)), ("2", 0, SOON, D(9)), ("2", 1, AS_OF, None))
    billed = slips(spark, ("A", "1", 1, PAST, D(30)), ("B", "1", 2, PAST, D(10)))
    received = payments(spark, paid("A", D(30)), paid("B", D(10), day=dt.datetime(2021, 7, 1)))
    codes = spark.createDataFrame([(7, "x", "S"), (7, "y", "S")], DEBIT_CODES)
    found = billing.receipts_forecast(owed, codes, billed, received, as_of=AS_OF)
    assert rows(found) == [("a01", dt.date(2021, 7, 1), D(200), 0.75, 150.0)]
    alone = billing.receipts_forecast(owed.where("due_on > '2021-07-01'"), codes, billed, received, as_of=AS_OF)
    assert rows(alone) == [("a01", dt.date(2021, 7, 1), D(200), None, None)]
    later = billing.receipts_forecast(owed, codes, billed, received, since="2021-07-15", as_of=AS_OF)
    assert rows(later) == [("a01", dt.date(2021, 7, 1), D(200), None, None)]
    before = billing.receipts_forecast(owed, codes, billed, received, since="2021-07-15", as_of="2021-05-01")
    assert rows(before) == [("a01", dt.date(2021, 5, 1), D(80), None, None), ("a01", dt.date(2021, 7, 1), D(200), None, None)]


def test_accounts_hold_every_registrant_once(spark):
    people = spark.createDataFrame([("p1", "x", 6, 1, 1, "O", None), ("P1 ", "x", 1, 1, 1, "O", None), ("P2", "y", 1, 1, 1, None, None)], PROFESSIONALS)
    firms = spark.createDataFrame([("F1", "z", 1, 1, "S", None)], FIRMS)
    owed = debts(spark, ("P1", 0, PAST, D(5)), ("P1", 0, PAST, D(5)), ("p1", 0, SOON, None), (None, 0, PAST, D(8)), ("Q", 0, PAST, D(8)))
    received = payments(spark, paid("A", D(3), reg_no="P1"), paid("A ", D(3), reg_no="p1 "), paid("A", D(3), reg_no="F1"), paid("", D(9), reg_no="P1"))
    day = dt.date(2021, 5, 9)
    assert rows(billing.registrant_accounts(people, firms, owed, received, as_of=AS_OF)) == [
        ("firm", "F1", False, 0, D(0), D(0), 1, D(3), day), ("professional", "P1", True, 3, D(10), D(10), 1, D(3), day),
        ("professional", "P2", False, 0, D(0), D(0), 0, D(0), None)]


def test_restatements_count_a_payment_when_it_was_first_recorded(spark):
    june = dt.datetime(2021, 6, 2)
    received = payments(spark, paid("A", D(3)), paid("A", D(3), known=june), paid("B", D(4), known=june), paid("C", None, known=june))
    may = dt.date(2021, 5, 1)
    assert rows(billing.revenue_restatements(received)) == [(may, may, 1, D(3), D(3)), (may, dt.date(2021, 6, 1), 2, D(4), D(7))]


def history(spark):
    at = lambda month, day=1: dt.datetime(2021, month, day, 12)
    cases = spark.createDataFrame([(1, 3005, at(1), "adm ", 7, 3001, None), (2, 3005, at(1), "ADM", 1, 3001, None), (3, 3005, at(2), "ADM", 1, 3001, None),
                                   (4, 3005, at(1), "X", 1, 3001, None), (5, 3005, None, "ADM", 1, 3001, None)], CASES)
    # Case 1 is closed twice, reopened and closed again; case 2 stays reopened; case 3 only has ignored movements.
    moves = [(1, 1, at(1), 3001), (2, 1, at(2), 3010), (3, 1, at(2, 5), 3999), (4, 1, at(3), None), (5, 1, at(3), 3040), (6, 1, at(4), 3999),
             (7, 2, at(2), 3010), (8, 2, at(4), 3035), (9, 3, None, 3010), (10, 3, at(1), 3010), (11, 4, at(2), 3010), (12, 5, at(2), 3010), (13, 9, at(2), 3010)]
    return cases, spark.createDataFrame([(*m, 1) for m in moves], CASE_MOVEMENTS)


def test_resolution_counts_from_entry_to_the_closing_that_held(spark):
    subject = "ALTERAÇÃO DE REGISTRO (NOME) - PF"
    assert rows(caseflow.case_resolution_time(*history(spark))) == [(subject, 2021, 3, 1, 59.0, 59.0)]


def test_backlog_follows_closings_and_reopenings(spark):
    found = [tuple(r)[1:] for r in caseflow.case_backlog_by_month(*history(spark)).orderBy("month").collect()]
    assert found == [(dt.date(2021, 1, 1), 2, 0, 0, 2), (dt.date(2021, 2, 1), 1, 2, 0, 1), (dt.date(2021, 3, 1), 0, 1, 1, 1), (dt.date(2021, 4, 1), 0, 0, 1, 2)]
