"""Hand-worked cases for the validation and debtor reports, on small made-up tables."""

import datetime as dt
from decimal import Decimal as D

from quorum.plans import indicators, receivables, validation
from quorum.sources.schemas import ADDRESSES, CASES, DEBIT_CODES, DEBTS, FIRMS, PAYMENTS, PROFESSIONALS

DAY, OLD = dt.datetime(2021, 3, 4, 23), dt.datetime(2019, 12, 31)


def payments(spark, *rows):
    # (slip_no, source, paid_on, amount, reg_no, days until recorded)
    return spark.createDataFrame([(s, o, p, a, r, (p or DAY) + dt.timedelta(days=n)) for s, o, p, a, r, n in rows], PAYMENTS)


def people(spark, *rows):
    # (reg_no, status, record type)
    return spark.createDataFrame([(r, "x", s, 1, 1, t, None) for r, s, t in rows], PROFESSIONALS)


def addresses(spark, *rows):
    # (kind, reg_no, district)
    return spark.createDataFrame([(k, r, d, "SIM", "sim ", "x", "x") for k, r, d in rows], ADDRESSES)


def debts(spark, *rows):
    # (reg_no, installment_no, due_on, amount)
    return spark.createDataFrame([("a01", r, 7, i, i, d, a, None, None) for r, i, d, a in rows], DEBTS)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_each_filter_accounts_for_its_rows(spark):
    p = payments(spark, ("A", "h03", DAY, D(5), None, 0), ("a ", "h03", DAY, D(5), None, 0), ("A", "h03", None, D(1), None, 0), ("A", "h03", OLD, D(2), None, 0),
                 (" ", "h03", DAY, None, None, 0), ("N", "h05", DAY, D(1), None, 0), ("N", "h05", DAY, None, None, 0))
    assert rows(validation.payment_filter_summary(p)) == [
        ("h03", "before_since", 1, D(2)), ("h03", "blank_slip", 1, D(0)), ("h03", "kept", 1, D(5)), ("h03", "no_date", 1, D(1)),
        ("h03", "repeat", 1, D(5)), ("h05", "small_notice", 2, D(1))]


def test_payments_of_two_sources(spark):
    p = payments(spark, ("A", "h04", OLD, D(5), None, 0), ("a ", "h03", OLD, D(5), None, 0), ("A", "h03", OLD, D(5), None, 0), ("A", "h05", OLD, D(6), None, 0),
                 ("B", "h03", None, None, None, 0), ("B", "h05", None, None, None, 0), ("", "h03", OLD, D(1), None, 0), ("", "h04", OLD, D(1), None, 0))
    assert rows(validation.cross_source_duplicate_payments(p)) == [("A", OLD, D(5), "h03,h04", 3), ("B", None, None, "h03,h05", 2)]


def test_lateness_counts_midnights(spark):
    p = payments(spark, ("A", "h03", DAY, D(5), None, 14), ("A", "h03", DAY, D(5), None, 15), (None, "h03", DAY, None, None, 0), ("A", "h03", None, D(5), None, 99))
    assert rows(validation.late_payment_arrivals(p)) == [("h03", dt.date(2021, 3, 1), 3, 1, 15)]


def test_orphans_are_sought_within_their_kind(spark):
    a = addresses(spark, ("professional", "p1 ", "1"), ("firm", "P1", "1"), ("firm", "p1", "1"), ("professional", None, "1"), ("firm", "F1", "1"))
    firms = spark.createDataFrame([("F1", "x", 1, 1, "O", None)], FIRMS)
    assert rows(validation.orphan_addresses(a, people(spark, ("P1", 1, "O")), firms)) == [("firm", "P1", 2), ("professional", None, 1)]


def test_unknown_codes_keep_their_text(spark):
    firms = spark.createDataFrame([("F1", "x", 1, 9999, "O", None)], FIRMS)
    cases = spark.createDataFrame([(1, None, None, "ADM", 7, 3001, None), (2, 3001, None, "ADM", 7, 3001, None)], CASES)
    found = validation.unknown_code_counts(people(spark, ("P1", 1, "O"), ("P2", 9999, "O")), firms, cases, addresses(spark, ("firm", "F1", " x9"), ("firm", "F1", " x9")))
    assert rows(found) == [("case_subject", None, 1), ("district", " x9", 2), ("firm_type", "9999", 1), ("professional_status", "9999", 1)]


def test_instalments_are_overdue_from_the_day_after(spark):
    as_of = dt.date(2021, 7, 1)
    before = lambda days: as_of - dt.timedelta(days=days)
    d = debts(spark, ("1", 1, as_of, D(1)), ("1", 1, before(1), D(2)), ("1", 1, before(30), None), ("1", 1, before(31), D(4)), ("1", 1, before(366), D(8)), ("1", 0, before(9), D(99)), ("1", 1, None, D(99)))
    codes = spark.createDataFrame([(7, "x", "S")], DEBIT_CODES)
    assert rows(receivables.receivables_overdue_split(d, codes, as_of)) == [("a01", 4, D(14), 1, D(1))]
    assert rows(receivables.receivables_aging_buckets(d, codes, as_of)) == [
        ("a01", "1-30", 2, D(2)), ("a01", "31-90", 1, D(4)), ("a01", "over_365", 1, D(8)), ("a01", "upcoming", 1, D(1))]


def test_largest_debtors_rank_ties_by_number(spark):
    d = debts(spark, ("b", 0, None, D(5)), ("a ", 1, None, D(2)), ("A", 0, None, D(3)), ("c", 0, None, D(1)), (None, 0, None, D(99)))
    assert rows(receivables.top_debtors(d, top=2)) == [("a01", 1, "A", 2, D(5)), ("a01", 2, "B", 1, D(5))]


def test_debtors_per_district(spark):
    p = people(spark, ("P1", 1, "O"), ("p1 ", 1, "O"), ("P2", 1, "O"), ("P3", 6, "O"), ("P4", 1, "S"))
    a = addresses(spark, *[("professional", r, "x9") for r in ("P1", "P1", "P2", "P3", "P4")], ("firm", "P2", "x8"))
    d = debts(spark, ("p1", 0, None, D(1)), ("P1", 0, None, D(1)), ("P2", 1, None, D(1)), ("P3", 0, None, D(1)))
    assert rows(indicators.delinquency_by_district(p, a, d)) == [("x9", 2, 1, 50.0)]


def test_payers_count_once_a_year(spark):
    p = payments(spark, ("A", "h03", DAY, D(5), "p1", 0), ("B", "h03", DAY, D(5), "P1 ", 0), ("C", "h03", OLD, D(5), "P2", 0), ("D", "h03", DAY, D(5), "P3", 0), ("E", "h03", DAY, D(5), None, 0))
    no_firms = spark.createDataFrame([], FIRMS)
    found = rows(indicators.active_payer_rate_by_year(p, people(spark, ("P1", 1, "O"), ("P2", 1, "O"), ("P3", 6, "O")), no_firms))
    assert [r[2:] for r in found] == [(0, 0, 0.0), (2, 1, 50.0)]
