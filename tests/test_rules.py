"""Hand-worked cases for the reporting rules, on small made-up tables with odd rows."""

import datetime as dt
from decimal import Decimal as D

import pytest

from quorum.plans import finance, indicators, observations, receivables, registry
from quorum.sources.schemas import ADDRESSES, CASES, DEBIT_CODES, DEBTS, FIRMS, OBSERVATIONS, PAYMENTS, \
    PROFESSIONALS, STUDENTS

T0 = dt.datetime(2020, 1, 1)
RECORDED = dt.datetime(2020, 1, 3)


def payments(spark, rows):
    # made-up payment lines: (slip_no, source, paid_on, amount)
    return spark.createDataFrame([(s, src, p, a, None, RECORDED) for s, src, p, a in rows], PAYMENTS)


def totals(df, key="paid_on", value="total"):
    return {r[key]: r[value] for r in df.collect()}


def test_repeats_count_once_per_source_but_twice_across_sources(spark):
    p = payments(spark, [("G1", "h03", T0, D("100")), ("G1", "h03", T0, D("100")), ("g1 ", "h03", T0, D("100")),
                         ("G1", "h04", T0, D("100")), ("G2", "h03", T0, D("100"))])
    assert totals(finance.daily_revenue(p)) == {T0: D("300")}


def test_blank_slips_and_early_dates_are_dropped(spark):
    p = payments(spark, [("", "h03", T0, D("5")), ("  ", "h03", T0, D("5")), (None, "h03", T0, D("5")),
                         ("A1", "h03", dt.datetime(2019, 12, 31, 23, 59), D("5")), ("A2", "h03", None, D("5"))])
    assert finance.daily_revenue(p).count() == 0


def test_notice_floor_applies_to_h05_only(spark):
    p = payments(spark, [("AV1", "h05", T0, D("1.00")), ("AV2", "h05", T0, D("1.01")), ("AV3", "h05", T0, None),
                         ("S1", "h03", T0, D("0.50"))])
    assert totals(finance.daily_revenue(p)) == {T0: D("1.51")}


def test_time_of_day_is_kept_and_null_amounts_sum_to_zero(spark):
    later = dt.datetime(2020, 1, 1, 10, 30)
    p = payments(spark, [("A", "h03", T0, None), ("B", "h04", later, D("2.5"))])
    assert totals(finance.daily_revenue(p)) == {T0: D("0"), later: D("2.5")}
    monthly = finance.monthly_revenue(p).collect()
    assert [(r["year"], r["month"], r["total_millions"]) for r in monthly] == [(2020, dt.date(2020, 1, 1), 0.0)]


def test_exact_copy_changes_nothing_and_partitioning_changes_nothing(spark, data_root):
    p = spark.read.parquet(f"{data_root}/odd/payments.parquet")
    base = sorted(finance.daily_revenue(p).collect())
    assert sorted(finance.daily_revenue(p.unionByName(p.limit(50))).collect()) == base
    assert sorted(finance.daily_revenue(p.repartition(37)).collect()) == base


def test_millions_round_half_even_in_binary(spark):
    p = payments(spark, [("A", "h03", T0, D("545000")), ("B", "h03", dt.datetime(2020, 2, 1), D("125000"))])
    got = {r["month"].month: r["total_millions"] for r in finance.monthly_revenue(p).collect()}
    assert got == {1: 0.55, 2: 0.12}


def debts(spark, rows):
    # made-up debt rows: (ledger, reg_no, debit_code, installment_no, installment_count, due_on, amount)
    return spark.createDataFrame([r + (None, None) for r in rows], DEBTS)


def codes(spark, listed):
    return spark.createDataFrame([(c, "CODE", "SIM") for c in listed], DEBIT_CODES)


def test_debit_code_listed_twice_doubles_and_mixed_rows_fall_out(spark):
    due = dt.date(2024, 3, 10)
    d = debts(spark, [("a02", "F1", 5, 1, 3, due, D("50")), ("a01", "P1", 9, 0, 3, due, D("70")),
                      ("a01", "P1", None, 1, 3, due, D("80")), ("a01", "P1", 5, 1, 3, None, D("90"))])
    c = codes(spark, [5, 5, 9])
    assert totals(receivables.receivables_schedule(d, c), "month") == {dt.date(2024, 3, 1): D("100")}
    assert receivables.debt_stock(d, c).count() == 0


def test_debt_stock_counts_null_amounts_and_drops_undated(spark):
    d = debts(spark, [("a01", "P1", 1, 0, 0, dt.date(2021, 5, 1), D("545000")),
                      ("a01", "P2", 1, 0, 0, dt.date(2021, 6, 1), None),
                      ("a01", "P3", 1, 0, 0, None, D("1")), ("a02", "F1", 1, 0, 0, dt.date(2021, 1, 1), D("9"))])
    rows = receivables.debt_stock(d, codes(spark, [1])).collect()
    assert [(r["due_year"], r["debt_count"], r["total"], r["total_millions"]) for r in rows] == [
        (2021, 2, D("545000"), 0.55)]
    formatted = receivables.debt_stock_formatted(d, codes(spark, [1])).collect()[0]
    assert (formatted["due_year"], formatted["debt_count"]) == ("2021", "2")


def professionals(spark, rows):
    # made-up registrants: (reg_no, status_code, sex_code, category_code, record_type)
    return spark.createDataFrame([(r, "NOME", st, sx, cat, rt, None) for r, st, sx, cat, rt in rows], PROFESSIONALS)


def firms(spark, rows):
    # made-up firms: (reg_no, status_code, firm_type_code, record_type)
    return spark.createDataFrame([(r, "FIRMA", st, ft, rt, None) for r, st, ft, rt in rows], FIRMS)


def test_status_cross_tab_sums_labels_and_drops_unknown_sex(spark):
    p = professionals(spark, [("P1", 2, 2, 1, "O"), ("P2", 99, 2, 1, "o"), ("P3", 6, None, 1, "O"),
                              ("P4", 1, 1, 1, "S "), ("P5", 1, 1, 1, None)])
    rows = registry.professionals_by_status(p).collect()
    assert [tuple(r) for r in rows] == [("Baixado por Solicitação", 2, 0, 2)]
    assert [tuple(r) for r in registry.professionals_by_status_formatted(p).collect()] == [
        ("Baixado por Solicitação", "2", "0", "2")]


def test_firm_cross_tab_has_all_columns_even_when_empty(spark):
    f = firms(spark, [("F1", 7, 7, "O"), ("F2", 7, 2000, "O")])
    rows = registry.firms_by_status(f).collect()
    assert len(rows) == 1 and rows[0]["status"] == "Cancelamento Ex-Oficcio"
    assert rows[0]["prazo_180_dias"] == 1 and rows[0]["situacao_desconhecida"] == 1 and rows[0]["total"] == 2
    empty = registry.firms_by_status(f.where("false"))
    assert len(empty.columns) == 13 and empty.count() == 0


def test_students_null_dates_form_one_group_with_zero_count(spark):
    # made-up students: (student_no, graduated_on text, status, class, record_type)
    s = spark.createDataFrame([("E1", None, 1, 3, "E"), ("E2", None, 1, 3, "e"), ("E3", "2010-02-30", 1, 3, "E "),
                               ("E4", "21/11/2010", 1, 3, "E"), ("E5", "2010-11-21 ", 1, 3, "E"),
                               ("E6", "2010-11-21", 1, 2, "E")], STUDENTS)
    got = {r["graduated_text"]: (r["graduated_on"], r["student_count"])
           for r in registry.students_by_graduation(s).collect()}
    assert got == {None: (None, 0), "2010-02-30": (None, 1), "21/11/2010": (None, 1),
                   "2010-11-21": (dt.date(2010, 11, 21), 1)}
    years = {r["grad_year"]: r["student_count"] for r in registry.students_by_graduation_year(s).collect()}
    assert years == {None: 3, 2010: 2}


def test_district_labels_and_null_district(spark):
    p = professionals(spark, [("P1", 1, 1, 1, "O"), ("P2", 1, 2, 1, "O")])
    f = firms(spark, [("F1", 1, 1, "O"), ("F9", 2, 1, "O")])
    # made-up addresses: (kind, reg_no, district_code, is_active, is_mailing)
    a = spark.createDataFrame([(k, r, d, act, m, "RUA", "20000000") for k, r, d, act, m in [
        ("professional", "P1", "001", "SIM", "SIM"), ("professional", "p1 ", "028", "sim", "SIM "),
        ("professional", "P2", "004", "SIM", "SIM"), ("professional", "P2", None, "SIM", "SIM"),
        ("professional", "P2", " 7", "SIM", "NAO"), ("firm", "F1", "3", "SIM", "SIM"), ("firm", "F1", None, "SIM", "SIM"),
        ("firm", "F9", "001", "SIM", "SIM")]], ADDRESSES)
    got = {r["district"]: (r["professionals"], r["firms"]) for r in registry.district_coverage(a, p, f).collect()}
    assert got == {"RIO DE JANEIRO": (2, None), "004": (1, None), "NITEROI": (None, 1), None: (1, 1)}
    distinct = {r["district"]: (r["professionals"], r["firms"])
                for r in registry.district_distinct_registrants(a, p, f).collect()}
    assert distinct["RIO DE JANEIRO"] == (1, None)


def test_case_ages_round_half_even_and_count_midnights(spark):
    as_of = dt.date(2024, 6, 10)
    # made-up cases: (case_id, subject_code, opened_at, case_type, location, state)
    rows = [(1, 3001, dt.datetime(2024, 6, 8), "ADM", 7, 3001), (2, 3001, dt.datetime(2024, 6, 7), "adm ", 7, 3035),
            (3, 3005, dt.datetime(2024, 6, 7), "ADM", 7, 3001), (4, 3005, dt.datetime(2024, 6, 6), "ADM", 7, 3001),
            (5, 9999, dt.datetime(2024, 6, 9, 23, 59), "ADM", 7, 3001), (6, 9999, None, "ADM", 7, 3001),
            (7, None, None, "ADM", 7, 3001), (8, 3001, dt.datetime(2024, 1, 1), "FIS", 7, 3001)]
    c = spark.createDataFrame([r + (None,) for r in rows], CASES)
    got = {r["subject"]: (r["case_count"], r["mean_days_open"]) for r in registry.case_aging(c, as_of).collect()}
    assert got == {"REGISTRO DEFINITIVO ORIGINÁRIO - PF": (2, 2), "ALTERAÇÃO DE REGISTRO (NOME) - PF": (2, 4),
                   "Assunto Desconhecido": (1, 1)}


def test_delinquency_counts_distinct_debtors_over_active_rows(spark):
    p = professionals(spark, [("A", 1, 1, 1, "O"), ("A", 1, 1, 1, "O"), ("B", 1, 2, 1, "O"), ("C", 2, 1, 1, "O")])
    f = firms(spark, [("F1", 2, 1, "O")])
    d = debts(spark, [("a01", "A", 1, 0, 3, None, None), ("a01", "a ", 1, 0, 0, None, None),
                      ("a01", "C", 1, 0, 0, None, None), ("a02", "A", 1, 0, 0, None, None)])
    got = {r["category"]: tuple(r)[1:] for r in indicators.delinquency_rate(p, f, d).collect()}
    assert got["Profissionais"][:2] == (1, 3) and got["Profissionais"][2] == pytest.approx(100 / 3)
    assert got["Sociedades"] == (0, 0, 0.0)
    text = {r["category"]: r["percent"] for r in indicators.delinquency_rate_formatted(p, f, d).collect()}
    assert text == {"Profissionais": "33.33%", "Sociedades": "0.00%"}


def test_indicators_keep_two_rows_on_empty_input(spark):
    p = professionals(spark, []).where("false")
    f = firms(spark, [("F1", 1, 1, "O")]).where("false")
    d = debts(spark, [("a01", "A", 1, 0, 0, None, None)]).where("false")
    assert indicators.delinquency_rate(p, f, d).count() == 2
    growth = {r["category"]: tuple(r)[1:] for r in indicators.registry_growth(p, f, 54408, 0).collect()}
    assert growth["Profissional"] == (54408, 0, -100.0) and growth["Sociedade"] == (0, 0, None)


def test_registry_growth_text(spark):
    f = firms(spark, [(f"F{i}", 1, 1, "O") for i in range(7006)])
    p = professionals(spark, [("P1", 1, 1, 1, "O")])
    got = {r["category"]: tuple(r)[1:] for r in indicators.registry_growth_formatted(p, f).collect()}
    assert got["Sociedade"] == ("7.006", "7.006", "0.00%")
    assert got["Profissional"] == ("54.408", "1", "-100.00%")


def observations_df(spark, rows):
    # made-up observations: (obs_id, observed_on, value, category)
    return spark.createDataFrame(rows, OBSERVATIONS)


def test_box_statistics_of_one_to_eight(spark):
    o = observations_df(spark, [(i, dt.date(2024, 1, i), D(i), "X") for i in range(1, 9)]
                        + [(20, dt.date(2024, 2, 1), D("100"), "Y"), (21, None, None, "Y")])
    got = {r["category"]: r for r in observations.category_distribution(o).collect()}
    x = got["X"]
    assert (x["n"], x["q1"], x["median"], x["q3"], x["whisker_low"], x["whisker_high"], x["outliers"]) == (
        8, 2.5, 4.5, 6.5, 1.0, 8.0, 0)
    y = got["Y"]
    assert (y["n"], y["q1"], y["median"], y["q3"], y["outliers"]) == (1, 100.0, 100.0, 100.0, 0)


def test_outliers_lie_outside_the_whiskers(spark):
    values = [1, 2, 3, 4, 5, 6, 7, 8, 100, -50]
    o = observations_df(spark, [(i, dt.date(2024, 1, 1), D(v), None) for i, v in enumerate(values)])
    r = observations.category_distribution(o).collect()[0]
    assert r["category"] is None and r["outliers"] == 2
    assert (r["whisker_low"], r["whisker_high"]) == (1.0, 8.0)


def test_signed_totals_and_all_null_category(spark):
    o = observations_df(spark, [(1, None, D("5"), "A"), (2, None, D("-2"), "A"), (3, None, None, "B")])
    got = {r["category"]: tuple(r)[1:] for r in observations.category_totals(o).collect()}
    assert got == {"A": (D("5"), D("-2"), D("3")), "B": (D("0"), D("0"), D("0"))}


def test_running_level_skips_nulls_and_puts_undated_rows_last(spark):
    o = observations_df(spark, [(5, dt.date(2024, 1, 2), None, "A"), (1, dt.date(2024, 1, 3), D("2"), "A"),
                                (2, None, D("10"), "A"), (3, dt.date(2024, 1, 3), D("1"), "A"),
                                (4, dt.date(2024, 1, 1), None, "A"), (6, dt.date(2024, 1, 1), D("7"), None)])
    got = {r["obs_id"]: r["level"] for r in observations.observation_series(o).collect()}
    assert got == {4: None, 5: None, 1: D("2"), 3: D("3"), 2: D("13"), 6: D("7")}


def test_source_relation_columns_conform_to_the_canonical_schema(spark):
    from quorum.sources.extract import Relation, conform

    # made-up source rows with the source system's own column names
    raw = spark.createDataFrame([("G1", "2024-01-05 00:00:00", "10.50")],
                                "`Slip No.` string, `Paid Date` string, `Paid Value` string")
    relation = Relation("payments", "LEDGER..PAYMENTS_A", {"slip_no": "Slip No.", "paid_on": "Paid Date",
                                                           "amount": "Paid Value"}, {"source": "h03"})
    out = conform(raw, relation)
    assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in PAYMENTS]
    row = out.collect()[0]
    assert (row["slip_no"], row["source"], row["amount"], row["reg_no"]) == ("G1", "h03", D("10.5000"), None)


@pytest.mark.parametrize("bits", [0, 3])
def test_running_level_with_many_sub_blocks(spark, data_root, bits):
    from pyspark.sql import functions as F

    from compare import compare, duck
    from quorum.operators.running import blocked_running_sum

    data_dir = f"{data_root}/odd"
    obs = spark.read.parquet(f"{data_dir}/observations.parquet").withColumn("_id_run", F.shiftright("obs_id", bits))
    out = blocked_running_sum(obs, ["category"], ["observed_on"], ["_id_run"], [F.col("obs_id").asc()],
                              "value", "level").select("obs_id", "observed_on", "category", "value", "level")
    ok, message = compare(out, duck(data_dir), observations.OBSERVATION_SERIES_SQL)
    assert ok, message


def test_day_first_parsing_is_strict(spark):
    from pyspark.sql import functions as F

    from quorum.functions.exprs import parse_day_first, parse_iso_date, parse_iso_or_day_first

    df = spark.createDataFrame([("1/2/2020",), ("21/11/2010",)], "t string")
    assert [r[0] for r in df.select(parse_day_first(F.col("t"))).collect()] == [dt.date(2020, 2, 1),
                                                                                 dt.date(2010, 11, 21)]
    lenient = spark.createDataFrame([(" 5/3/2021 ",), ("2021-3-5",), ("2021-02-29",), ("s/d",), (None,)], "t string")
    assert [r[0] for r in lenient.select(parse_iso_or_day_first(F.col("t"))).collect()] == [
        dt.date(2021, 3, 5), dt.date(2021, 3, 5), None, None, None]
    assert [r[0] for r in lenient.select(parse_iso_date(F.col("t"))).collect()] == [None] * 5
    with pytest.raises(Exception):
        spark.createDataFrame([("31/02/2020",)], "t string").select(parse_day_first(F.col("t"))).collect()


def test_since_bound_ignores_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        p = payments(spark, [("A", "h03", dt.datetime(2020, 1, 1, 0, 0), D("1")),
                             ("B", "h03", dt.datetime(2019, 12, 31, 23, 59, 59), D("2"))])
        assert totals(finance.daily_revenue(p)) == {dt.datetime(2020, 1, 1): D("1")}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
