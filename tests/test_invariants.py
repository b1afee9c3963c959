"""Laws the reports obey over the sf0.001 exports, and a brute-force streak check."""

import os
from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal
from math import ceil

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mkopo.operators.delinquency import BUCKET_NAMES, with_streaks
from mkopo.plans import jobs


@pytest.fixture(scope="module")
def book(spark, data_root):
    return jobs.portfolio(spark, os.path.join(data_root, "sf0.001"))


def test_ledger_unique_per_contract_month(book):
    led = book.ledger_report()
    assert led.count() == led.select("contract_id", "month").distinct().count()


def test_dedupe_keeps_one_row_per_id(book):
    raw = book.contracts_raw.select("contractid").distinct().count()
    assert book.dedupe_contracts().count() == raw


def test_buckets_sum_to_total_and_tie_to_collection(book):
    par = book.par_trend()
    rows = par.collect()
    for r in rows:
        parts = r["Current"] + r["PAR30"] + r["PAR60"] + r["PAR90"] + r["PAR120"]
        assert parts == pytest.approx(r["Total_PAR"], abs=1e-6)
    coll = {(r["company"], r["month"]): r["expected_payment"] for r in book.collection_rate().collect()}
    shared = [r for r in rows if (r["company"], r["month"]) in coll]
    assert shared
    for r in shared:
        assert r["Total_PAR"] == pytest.approx(coll[(r["company"], r["month"])], abs=1e-6)


def test_streak_is_zero_or_previous_plus_one(book):
    from pyspark.sql import Window

    w = Window.partitionBy("contract_id").orderBy("month")
    bad = (
        book.missed_streak()
        .withColumn("prev", F.lag("consec_missed").over(w))
        .filter((F.col("consec_missed") != 0) & (F.col("consec_missed") != F.coalesce("prev", F.lit(0)) + 1))
    )
    assert bad.count() == 0


def test_cumulative_net_ends_at_total(book):
    rows = book.cash_flow().collect()
    totals, last = {}, {}
    for r in sorted(rows, key=lambda r: r["month"]):
        k = (r["company"], r["product_family"], r["baseunit_productname"])
        totals[k] = totals.get(k, 0.0) + r["net_cash_flow"]
        last[k] = r["cumulative_net_cash_flow"]
    for k in totals:
        assert last[k] == pytest.approx(totals[k], abs=1e-6)


def test_rate_sensitivity_laws(book):
    rows = {r["annual_rate"]: r["portfolio_value"] for r in book.discount_rate_sensitivity().collect()}
    total = sum(r["expected_payment"] for r in book.monthly_projection().collect())
    assert rows[0.0] == pytest.approx(total, rel=1e-12)
    assert rows[0.15] == pytest.approx(book.portfolio_value().first()["Value"], rel=1e-12)
    values = [rows[r] for r in sorted(rows)]
    assert values == sorted(values, reverse=True)


def test_reconciliation_ties_out(book):
    recon = {r["reason"]: r for r in book.payment_reconciliation().collect()}
    total = book.payments.agg(F.sum(F.coalesce("total_paid", F.lit(0)))).first()[0]
    assert sum(r["amount"] for r in recon.values()) == pytest.approx(float(total), abs=1e-6)
    in_ledger = book.ledger_report().agg(F.sum("total_paid_raw")).first()[0]
    assert recon["in_ledger"]["amount"] == pytest.approx(in_ledger, abs=1e-6)
    excluded = book.payment_exclusions().count()
    assert excluded + recon["in_ledger"]["row_count"] == book.payments.count()


def test_prorated_days_sum_to_tenor(book):
    sched = book.prorated_schedule().groupBy("contract_id").agg(F.sum("billed_days").alias("days"))
    tenors = book.contracts.filter("contract_tenor_days > 0").select("contract_id", "contract_tenor_days")
    joined = tenors.join(sched, "contract_id")
    assert joined.count() > 0
    assert joined.filter(F.col("days") != F.col("contract_tenor_days")).count() == 0


def test_roll_rates_follow_buckets(book):
    order = ["Current", "PAR30", "PAR60", "PAR90", "PAR120"]
    for r in book.par_roll_rates().collect():
        i = order.index(r["from_bucket"])
        allowed = {"Current", order[min(i + 1, 4)]}
        assert r["to_bucket"] in allowed


def test_approximations_within_bounds(book):
    exact = (
        book.payments_cleaned()
        .filter("company IS NOT NULL AND month IS NOT NULL AND total_paid > 0")
        .groupBy("company", "month")
        .agg(F.countDistinct("contract_id").alias("n"), F.count(F.lit(1)).alias("receipts"))
    )
    approx = book.approx_paying_contracts().withColumnRenamed("receipts", "approx_receipts")
    joined = exact.join(approx, ["company", "month"], "full").collect()
    assert joined
    for r in joined:
        assert r["receipts"] == r["approx_receipts"]
        assert abs(r["paying_contracts"] - r["n"]) <= 0.05 * r["n"]


def test_quantiles_are_ratios_close_to_the_exact_rank(book):
    groups = defaultdict(list)
    for r in book.ledger_report().filter("company IS NOT NULL AND expected_payment > 0").collect():
        groups[(r["company"], r["month"])].append(r["total_paid"] / r["expected_payment"])
    found = {(r["company"], r["month"]): r for r in book.approx_collection_quantiles().collect()}
    assert found.keys() == groups.keys()
    for key, ratios in groups.items():
        ratios.sort()
        n = len(ratios)
        assert found[key]["rows"] == n
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            value, rank = found[key][name], ceil(q * n)
            first, last = bisect_left(ratios, value) + 1, bisect_right(ratios, value)
            assert first <= last and first - 0.01 * n <= rank <= last + 0.01 * n


def test_outstanding_balance_is_the_schedule_less_what_was_paid(book):
    contracts = defaultdict(list)
    for r in book.missed_streak().collect():
        contracts[r["contract_id"]].append(r)
    last = book.par_trend().agg(F.max("month")).first()[0]
    expected = defaultdict(lambda: [0.0] * 5)
    for rows in contracts.values():
        left = sum(r["expected_payment"] or 0 for r in rows)
        for r in sorted(rows, key=lambda r: r["month"]):
            left -= r["total_paid"]
            if r["company"] is not None and r["month"] <= last:
                expected[(r["company"], r["month"])][min(r["consec_missed"], 4)] += max(left, 0)
    found = {(r["company"], r["month"]): r for r in book.par_outstanding_balance().collect()}
    assert found.keys() == expected.keys()
    for key, amounts in expected.items():
        assert [found[key][b] for b in BUCKET_NAMES] == pytest.approx(amounts, abs=1e-4)
        assert found[key]["Total_PAR"] == pytest.approx(sum(amounts), abs=1e-4)


def test_repartitioning_changes_nothing(spark, data_root):
    a = jobs.collection_rate(spark, os.path.join(data_root, "sf0.001"))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = jobs.collection_rate(spark, os.path.join(data_root, "sf0.001"))
        assert sorted(a.collect()) == sorted(b.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def brute_force_streaks(paid_expected):
    out, run = [], 0
    for paid, expected in paid_expected:
        missed = expected is not None and paid < expected
        run = run + 1 if missed else 0
        out.append(run)
    return out


cents = st.integers(min_value=0, max_value=500).map(lambda c: Decimal(c) / 100)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.tuples(cents, st.one_of(st.none(), cents)), min_size=1, max_size=12),
                min_size=1, max_size=5))
def test_streaks_match_brute_force(spark, contracts):
    import datetime as dt

    rows = []
    for cid, months in enumerate(contracts):
        for i, (paid, expected) in enumerate(months):
            rows.append((cid, "A", dt.date(2020 + i // 12, i % 12 + 1, 1), expected, paid))
    df = spark.createDataFrame(
        rows, "contract_id long, company string, month date, expected_payment decimal(18,2), total_paid decimal(18,2)"
    )
    got = {}
    for r in with_streaks(df).orderBy("contract_id", "month").collect():
        got.setdefault(r["contract_id"], []).append(r["consec_missed"])
    assert got == {cid: brute_force_streaks(m) for cid, m in enumerate(contracts)}


def test_arrears_summary_ties_to_status(book):
    status = book.contract_arrears_status().filter("company IS NOT NULL")
    summary = book.arrears_aging_summary()
    assert summary.agg(F.sum("contracts")).first()[0] == status.count()
    shares = summary.groupBy("company").agg(F.sum("contract_share").alias("s")).collect()
    assert all(abs(r["s"] - 100) < 0.05 * 5 for r in shares)


def test_product_family_rates_tie_to_company_rates(book):
    by_family = book.collection_rate(by=("company", "product_family"))
    families = by_family.groupBy("company", "month").agg(F.sum("expected_payment").alias("e"))
    no_null = book.ledger.filter("product_family IS NULL").count() == 0
    company = {(r["company"], r["month"]): r["expected_payment"] for r in book.collection_rate().collect()}
    for r in families.collect():
        if no_null:
            assert r["e"] == pytest.approx(company[(r["company"], r["month"])], abs=1e-6)
        else:
            assert r["e"] <= company[(r["company"], r["month"])] + 1e-6
