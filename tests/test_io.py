"""CSV exports, atomic report tables, restartable runs and the actuals upsert."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mkopo.plans.actuals_store import ActualsStore
from mkopo.plans import jobs
from mkopo.plans.portfolio import Portfolio
from mkopo.plans.reports import (
    COHORT_TABLES,
    PORTFOLIO_TABLES,
    read_report,
    run_id_for,
    run_reports,
)
from mkopo.schema import CONTRACTS_SCHEMA, MissingColumnsError
from mkopo.sources.csv_io import read_csv_typed, write_csv
from mkopo.sources.readers import SOURCE_ORDER, read_contracts, read_payments
from mkopo.sources.store import TableStore


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_csv_text_round_trip(spark, scratch_dir):
    # Made-up text with separators, quotes, line breaks, edge spaces and empty strings.
    rows = [("a,b", ' "q" ', ""), (None, "l1\nl2", "  "), ("Épicière", None, "x")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    write_csv(df, f"{scratch_dir}/t")
    back = read_csv_typed(spark, f"{scratch_dir}/t", df.schema)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_csv_contracts_bound_by_name(spark, folder, scratch_dir):
    raw = spark.read.parquet(f"{folder}/contracts.parquet")
    write_csv(raw.select(*reversed(raw.columns)), f"{scratch_dir}/c")
    back = read_contracts(spark, f"{scratch_dir}/c", fmt="csv").drop(SOURCE_ORDER)
    back = back.select(*[f.name for f in CONTRACTS_SCHEMA.fields])
    assert [f.dataType for f in back.schema.fields] == [f.dataType for f in CONTRACTS_SCHEMA.fields]
    assert back.exceptAll(raw).isEmpty() and raw.exceptAll(back).isEmpty()


def test_csv_dedupe_keeps_first_line(spark, scratch_dir):
    header = "contractid,registration_date,company,contract_type,down_payment_usd,daily_payment_amount_usd,contract_tenor_days\n"
    body = "".join(f"{i},2025-01-0{1 + i % 5},First,FINANCED,1,1,30\n" for i in range(500))
    body += "".join(f"{i},2025-01-01,Later,FINANCED,1,1,30\n" for i in range(0, 500, 7))
    os.makedirs(f"{scratch_dir}/raw")
    with open(f"{scratch_dir}/raw/part-0.csv", "w") as fh:
        fh.write(header + body)
    os.makedirs(f"{scratch_dir}/pay")
    with open(f"{scratch_dir}/pay/part-0.csv", "w") as fh:
        fh.write("contract_id,pay_month,total_paid\n1,2025-01-31,1.5\n")
    deduped = jobs.Portfolio.from_paths(spark, f"{scratch_dir}/raw", f"{scratch_dir}/pay", fmt="csv")
    companies = {r["company"] for r in deduped.dedupe_contracts().collect()}
    assert companies == {"First"}


def test_unreadable_input_fails(spark, scratch_dir):
    with pytest.raises(Exception):
        read_contracts(spark, f"{scratch_dir}/missing").count()


def test_store_replaces_whole_tables(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.write("t", spark.range(5))
    assert store.read("t").count() == 5
    store.write("t", spark.range(3), tag="second")
    assert store.read("t").count() == 3 and store.tag("t") == "second"
    with pytest.raises(FileNotFoundError):
        store.read("absent")


def test_report_run_restart_equals_uninterrupted(spark, folder, scratch_dir):
    contracts, payments = f"{folder}/contracts.parquet", f"{folder}/payments.parquet"
    run_id = run_id_for(spark, contracts, payments, jobs.Settings(), COHORT_TABLES)
    run_reports(spark, contracts, payments, f"{scratch_dir}/a", COHORT_TABLES[:1], run_id=run_id)
    first = TableStore(spark, f"{scratch_dir}/a").latest(COHORT_TABLES[0])
    restarted = run_reports(spark, contracts, payments, f"{scratch_dir}/a", COHORT_TABLES, run_id=run_id)
    whole = run_reports(spark, contracts, payments, f"{scratch_dir}/b", COHORT_TABLES)
    assert sorted(restarted.collect()) == sorted(whole.collect())
    assert TableStore(spark, f"{scratch_dir}/a").latest(COHORT_TABLES[0])["version"] == first["version"]
    for name in COHORT_TABLES:
        a = read_report(spark, f"{scratch_dir}/a", name)
        b = read_report(spark, f"{scratch_dir}/b", name)
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_report_tables_equal_the_reports(spark, folder, scratch_dir):
    contracts, payments = f"{folder}/contracts.parquet", f"{folder}/payments.parquet"
    manifest = {r["report"]: r["row_count"] for r in run_reports(
        spark, contracts, payments, scratch_dir, ("Collection_Rate_Trend", "PAR_Trend")).collect()}
    book = jobs.portfolio(spark, folder)
    assert manifest == {"Collection_Rate_Trend": book.collection_rate().count(), "PAR_Trend": book.par_trend().count()}
    stored = read_report(spark, scratch_dir, "PAR_Trend")
    assert stored.exceptAll(book.par_trend()).isEmpty()


def test_cash_flow_run_fails_without_product_columns(spark, folder, scratch_dir):
    raw = spark.read.parquet(f"{folder}/contracts.parquet").drop("product_family")
    raw.write.parquet(f"{scratch_dir}/c")
    with pytest.raises(MissingColumnsError, match="product_family"):
        run_reports(spark, f"{scratch_dir}/c", f"{folder}/payments.parquet", f"{scratch_dir}/o", ("Cash_Flow",))


def test_actuals_upsert_applies_delivery_once(spark, folder, scratch_dir):
    book = jobs.portfolio(spark, folder)
    late = jobs.read_payments(spark, f"{folder}/late_payments.parquet")
    store = ActualsStore(spark, scratch_dir, book.contracts)
    assert store.merge(book.payments_raw, "base")
    assert store.merge(late, "late")
    assert not store.merge(late, "late")
    expected = book.with_payments(jobs.combined_payments(spark, folder)).monthly_actuals()
    got = store.read()
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


def test_late_payment_impact_law(spark, folder):
    impact = jobs.late_payment_impact(spark, folder)
    before = jobs.collection_rate(spark, folder)
    assert impact.count() == before.count()
    change = impact.agg(F.sum("paid_change")).first()[0]
    combined = jobs.portfolio(spark, folder).with_payments(jobs.combined_payments(spark, folder))
    base = jobs.portfolio(spark, folder)
    led_after = combined.collection_rate().agg(F.sum("total_paid")).first()[0]
    led_before = base.collection_rate().agg(F.sum("total_paid")).first()[0]
    assert change == pytest.approx(led_after - led_before, abs=1e-6)


def test_input_schema_check(spark, folder):
    rows = {(r["table_name"], r["column_name"]): r for r in jobs.input_schema_check(spark, folder).collect()}
    assert rows[("contracts", "contractid")]["required"] and rows[("contracts", "contractid")]["present"]
    assert not rows[("contracts", "country")]["required"]
    assert all(r["present"] for r in rows.values())


def test_report_roundtrip_identical(spark, folder, scratch_dir):
    from mkopo.plans.reports import roundtrip_reports

    book = jobs.portfolio(spark, folder).materialize(f"{scratch_dir}/work")
    rows = roundtrip_reports(spark, book, f"{scratch_dir}/out", ("Contracts_Cleaned", "PAR_Trend")).collect()
    assert len(rows) == 4
    assert all(r["identical"] and r["rows_written"] == r["rows_read"] for r in rows)


def test_roundtrip_reads_one_ledger_and_handles_an_empty_table(spark, folder, scratch_dir):
    from mkopo.plans.reports import roundtrip_reports

    raw = jobs.portfolio(spark, folder)
    bare = Portfolio(raw.contracts_raw.drop("product_family", "baseunit_productname"), raw.payments_raw)
    book = bare.materialize(f"{scratch_dir}/work")
    assert "Window" not in book.par_trend()._jdf.queryExecution().executedPlan().toString()
    rows = roundtrip_reports(spark, book, f"{scratch_dir}/out", ("Product_Collection_Rate",)).collect()
    assert [tuple(r) for r in rows] == [("Product_Collection_Rate", fmt, 0, 0, True) for fmt in ("parquet", "csv")]


def test_balance_tables_share_balances_and_arrears(spark, folder, scratch_dir):
    tables = {"Loan_Tape": "loan_tape", "Static_Pool_Losses": "static_pool_losses", "Expected_Credit_Loss": "expected_credit_loss"}
    run_reports(spark, f"{folder}/contracts.parquet", f"{folder}/payments.parquet", scratch_dir, tuple(tables))
    store, book = TableStore(spark, scratch_dir), jobs.portfolio(spark, folder)
    assert store.latest("_work_balances")["rows"] == store.latest("Loan_Tape")["rows"] > store.latest("_work_arrears")["rows"] > 0
    for table, report in tables.items():
        written, direct = store.read(table), getattr(book, report)()
        assert written.exceptAll(direct).isEmpty() and direct.exceptAll(written).isEmpty()


def test_digest_tells_rows_apart_but_not_their_order(spark):
    from mkopo.plans.reports import _digest

    digest = lambda *rows: (df := spark.createDataFrame(rows, "a string, b string, n double")).agg(*_digest(df)).first()
    one, two = ("x", None, 1.0), (None, "x", 1.0)
    assert digest(one, two, two) == digest(two, one, two)
    assert len({digest(*rows) for rows in ([one], [two], [one, two], [one, one], [two, two], [("x", "", 1.0)], [("x", None, None)])}) == 7


def test_new_file_under_the_same_path_starts_a_new_run(spark, folder, scratch_dir):
    contracts, payments = f"{folder}/contracts.parquet", f"{scratch_dir}/payments"
    table = ("Collection_Rate_Trend",)
    rows = spark.read.parquet(f"{folder}/payments.parquet")
    rows.write.parquet(payments)
    total = lambda: read_report(spark, f"{scratch_dir}/out", table[0]).selectExpr("sum(total_paid)").first()[0]
    versions = []
    for new in (None, None, rows):
        if new is not None:
            new.write.mode("append").parquet(payments)
        run_reports(spark, contracts, payments, f"{scratch_dir}/out", table)
        versions.append((TableStore(spark, f"{scratch_dir}/out").latest(table[0])["version"], total()))
    assert versions[0] == versions[1]
    assert versions[2][1] > versions[0][1]


def test_csv_paths_are_bound_by_their_own_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("contract_id,pay_month,total_paid\n1,2024-01-31,5\n")
    (tmp_path / "b.csv").write_text("total_paid,contract_id,pay_month\n7,2,2024-02-29\n")
    paths = [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")]
    rows = read_payments(spark, paths, "csv").orderBy("contract_id").collect()
    assert [(r.contract_id, r.pay_month, float(r.total_paid)) for r in rows] == [(1, "2024-01-31", 5.0), (2, "2024-02-29", 7.0)]
    with pytest.raises(Exception, match="(?i)header"):
        read_payments(spark, str(tmp_path), "csv").collect()


def test_undeclared_contract_columns_reach_the_cleaned_table(spark, data_root):
    book = jobs.portfolio(spark, f"{data_root}/sf0.001")
    extended = Portfolio(book.contracts_raw.withColumn("branch", F.lit("north")), book.payments_raw)
    cleaned = extended.contracts_cleaned()
    own = book.contracts_cleaned().columns
    derived = own.index("first_full_month")
    assert cleaned.columns == [*own[:derived], "branch", *own[derived:]]
    assert cleaned.where("branch = 'north'").count() == book.contracts_cleaned().count()


def test_a_merge_rewrites_only_the_months_of_its_delivery(spark, folder, scratch_dir):
    book = jobs.portfolio(spark, folder)
    store = ActualsStore(spark, scratch_dir, book.contracts)
    store.merge(book.payments_raw, "first")
    before = store.months()
    late = book.payments_raw.where("trim(pay_month) = '2024-03-31' and total_paid is not null").limit(50)
    store.merge(late, "late")
    after = store.months()
    assert {m for m in after if after[m] != before.get(m)} == {"2024-03-01"} and len(after) == len(before) > 12
    whole = book.with_payments(book.payments_raw.unionByName(late)).monthly_actuals()
    assert store.read().exceptAll(whole).isEmpty() and store.read().count() == whole.count()


def test_one_csv_file_is_read_by_several_tasks(spark, folder, scratch_dir):
    payments = spark.read.parquet(f"{folder}/payments.parquet")
    write_csv(payments.coalesce(1), f"{scratch_dir}/p")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        back = read_payments(spark, f"{scratch_dir}/p", fmt="csv", line_breaks=False)
        assert back.rdd.getNumPartitions() > 3
        assert back.select(payments.columns).exceptAll(payments).isEmpty() and back.count() == payments.count()
        assert read_payments(spark, f"{scratch_dir}/p", fmt="csv").rdd.getNumPartitions() == 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
