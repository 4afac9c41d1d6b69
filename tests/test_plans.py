"""Plan checks: exact arithmetic, pushed filters, single attribute scan, no Python in batch."""

from __future__ import annotations

from abonent.plans import billing_jobs, network_jobs, payment_jobs


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_money_stays_decimal(spark, data_dir):
    plan = _plan(billing_jobs.monthly_charge(spark, f"{data_dir}/sf0.01"))
    assert "double" not in plan.lower()


def test_reminder_filters_reach_the_scan(spark, data_dir):
    plan = _plan(billing_jobs.payment_reminder_audience(spark, f"{data_dir}/sf0.01"))
    assert "PushedFilters: [IsNotNull(state), IsNotNull(blocked), IsNotNull(date_abonka), EqualTo(state,1)" in plan
    assert plan.count("users_custom_fields.parquet") == 1
    assert "In(key," in plan


def test_audiences_read_subscribers_once(spark, data_dir):
    sf = f"{data_dir}/sf0.01"
    for job in (billing_jobs.payment_reminder_audience, billing_jobs.daily_reminder_run):
        assert _plan(job(spark, sf)).count("/users.parquet") == 1


def test_time_bands_reach_the_scan(spark, data_dir):
    plan = _plan(network_jobs.mass_outage_alert(spark, f"{data_dir}/sf0.01"))
    assert "GreaterThan(acctstoptime," in plan
    plan = _plan(payment_jobs.pending_orders(spark, f"{data_dir}/sf0.01"))
    assert "GreaterThan(order_time," in plan and "LessThanOrEqual(order_time," in plan


def test_no_python_in_batch_plans(spark, data_dir):
    sf = f"{data_dir}/sf0.01"
    for job in (billing_jobs.daily_reminder_run, payment_jobs.order_reconciliation, network_jobs.outage_history,
                network_jobs.notice_backfill):
        plan = _plan(job(spark, sf))
        assert "EvalPython" not in plan and "PythonUDF" not in plan
