"""The whole chain: figures follow the loaded facts, and a run without clean lines changes nothing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll import runtime
from tillroll.plans import dashboard_jobs, refresh_jobs
from tillroll.sources.tables import table_path


def figures(rows):
    return {(r.figure, r.key): r.value for r in rows.collect()}


def test_figures_follow_the_loaded_facts(spark):
    tables, work = data_dir("sf0.001"), runtime.new_work_dir(spark, "test")
    after = figures(refresh_jobs.refresh_into(spark, tables, work))
    before = figures(dashboard_jobs.dashboard_refresh(spark, tables))
    stored = spark.read.parquet(table_path(tables, "sales_fact"))
    grown = spark.read.parquet(table_path(f"{work}/warehouse", "sales_fact"))
    added = {r.table_name: r.rows_added for r in spark.read.parquet(f"{work}/rows_added").collect()}
    assert grown.count() - stored.count() == added["sales_fact"] > 0
    new_revenue = spark.read.parquet(table_path(f"{work}/added", "sales_fact")).agg(F.sum("total_price")).first()[0]
    assert after["total_sales", None] == pytest.approx(before["total_sales", None] + new_revenue)
    assert spark.read.parquet(f"{work}/mining_run").count() > 0


def test_no_clean_lines_leave_the_figures_alone(spark):
    tables = data_dir("sf0.001")
    after = figures(refresh_jobs.full_refresh(spark, tables, as_of=dt.datetime(2010, 1, 1)))
    assert after == pytest.approx(figures(dashboard_jobs.dashboard_refresh(spark, tables)))
