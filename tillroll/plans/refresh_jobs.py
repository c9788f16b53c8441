"""The whole chain in one run: clean, load, then recompute the dashboard and mining figures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillroll import runtime
from tillroll.plans.dashboard_jobs import dashboard_refresh
from tillroll.plans.mining_jobs import mining_run
from tillroll.plans.warehouse_jobs import LOAD_ORDER, load_clean_lines, stage_clean_lines
from tillroll.sources.store import Warehouse
from tillroll.sources.tables import table_path


def refresh_into(
    spark: SparkSession, tables_dir: str, work: str, as_of: dt.datetime | None = None, **selection
) -> DataFrame:
    """Load ``invoice_lines`` into a copy of the warehouse tables and return the dashboard figures of the copy.

    The new folder ``work`` holds the run's tables afterwards: ``clean_invoice_lines``, the grown ``warehouse``,
    ``rows_added`` per table, ``mining_run`` and ``dashboard_refresh``.  The given tables stay as they
    are.  Any error fails the run.
    """
    clean = stage_clean_lines(spark, tables_dir, work, as_of)
    loaded = Warehouse(spark, f"{work}/added", base=tables_dir)
    added = load_clean_lines(clean, loaded)
    spark.createDataFrame([(t, added[t]) for t in LOAD_ORDER], "table_name string, rows_added bigint").write.parquet(f"{work}/rows_added")
    grown = f"{work}/warehouse"
    for name in LOAD_ORDER:
        loaded.read(name).write.parquet(table_path(grown, name))
    mining_run(spark, grown).write.parquet(f"{work}/mining_run")
    dashboard_refresh(spark, grown, **selection).write.parquet(f"{work}/dashboard_refresh")
    return spark.read.parquet(f"{work}/dashboard_refresh")


def full_refresh(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None, **selection) -> DataFrame:
    """Every dashboard figure after the received lines are cleaned and loaded, with all tables of the run kept."""
    return refresh_into(spark, tables_dir, runtime.new_work_dir(spark, "refresh"), as_of, **selection)
