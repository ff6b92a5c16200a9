"""The closing report of a run, kept in an append-only log."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger import schemas as S
from tripledger.functions.calendar import ntz_literal
from tripledger.operators.reporting import business_analytics
from tripledger.sources.warehouse import Warehouse, nothing_there, utc_now

LOG_SCHEMA = "run_id string, logged_at timestamp_ntz, report string, rank int, item string, value decimal(20,2)"


def _log_path(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/audit/business_analytics"


def log_business_analytics(warehouse: Warehouse, run_id: str, limit: int = 10) -> DataFrame:
    """Report the highest rows of each published mart, add them to the log, and return what was logged."""
    marts = {t.name: warehouse.read(t.name) for t in S.GOLD_TABLES}
    now = utc_now()
    report = business_analytics(marts, warehouse.read(S.SILVER_ZONES.name), limit)
    entry = report.select(F.lit(run_id).alias("run_id"), ntz_literal(now).alias("logged_at"), "*")
    # A few dozen rows, in one file.
    entry.coalesce(1).write.mode("append").parquet(_log_path(warehouse))
    return logged_analytics(warehouse).where((F.col("run_id") == run_id) & (F.col("logged_at") == ntz_literal(now))).drop(
        "run_id", "logged_at")


def logged_analytics(warehouse: Warehouse) -> DataFrame:
    """Every report that runs have logged."""
    try:
        return warehouse.spark.read.schema(LOG_SCHEMA).parquet(_log_path(warehouse))
    except AnalysisException as error:
        if not nothing_there(error):
            raise
        return warehouse.spark.createDataFrame([], LOG_SCHEMA)
