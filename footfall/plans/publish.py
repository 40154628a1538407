"""Publish the data for the three charts: event type mix, hourly trend and top error users."""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_format, lit

from footfall.operators import errors, traffic
from footfall.operators.frames import union_by_name
from footfall.schema import columns
from footfall.sources.table import Table

TYPE_MIX = "1_type_mix"
HOURLY_TREND = "2_hourly_trend"
ERROR_USERS = "3_error_users"

# Files this process wrote to each report folder, which it may delete when republishing.
_OWN_FILES: dict[str, set[str]] = defaultdict(set)


def publish_reports(
    events: DataFrame, sessions: DataFrame, users: DataFrame, folder: str
) -> dict[str, DataFrame]:
    """Write each report to its own table under ``folder`` and return the published DataFrames.

    Each report is overwritten atomically, so readers never see a partial report.
    Files written by an earlier process are not deleted; see :func:`get_current_paths`.
    """
    top_error_users = errors.get_top_error_users(
        errors.compute_error_rates(events, sessions, users)
    )
    reports = {
        TYPE_MIX: traffic.compute_type_share(events),
        HOURLY_TREND: traffic.count_by_hour(events),
        ERROR_USERS: errors.with_chart_labels(top_error_users),
    }
    published = {}
    for name, report in reports.items():
        sort_cols = ["place"] if "place" in report.columns else ["hour", "event_type"]
        spark = report.sparkSession
        path = f"{folder}/{name}"
        table = Table(
            spark, path, report.schema, sort_by=sort_cols, own_files=_OWN_FILES[path]
        )
        table.replace(report, arrange=False)
        published[name] = table.read()
    return published


def get_current_paths(spark: SparkSession, folder: str) -> dict[str, str]:
    """Map each published report to a plain Parquet folder containing only its current rows."""
    names = (TYPE_MIX, HOURLY_TREND, ERROR_USERS)
    tables = {name: Table(spark, f"{folder}/{name}", columns()) for name in names}
    return {
        n: t.folder / current
        for n, t in tables.items()
        for [current] in t.folders().values()
    }


def combine_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """Union the three published reports into a common schema."""
    all_time = lit("all")
    hour = date_format("hour", "yyyy-MM-dd HH")
    report_dfs = [
        reports[TYPE_MIX].select(lit("type"), "event_type", all_time, "total", "pct"),
        reports[HOURLY_TREND].select(
            lit("hour"), "event_type", hour, "total", lit(None)
        ),
        reports[ERROR_USERS].select(
            lit("user"), "user_id", all_time, "total_events", "error_rate_pct"
        ),
    ]
    return union_by_name(
        df.toDF("report", "item", "period", "total", "pct") for df in report_dfs
    )
