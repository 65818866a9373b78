"""Result tables written out for dashboards, each in its report order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import drivers as DR
from ..operators import ranking as R
from ..session import work_path
from ..settings import SNAPSHOT_YEAR
from ..sources.exports import read_ordered_csv, write_ordered_csv
from ..sources.tables import read_panel, read_table
from .steps import finished_steps, read_result

#: Report order of the tables that have one; all others go by their columns from left to right.
RESULT_ORDER = {
    "snapshot_rankings": (F.desc_nulls_last, "score_weighted", "fips"),
    "anomalies": (F.desc_nulls_last, "anomaly_score", "fips", "year"),
    "ridge_drivers": ("target", "method", F.desc_nulls_last, "importance", "feature"),
    "drivers": ("variant", "target", "method", F.desc_nulls_last, "coefficient_or_importance", "feature"),
}


def report_order(name: str, table: DataFrame) -> list:
    """Columns to sort a result table by; a direction applies to the column after it."""
    out, direction = [], None
    for part in RESULT_ORDER.get(name, table.columns):
        if callable(part):
            direction = part
        else:
            out.append((direction or F.asc_nulls_last)(part))
            direction = None
    return out


def export_run(spark: SparkSession, run: str, out: str) -> list[str]:
    """Write every result table of the run under ``run`` as CSV to ``out/<step>``; names those that have rows."""
    names = sorted(r["step"] for r in finished_steps(spark, run).select("step").distinct().collect())
    tables = {name: read_result(spark, run, name) for name in names}
    return [name for name, table in tables.items() if write_ordered_csv(table, f"{out}/{name}", report_order(name, table))]


def dashboard_exports(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rankings and ridge drivers of the snapshot year as CSV files, and their lines read back from these.

    Returns ``export``, ``line`` (from 1), ``item`` (area or feature), ``label`` (county or target) and ``value``."""
    out = out or work_path(spark, "exports")
    raw = read_panel(spark, folder)
    # Of deliveries that differ in nothing that decides, the one with more households in poverty counts.
    snap = R.snapshot(raw, SNAPSHOT_YEAR, ["poverty_households", "above_alice_households", "state", "county"])
    jobs = {f"snapshot_{SNAPSHOT_YEAR}": ("snapshot_rankings", R.snapshot_rankings(snap), "fips", "county", "score_weighted"),
            f"drivers_{SNAPSHOT_YEAR}": ("ridge_drivers", DR.ridge_drivers(raw, read_table(spark, folder, "ext_transit")),
                                         "feature", "target", "importance")}
    lines = [spark.createDataFrame([], "export string, line long, item string, label string, value double")]
    for name, (result, table, item, label, value) in jobs.items():
        table.write.parquet(f"{out}/tables/{name}")
        table = spark.read.parquet(f"{out}/tables/{name}")
        if write_ordered_csv(table, f"{out}/{name}", report_order(result, table)):
            lines.append(read_ordered_csv(spark, f"{out}/{name}", table.schema).select(
                F.lit(name).alias("export"), "line", F.col(item).alias("item"), F.col(label).alias("label"), F.col(value).alias("value")))
    return reduce(DataFrame.union, lines)
