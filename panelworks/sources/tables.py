"""Readers for the delivered tables.

Every table is one Parquet dataset named ``<name>.parquet`` inside a folder.
The readers are lazy: Catalyst prunes the columns a job does not use and pushes
filters into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

#: Where tables are: a folder with all of them, or the path of each.
Folder = str | Mapping[str, str]

# Raw panel columns a delivery must carry.
PANEL_COLUMNS: tuple[str, ...] = (
    "geo_id2", "year", "state", "state_abbr", "county", "geo_display_label", "households",
    "poverty_households", "alice_households", "above_alice_households", "threshold_under_65",
    "threshold_65_plus", "source", "loaded_at",
)

EXTERNAL_TABLES: tuple[str, ...] = ("ext_housing", "ext_transit", "ext_labor", "ext_archives")


def table_path(folder: Folder, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet" if isinstance(folder, str) else folder[name]


def read_table(spark: SparkSession, folder: Folder, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def require_columns(df: DataFrame, required: tuple[str, ...] | list[str], what: str) -> None:
    """Fail at plan time when a required column is absent (no data is read)."""
    present = {c.lower() for c in df.columns}
    missing = [c for c in required if c.lower() not in present]
    if missing:
        raise ValueError(f"{what} is missing required columns: {', '.join(missing)}")


def read_panel(spark: SparkSession, folder: Folder) -> DataFrame:
    """The raw panel deliveries, checked for the required columns."""
    df = read_table(spark, folder, "area_households")
    require_columns(df, PANEL_COLUMNS, "area_households")
    return df
