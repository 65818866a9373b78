"""The clean panel and the operators that read deliveries directly.

The raw table holds one row per area, year and delivery. The clean panel keeps,
per (geo_id2, year), the delivery with the latest ``loaded_at`` (ties: larger
households, then larger alice_households, nulls lowest). It is computed with one
hash/sort aggregate over a struct whose leading fields are the ordering keys. A
large panel is dealt to more tasks first, so that each sorts a bounded part of it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import (normalize_county, pad_code, ratio_zero_default, round_half_even,
                                 share)
from ..functions.tasks import in_small_tasks
from ..settings import ROUND_DECIMALS, WINDOW_YEARS

KEY = ("geo_id2", "year")
# Delivery order: latest load first, then larger households and ALICE counts; the
# remaining counts and thresholds only make the choice deterministic.
_ORDER = ("loaded_at", "households", "alice_households", "poverty_households",
          "above_alice_households", "threshold_under_65", "threshold_65_plus")
COUNT_COLUMNS = ("households", "poverty_households", "alice_households", "above_alice_households")


def latest_deliveries(raw: DataFrame, columns: list[str] | tuple[str, ...] | None = None,
                      as_of: Column | None = None) -> DataFrame:
    """Per (geo_id2, year) with a non-null year, the latest delivery.

    ``columns`` limits the carried columns (the scan then reads only those);
    ``as_of`` keeps only deliveries loaded at or before that time.
    """
    carried = [c for c in (columns or raw.columns) if c not in KEY and c not in _ORDER]
    rows = raw.where(F.col("year").isNotNull())
    if as_of is not None:
        rows = rows.where(F.col("loaded_at") <= as_of)
    packed = F.struct(*[F.col(c) for c in (*_ORDER, *carried)])
    latest = in_small_tasks(rows, *KEY).groupBy(*KEY).agg(F.max(packed).alias("_d"))
    return latest.select(*KEY, *[F.col(f"_d.{c}").alias(c) for c in (*_ORDER, *carried)])


def clean_panel(raw: DataFrame, columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Latest delivery per area and year, with ``fips`` (geo_id2 zero-padded to 5)."""
    return latest_deliveries(raw, columns).withColumn("fips", pad_code("geo_id2"))


def with_shares(df: DataFrame) -> DataFrame:
    """Add alice_pct, poverty_pct, above_alice_pct (part / households, null when the
    total is 0 or null or the part null) and gap_pct = alice_pct - poverty_pct, for the
    parts the frame carries."""
    present = set(df.columns)
    for out, part in (("alice_pct", "alice_households"), ("poverty_pct", "poverty_households"),
                      ("above_alice_pct", "above_alice_households")):
        if part in present:
            df = df.withColumn(out, share(part, "households"))
    if {"alice_households", "poverty_households"} <= present:
        df = df.withColumn("gap_pct", F.col("alice_pct") - F.col("poverty_pct"))
    return df


PREPARED_COLUMNS = (
    "fips", "year", "geo_id2", "state", "county", "county_name_norm", "households",
    "poverty_households", "alice_households", "above_alice_households", "threshold_under_65",
    "threshold_65_plus", "alice_pct", "poverty_pct", "above_alice_pct", "gap_pct",
    "alice_to_poverty_ratio", "alice_pct_rounded", "poverty_pct_rounded",
    "above_alice_pct_rounded", "gap_pct_rounded",
)


def prepared_panel(raw: DataFrame, decimals: int = ROUND_DECIMALS) -> DataFrame:
    """Clean panel with keys and derived metrics, counts as delivered."""
    df = clean_panel(raw, ["state", "county", "poverty_households", "above_alice_households",
                           "threshold_under_65", "threshold_65_plus"])
    df = with_shares(df)
    df = (df.withColumn("county_name_norm", normalize_county("county"))
          .withColumn("alice_to_poverty_ratio",
                      ratio_zero_default("alice_households", "poverty_households")))
    for c in ("alice_pct", "poverty_pct", "above_alice_pct", "gap_pct"):
        df = df.withColumn(f"{c}_rounded", round_half_even(c, decimals))
    return df.select(*PREPARED_COLUMNS)


WINDOW_COLUMNS = (
    "fips", "year", "state", "county", "households", "poverty_households", "alice_households",
    "above_alice_households", "alice_pct", "poverty_pct", "above_alice_pct", "gap_pct",
)


def panel_window(raw: DataFrame, years: tuple[int, ...] = WINDOW_YEARS) -> DataFrame:
    """Clean-panel rows of the window years, with shares, for dashboards.

    The year filter sits below the aggregate, so it reaches the Parquet scan.
    """
    rows = raw.where(F.col("year").isin(list(years)))
    df = clean_panel(rows, ["state", "county", "poverty_households", "above_alice_households"])
    return with_shares(df).select(*WINDOW_COLUMNS)


AS_OF_COLUMNS = ("geo_id2", "year", "loaded_at", "state", "county", "households",
                 "poverty_households", "alice_households", "above_alice_households")

DEFAULT_AS_OF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def panel_as_of(raw: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The panel as known at ``as_of``: latest delivery loaded at or before it."""
    ts = F.lit(as_of).cast("timestamp")
    df = latest_deliveries(raw, ["state", "county", "poverty_households", "above_alice_households"],
                           as_of=ts)
    return df.select(*AS_OF_COLUMNS)


def key_duplicates(raw: DataFrame) -> DataFrame:
    """Area-years delivered more than once: exact repeats vs differing restatements.

    Rows are first grouped by key and whole row (nulls equal to nulls), which
    collapses exact repeats map-side; a second aggregate counts per key.
    """
    others = [c for c in raw.columns if c not in KEY]
    rows = raw.where(F.col("year").isNotNull())
    per_row = (rows.groupBy("geo_id2", "year", F.struct(*others).alias("_row"))
               .agg(F.count(F.lit(1)).alias("_n")))
    per_key = per_row.groupBy("geo_id2", "year").agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("_row.loaded_at").alias("deliveries"))
    return (per_key.where(F.col("rows") >= 2)
            .select("geo_id2", "year", F.col("rows").cast("bigint").alias("rows"),
                    "distinct_rows", "deliveries",
                    (F.col("distinct_rows") > 1).alias("differing")))


def restatement_log(raw: DataFrame) -> DataFrame:
    """Area-years restated by a later delivery, with first and latest totals.

    Identical rows count once. Per (key, loaded_at) the larger households wins;
    then per key the earliest and latest delivery are picked with min/max over
    (loaded_at, households) structs, all in partial aggregates.
    """
    cols = raw.columns
    rows = raw.where(F.col("year").isNotNull()).dropDuplicates(cols)
    per_time = rows.groupBy("geo_id2", "year", "loaded_at").agg(
        F.max(F.struct(F.col("households").isNotNull().alias("_nn"),
                       F.col("households"))).alias("_h"),
        F.count(F.lit(1)).alias("_versions"))
    per_key = per_time.groupBy("geo_id2", "year").agg(
        F.count(F.lit(1)).alias("_times"),
        F.sum("_versions").alias("versions"),
        F.min(F.struct("loaded_at", F.col("_h.households").alias("h"))).alias("_first"),
        F.max(F.struct("loaded_at", F.col("_h.households").alias("h"))).alias("_last"))
    return (per_key.where(F.col("_times") >= 2)
            .select("geo_id2", "year",
                    F.col("_first.loaded_at").alias("first_loaded_at"),
                    F.col("_last.loaded_at").alias("last_loaded_at"),
                    F.col("_first.h").alias("households_first"),
                    F.col("_last.h").alias("households_last"),
                    (F.col("_last.h") - F.col("_first.h")).alias("households_change"),
                    F.col("versions").cast("bigint").alias("versions")))


def county_rollup(raw: DataFrame) -> DataFrame:
    """Clean panel summed to (state, normalised county, year), with shares of the sums."""
    df = clean_panel(raw, ["state", "county", "poverty_households", "above_alice_households"])
    df = df.withColumn("county_name_norm", normalize_county("county"))
    out = df.groupBy("state", "county_name_norm", "year").agg(
        F.count(F.lit(1)).alias("areas"),
        *[F.sum(c).alias(c) for c in COUNT_COLUMNS])
    return out.select("state", "county_name_norm", "year", "areas", *COUNT_COLUMNS,
                      share("alice_households", "households").alias("alice_pct"),
                      share("poverty_households", "households").alias("poverty_pct"))


def anomaly_features(raw: DataFrame) -> DataFrame:
    """Per area-year: change of ALICE and poverty share since the previous available
    year of the same area, the gap, and which shift dominates.

    The window is partitioned by area, so it spreads over all tasks; each area
    holds at most a few dozen years.
    """
    from pyspark.sql import Window
    df = with_shares(clean_panel(raw, ["state", "county", "poverty_households"]))
    w = Window.partitionBy("fips").orderBy("year")
    d_a = F.col("alice_pct") - F.lag("alice_pct").over(w)
    d_p = F.col("poverty_pct") - F.lag("poverty_pct").over(w)
    df = df.select("fips", "year", "county", "state", d_a.alias("delta_alice"),
                   d_p.alias("delta_poverty"), "gap_pct")
    reason = F.when(F.abs("delta_alice") >= F.abs("delta_poverty"), F.lit("ALICE_pct shift dominates")) \
        .otherwise(F.lit("Poverty_pct shift dominates"))
    return df.withColumn("reason", reason)


def distinct_areas_approx(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct areas per (state, year) with HyperLogLog++; exact row counts."""
    rows = raw.where(F.col("year").isNotNull())
    return rows.groupBy("state", "year").agg(
        F.approx_count_distinct("geo_id2", rsd).alias("areas_estimate"),
        F.count(F.lit(1)).alias("rows"))


QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def share_quantiles_approx(raw: DataFrame, quantiles: tuple[float, ...] = QUANTILES,
                           accuracy: int = 10000) -> DataFrame:
    """Approximate ALICE-share quantiles per year (rank error about n / accuracy)."""
    df = clean_panel(raw, ["alice_households"]).withColumn(
        "alice_pct", share("alice_households", "households"))
    agg = df.where(F.col("alice_pct").isNotNull()).groupBy("year").agg(
        F.percentile_approx("alice_pct", list(quantiles), accuracy).alias("_v"),
        F.count(F.lit(1)).alias("n"))
    qs = F.array(*[F.lit(q) for q in quantiles])
    zipped = F.arrays_zip(qs.alias("q"), F.col("_v").alias("value"))
    return (agg.select("year", "n", F.explode(zipped).alias("_z"))
            .select("year", F.col("_z.q").alias("q"), F.col("_z.value").alias("value"), "n"))
