"""Whole-run jobs: the prepared panel, merged warnings, provenance, report facts,
driver analysis and the batch run that writes every table.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from ..functions.columns import normalize_county
from ..operators import drivers as DR
from ..operators import external as X
from ..operators import lineage as L
from ..operators import panel as P
from ..operators import quality as Q
from ..operators import text as TX
from ..operators.forest import permutation_importance
from ..session import work_path, work_root
from ..settings import (DRIVERS_NO_DELTAS_WARNING, DRIVERS_NO_FEATURES_WARNING, DRIVERS_NO_SNAPSHOT_WARNING,
                        DRIVERS_OFF_WARNING, FOREST_TREES, PERMUTATION_REPEATS, RunConfig)
from ..sources.tables import Folder, read_panel, read_table
from .steps import Step, run_steps

log = logging.getLogger(__name__)

#: Dated checkpoints that the report lists.
REPORT_CHECKPOINTS = 12
#: Section, key, order and value.
Fact = tuple[str, str, int, str]


def write_by_year(df: DataFrame, path: str) -> DataFrame:
    """Write a panel table partitioned by year and read it back (lineage cut)."""
    df.write.mode("overwrite").partitionBy("year").parquet(path)
    return df.sparkSession.read.parquet(path)


def validated_panel(spark: SparkSession, folder: Folder, config: RunConfig = RunConfig()) -> DataFrame:
    """The prepared clean panel of a raw panel that passes its checks.

    Fails when a required column or an expected year is missing; extra years
    and integrity findings are logged as warnings."""
    raw = read_panel(spark, folder)
    for w in Q.check_coverage(Q.year_coverage(raw, config.expected_years)):
        log.warning(w)
    for r in Q.integrity_warnings(raw, config.tolerance).collect():
        log.warning("%s (%d rows)", r["message"], r["failures"])
    return P.prepared_panel(raw)


def prepare_panel(spark: SparkSession, folder: Folder, out_dir: str | None = None,
                  config: RunConfig = RunConfig()) -> DataFrame:
    """Validate the raw panel, then write the prepared clean panel partitioned by year."""
    path = out_dir or work_path(spark, "prepared_panel")
    return write_by_year(validated_panel(spark, folder, config), path).select(*P.PREPARED_COLUMNS)


def panel_window_written(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The window-year panel written partitioned by year for dashboards."""
    path = out_dir or work_path(spark, "panel_window")
    return write_by_year(P.panel_window(read_panel(spark, folder)), path).select(*P.WINDOW_COLUMNS)


def _enrich_base(raw: DataFrame) -> DataFrame:
    df = P.clean_panel(raw, ["state", "county"])
    return df.withColumn("county_name_norm", normalize_county("county"))


def join_audit_table(spark: SparkSession, folder: str, config: RunConfig = RunConfig()) -> DataFrame:
    registry = read_table(spark, folder, "dataset_registry")
    return X.plan_enrichment(spark, folder, _enrich_base(read_panel(spark, folder)), registry,
                             config.min_match_rate).audit


def warnings_merged(spark: SparkSession, folder: str, config: RunConfig = RunConfig(), audit: DataFrame | None = None,
                    driver_warnings: DataFrame | None = None) -> DataFrame:
    """Load, integrity, text, ingestion and driver warnings with their source.

    A run that has the join audit and the driver job's warnings already passes them."""
    raw = read_panel(spark, folder)
    load = Q.load_warnings(spark, Q.year_coverage(raw, config.expected_years))
    integrity = Q.integrity_warnings(raw, config.tolerance).select(F.lit("integrity").alias("source"), "message")
    text = TX.low_text_warnings(TX.document_text(read_table(spark, folder, "report_pages"), config.min_text_chars))
    ingestion = X.blocked_warnings(join_audit_table(spark, folder, config) if audit is None else audit)
    parts = [load, integrity, text, ingestion]
    if driver_warnings is not None:
        parts.append(driver_warnings)
    elif not config.drivers_enabled:
        parts.append(L.drivers_off_warning(spark))
    return L.warnings_merged(parts)


def provenance(spark: SparkSession, folder: str, run_time: dt.datetime | None = None,
               config: RunConfig = RunConfig(), audit: DataFrame | None = None) -> DataFrame:
    when = run_time or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    return L.provenance(spark, read_table(spark, folder, "dataset_registry"),
                        join_audit_table(spark, folder, config) if audit is None else audit, when)


DRIVER_SCHEMA = ("variant string, target string, feature string, method string, coefficient_or_importance double, "
                 "direction string, notes string")


# Last parts of external columns that name a row instead of measuring something.
IDENTIFIERS = {"source_line", "fips", "fips_code", "geo_id2", "year"}


def driver_features(df: DataFrame, allowed: tuple[str, ...]) -> list[str]:
    """External measures that may explain the shares; ``allowed`` name parts narrow them, none allows all."""
    def measures(field: StructField) -> bool:
        source, _, column = field.name.rpartition("__")
        return source.startswith("ext_") and column.lower() not in IDENTIFIERS and isinstance(field.dataType, NumericType)

    names = [field.name for field in df.schema if measures(field)]
    return [n for n in names if not allowed or any(part in n for part in allowed)]


def driver_analysis(spark: SparkSession, folder: str, config: RunConfig = RunConfig(drivers_enabled=True),
                    trees: int | None = None, enriched: DataFrame | None = None) -> tuple[DataFrame, list[str]]:
    """Ridge and forest importance of the enriched external features, for the
    snapshot levels and the year-to-year changes; returns (rows, warnings).

    A run that has written the ``enriched`` panel already passes it."""
    empty = spark.createDataFrame([], DRIVER_SCHEMA)
    if not config.drivers_enabled:
        return empty, [DRIVERS_OFF_WARNING]
    if enriched is None:
        # read three times (row count, key match, join): computed once
        base = P.prepared_panel(read_panel(spark, folder)).checkpoint(eager=True)
        enriched = X.apply_enrichment(base, X.plan_enrichment(
            spark, folder, base, read_table(spark, folder, "dataset_registry"), config.min_match_rate)).checkpoint(eager=True)
    features = driver_features(enriched, config.feature_allowlist)
    if not features:
        return empty, [DRIVERS_NO_FEATURES_WARNING]
    warnings: list[str] = []
    parts = []
    snap = enriched.where(F.col("year") == config.snapshot_year)
    if snap.isEmpty():
        return empty, [DRIVERS_NO_SNAPSHOT_WARNING]
    snap = DR.impute(snap.select("fips", "year", F.coalesce("alice_pct", F.lit(0.0)).alias("alice_pct"),
                                 F.coalesce("poverty_pct", F.lit(0.0)).alias("poverty_pct"), *features), features
                     ).checkpoint(eager=True)
    parts.append(("snapshot", snap, {"alice_pct": "alice_pct", "poverty_pct": "poverty_pct"}))
    from pyspark.sql import Window
    w = Window.partitionBy("fips").orderBy("year")
    deltas = enriched.select("fips", "year", *features,
                             (F.col("alice_pct") - F.lag("alice_pct").over(w)).alias("delta_alice_pct"),
                             (F.col("poverty_pct") - F.lag("poverty_pct").over(w)).alias("delta_poverty_pct"))
    deltas = deltas.where(F.col("delta_alice_pct").isNotNull() & F.col("delta_poverty_pct").isNotNull())
    if deltas.isEmpty():
        warnings.append(DRIVERS_NO_DELTAS_WARNING)
    else:
        parts.append(("deltas", DR.impute(deltas, features).checkpoint(eager=True),
                      {"delta_alice_pct": "delta_alice_pct", "delta_poverty_pct": "delta_poverty_pct"}))
    rows = []
    for variant, df, targets in parts:
        for name, col in targets.items():
            coef = DR.ridge_coefficients(df, features, col)
            for f, c in zip(features, coef):
                rows.append((variant, name, f, "ridge", float(abs(c)), DR.direction(float(c)),
                             "size of the ridge coefficient, features standardised"))
            imp = permutation_importance(df, features, col, DR.ROW_KEY, trees or FOREST_TREES, PERMUTATION_REPEATS, config.seed)
            for f in features:
                rows.append((variant, name, f, "rf_permutation", imp[f], "positive_signal",
                             "loss of R2 when the feature is shuffled; says nothing about causes"))
    return spark.createDataFrame(rows, DRIVER_SCHEMA), warnings


def report_facts(spark: SparkSession, folder: str, config: RunConfig = RunConfig()) -> DataFrame:
    """The numbers behind the written report as (section, key, ord, value) rows."""
    from . import queries as QY
    from ..operators import peers as PR

    def anomalies() -> list[Fact]:
        return [("anomalies", "flagged", 1, str(QY.find_anomalies(spark, folder).count()))]

    def target() -> list[Fact]:
        county = config.target_county or PR.default_target(read_table(spark, folder, "neighbor_lists"))
        if not county:
            return []
        hit = (QY.snapshot_rankings(spark, folder, config.snapshot_year).where(F.lower("county") == county.lower())
               .orderBy("fips").select("fips", "rank_alice", "rank_poverty").first())
        return [("target", "county", 1, county)] + ([
            ("target", "fips", 1, hit["fips"]), ("target", "rank_alice", 1, str(hit["rank_alice"])),
            ("target", "rank_poverty", 1, str(hit["rank_poverty"]))] if hit else [])

    def clusters() -> list[Fact]:
        model = QY.cluster_candidates(spark, folder).where("chosen").first()
        return [("clusters", "model", 1, model["model"]), ("clusters", "silhouette", 1, repr(model["silhouette"])),
                ("clusters", "davies_bouldin", 1, repr(model["davies_bouldin"]))] if model else []

    def extremes() -> list[Fact]:
        return [(f"{r['end']}_{r['metric']}", r["fips"], int(r["position"]), f"{r['county']}: {r['value_text']}")
                for r in QY.top_bottom(spark, folder, config.snapshot_year).collect()]

    def checkpoints() -> list[Fact]:
        first = QY.checkpoints(spark, folder).orderBy("doc_id", "page_number", "line_number", "match_index").limit(REPORT_CHECKPOINTS)
        return [("checkpoints", r["checkpoint_name"], i, f"{r['date']}: {r['description']}") for i, r in enumerate(first.collect(), start=1)]

    def warnings() -> list[Fact]:
        # Short documents all give the same text warning, so different messages are few.
        found = warnings_merged(spark, folder, config).groupBy("source", "message").count().orderBy("source", "message")
        return [("warnings", r["source"], i, r["message"] + (f" ({r['count']} times)" if r["count"] > 1 else ""))
                for i, r in enumerate(found.collect(), start=1)]

    work_root(spark)
    sections = (anomalies, target, clusters, extremes, checkpoints, warnings)
    with ThreadPoolExecutor(len(sections)) as pool:  # no section needs another, and each has many short jobs
        return L.facts(spark, [row for rows in pool.map(lambda section: section(), sections) for row in rows])


EXTERNAL = ("area_households", "dataset_registry", "ext_housing", "ext_transit", "ext_labor", "ext_archives")


def whole_run(spark: SparkSession, folder: Folder, config: RunConfig = RunConfig()) -> dict[str, Step]:
    """All steps of a run, in order. What several steps need is worked out once, and only if one of them runs."""
    from . import queries as QY
    panel = ("area_households",)
    clusters = cache(lambda: QY.clustered(spark, folder))
    target = {"target": config.target_county}

    @cache
    def enrichment() -> tuple[DataFrame, X.EnrichmentPlan]:
        base = P.prepared_panel(read_panel(spark, folder)).checkpoint(eager=True)
        return base, X.plan_enrichment(spark, folder, base, read_table(spark, folder, "dataset_registry"), config.min_match_rate)

    drivers = {"enabled": config.drivers_enabled, "allowed": config.feature_allowlist, "seed": config.seed,
               "year": config.snapshot_year, "rate": config.min_match_rate}
    fitted: list[tuple[DataFrame, list[str]]] = []

    def models(enriched: DataFrame) -> tuple[DataFrame, list[str]]:
        if not fitted:
            fitted.append(driver_analysis(spark, folder, config, enriched=enriched))
        return fitted[0]

    year, rate = {"year": config.snapshot_year}, {"rate": config.min_match_rate}
    return {
        "prepare_panel": Step(panel, lambda read: validated_panel(spark, folder, config), {
            "years": config.expected_years, "tolerance": config.tolerance}, by_year=True),
        "panel_window": Step(panel, lambda read: QY.panel_window(spark, folder), by_year=True),
        "year_coverage": Step(panel, lambda read: QY.year_coverage(spark, folder)),
        "integrity_warnings": Step(panel, lambda read: QY.integrity_warnings(spark, folder)),
        "snapshot_rankings": Step(panel, lambda read: QY.snapshot_rankings(spark, folder, config.snapshot_year), year),
        "top_bottom": Step(panel, lambda read: QY.top_bottom(spark, folder, config.snapshot_year), year),
        "rank_by_year": Step(panel, lambda read: QY.rank_by_year(spark, folder)),
        "rank_changes": Step(panel, lambda read: QY.rank_changes(spark, folder)),
        "compute_trends": Step(panel, lambda read: QY.compute_trends(spark, folder)),
        "checkpoints": Step(("report_pages",), lambda read: QY.checkpoints(spark, folder)),
        "document_text": Step(("report_pages",), lambda read: QY.document_text(spark, folder)),
        "join_audit": Step(EXTERNAL, lambda read: enrichment()[1].audit, rate),
        "enriched_panel": Step(EXTERNAL, lambda read: X.apply_enrichment(*enrichment()), rate, by_year=True),
        "pca_loadings": Step(panel, lambda read: QY.pca_loadings(spark, folder)),
        "pca_variance": Step(panel, lambda read: QY.pca_variance(spark, folder)),
        "cluster_candidates": Step(panel, lambda read: QY.cluster_candidates(spark, folder, clusters())),
        "clusters": Step(panel, lambda read: QY.cluster_distance(spark, folder, clusters())),
        "anomalies": Step(panel, lambda read: QY.find_anomalies(spark, folder)),
        "peers": Step((*panel, "neighbor_lists"), lambda read: QY.peers(spark, folder, config.target_county, clusters()), target),
        "neighbors_compare": Step((*panel, "neighbor_lists"), lambda read: QY.neighbors_compare(spark, folder, config.target_county),
                                  target),
        "drivers": Step(EXTERNAL, lambda read: models(read("enriched_panel"))[0], drivers, after=("enriched_panel",)),
        "driver_warnings": Step(EXTERNAL, lambda read: spark.createDataFrame([("drivers", w) for w in models(
            read("enriched_panel"))[1]], "source string, message string"), drivers, after=("enriched_panel",)),
        "registry": Step(("dataset_registry", "recommendations"), lambda read: QY.register_recommendations(spark, folder, config.mode),
                         {"mode": config.mode}),
        "provenance": Step(EXTERNAL, lambda read: provenance(spark, folder, None, config, read("join_audit")), rate, after=("join_audit",)),
        "warnings_merged": Step((*EXTERNAL, "report_pages"), lambda read: warnings_merged(
            spark, folder, config, read("join_audit"), read("driver_warnings")), {
            "years": config.expected_years, "tolerance": config.tolerance, "characters": config.min_text_chars},
            after=("join_audit", "driver_warnings")),
    }


def run_all(spark: SparkSession, folder: Folder, out_dir: str | None = None, config: RunConfig = RunConfig()) -> DataFrame:
    """Run every batch job and write each result as a table under ``out_dir``; ``steps.read_result`` reads them.

    A run over the ``out_dir`` of an earlier one, finished or not, repeats only steps whose
    inputs or settings have changed. Returns one row a step: whether it ran, and its rows."""
    work_root(spark)
    out = (out_dir or work_path(spark, "run")).rstrip("/")
    return spark.createDataFrame(list(run_steps(spark, folder, out, whole_run(spark, folder, config))),
                                 "step string, action string, rows bigint")


def driver_analysis_table(spark: SparkSession, folder: str) -> DataFrame:
    """Driver rows with drivers switched on and every enriched external feature allowed."""
    rows, warnings = driver_analysis(spark, folder, RunConfig(drivers_enabled=True))
    for w in warnings:
        log.warning(w)
    return rows


def run_all_table(spark: SparkSession, folder: str) -> DataFrame:
    """The batch run with the driver models, written under the work folder."""
    return run_all(spark, folder, config=RunConfig(drivers_enabled=True))
