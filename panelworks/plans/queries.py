"""Job entry points: each takes a session and the folder holding the tables and
returns the result DataFrame. They read only the tables they need; the operators
they call are plain DataFrame -> DataFrame functions.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window

from ..operators import panel as P
from ..operators import external as X
from ..operators import registry as RG
from ..operators import features as FE
from ..session import work_path, work_root
from pyspark.sql import functions as F
from ..functions.columns import prefix_for
from ..sources import archives as A
from ..settings import CLUSTER_KS, LOW_TEXT_WARNING, SNAPSHOT_YEAR
from ..sources.tables import read_panel, read_table

log = logging.getLogger(__name__)

#: Time that an audit run is recorded under unless given.
DEFAULT_RUN_AT = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def prepare_panel_table(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_panel(spark, folder)
    return P.prepared_panel(raw)


def panel_window(spark: SparkSession, folder: str) -> DataFrame:
    return P.panel_window(read_panel(spark, folder))


def panel_as_of(spark: SparkSession, folder: str, as_of: dt.datetime = P.DEFAULT_AS_OF) -> DataFrame:
    return P.panel_as_of(read_panel(spark, folder), as_of)


def key_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return P.key_duplicates(read_panel(spark, folder))


def restatement_log(spark: SparkSession, folder: str) -> DataFrame:
    return P.restatement_log(read_panel(spark, folder))


def county_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return P.county_rollup(read_panel(spark, folder))


def anomaly_features(spark: SparkSession, folder: str) -> DataFrame:
    return P.anomaly_features(read_panel(spark, folder))


def distinct_areas_approx(spark: SparkSession, folder: str) -> DataFrame:
    return P.distinct_areas_approx(read_panel(spark, folder))


def share_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return P.share_quantiles_approx(read_panel(spark, folder))


# ---------------------------------------------------------------- external tables

def _enrich_base(spark: SparkSession, folder: str) -> DataFrame:
    """Clean panel carrying the columns enrichment joins and reports on."""
    from ..functions.columns import normalize_county
    df = P.clean_panel(read_panel(spark, folder), ["state", "county"])
    return df.withColumn("county_name_norm", normalize_county("county"))


def external_key_index(spark: SparkSession, folder: str) -> DataFrame:
    return X.external_key_index(spark, folder)


def external_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return X.housing_dedup(read_table(spark, folder, "ext_housing"))


HOUSING_DATASET = "Housing Cost Burden by Area"
LABOR_DATASET = "County Labor Force Snapshot"
BROADBAND_DATASET = "Broadband Availability (archived)"


def enrich_housing(spark: SparkSession, folder: str) -> DataFrame:
    """Housing table joined on (fips, year), first delivered line per key."""
    side = X.external_side(spark, folder, "ext_housing", X.FIPS_KEYS)
    base = _enrich_base(spark, folder).select("fips", "year", "households")
    return X.enrich(base, side.frame, X.FIPS_KEYS, prefix_for(HOUSING_DATASET))


def enrich_labor_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Labor table joined on (normalised county, state, year), the fallback key."""
    side = X.external_side(spark, folder, "ext_labor", X.NAME_KEYS)
    base = _enrich_base(spark, folder).select("fips", "year", "county_name_norm", "state")
    return X.enrich(base, side.frame, X.NAME_KEYS, prefix_for(LABOR_DATASET))


def archive_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines of the delivered archives; rejected archives are written beside them and counted in the log."""
    out = work_path(spark, "archives")
    A.parse_archives(read_table(spark, folder, "ext_archives")).write.parquet(f"{out}/parsed")
    parsed = spark.read.parquet(f"{out}/parsed")
    A.archive_rejects(parsed).write.parquet(f"{out}/rejects")
    rejected = spark.read.parquet(f"{out}/rejects").count()
    if rejected:
        log.warning("%d archives rejected, listed with reasons in %s/rejects", rejected, out)
    return A.archive_rows(parsed)


def archive_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return A.archive_rejects(A.parse_archives(read_table(spark, folder, "ext_archives")))


def enrich_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Broadband shares from the archives joined on (fips, year)."""
    side = X.external_side(spark, folder, "ext_archives", X.FIPS_KEYS)
    base = _enrich_base(spark, folder).select("fips", "year")
    return X.enrich(base, side.frame, X.FIPS_KEYS, prefix_for(BROADBAND_DATASET))


def join_audit(spark: SparkSession, folder: str) -> DataFrame:
    registry = read_table(spark, folder, "dataset_registry")
    audit = X.plan_enrichment(spark, folder, _enrich_base(spark, folder), registry).audit
    for row in X.blocked_warnings(audit).collect():  # at most one a registered dataset
        log.warning(row["message"])
    return audit


def enriched_with(spark: SparkSession, folder: str, registry: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """``(panel, audit)``: the panel with every dataset of ``registry`` that passes its checks, written by year to ``out``.

    Each blocked dataset gives one warning."""
    base = P.prepared_panel(read_panel(spark, folder))
    plan = X.plan_enrichment(spark, folder, base, registry)
    X.apply_enrichment(base, plan).write.partitionBy("year").parquet(out)
    for row in X.blocked_warnings(plan.audit).collect():  # at most one a registered dataset
        log.warning(row["message"])
    return spark.read.parquet(out), plan.audit


def enrich_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared panel with every approved dataset that passes its checks."""
    registry = read_table(spark, folder, "dataset_registry")
    base = P.prepared_panel(read_panel(spark, folder))
    plan = X.plan_enrichment(spark, folder, base, registry)
    return X.apply_enrichment(base, plan)


def dataset_slugs(spark: SparkSession, folder: str) -> DataFrame:
    return X.dataset_slugs(read_table(spark, folder, "dataset_registry"))


# ---------------------------------------------------------------- recommendations


# ---------------------------------------------------------------- registry

def _registry_written(spark: SparkSession, df: DataFrame, out: str | None) -> DataFrame:
    """Write the new registry as a table (a fresh folder unless given) and read it back."""
    path = out or work_path(spark, "dataset_registry")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def registry_apply_decisions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return _registry_written(spark, RG.apply_decisions(
        read_table(spark, folder, "dataset_registry"), read_table(spark, folder, "registry_decisions")), out)


# ---------------------------------------------------------------- report text


# ---------------------------------------------------------------- models

def _features(spark: SparkSession, folder: str) -> DataFrame:
    return FE.snapshot_features(read_panel(spark, folder))


def standardized_features(spark: SparkSession, folder: str) -> DataFrame:
    return FE.standardized_features(_features(spark, folder))


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    return FE.impute_median(read_panel(spark, folder))


def pca_loadings(spark: SparkSession, folder: str) -> DataFrame:
    return FE.pca_loadings(_features(spark, folder))


def pca_variance(spark: SparkSession, folder: str) -> DataFrame:
    return FE.pca_variance(_features(spark, folder))


def davies_bouldin_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return FE.davies_bouldin_by_state(_features(spark, folder))


def _matrix(spark: SparkSession, folder: str) -> DataFrame:
    work_root(spark)
    # Small, but read by many passes with much work a row: a stated number of tasks isn't merged by size.
    return FE.standardized_matrix(_features(spark, folder)).repartition(
        spark.sparkContext.defaultParallelism, "fips").checkpoint(eager=True)


def _long_labels(labelled: DataFrame, algo: str) -> DataFrame:
    cols = [c for c in labelled.columns if c.startswith(f"{algo}_")]
    pairs = F.explode(F.array(*[F.struct(F.lit(int(c.split("_")[1])).alias("k"), F.col(c).alias("cluster"))
                                for c in cols]))
    return labelled.select("fips", pairs.alias("_p")).select("fips", "_p.k", "_p.cluster")
