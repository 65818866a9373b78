"""External tables: standard join keys, keep-first dedup, gated enrichment, join audit.

Enrichment joins one approved dataset after the other onto the clean panel as
``ext_<slug>__<column>`` columns. A dataset is used only when its registry keys
are acceptable, its file maps to a known table, its key columns exist and the
share of panel keys it matches reaches the threshold (or an override is set).
The match rates of all datasets come from one job over distinct keys; the
decisions are a bounded table (one row per approved dataset) read back to plan
which columns to add.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from ..functions.columns import nan_to_null, normalize_county, pad_code, pad_text_code, prefix_for, slug
from ..functions.tasks import in_small_tasks
from ..settings import MIN_MATCH_RATE
from ..sources import archives as A
from ..sources.files import FILE_TYPES, file_type, read_file
from ..sources.tables import read_table

FIPS_KEYS = ("fips", "year")
NAME_KEYS = ("county_name_norm", "state", "year")
KEY_POLICY_MESSAGE = "join keys must include either [fips, year] or [county_name_norm, state, year]"
NO_FILE_MESSAGE = "No mapped local file"
UNREADABLE_MESSAGE = "file can't be read"
# Keys that one task compares, about.
KEYS = 250_000
# Tables a registry entry may map to. Any other entry with a slash is the path of a user's own file.
MAPPED_TABLES = ("ext_housing", "ext_transit", "ext_labor", "ext_archives")


def _lookup(df: DataFrame) -> dict[str, str]:
    return {c.lower(): c for c in df.columns}


def with_standard_keys(df: DataFrame) -> DataFrame:
    """Add fips, year, county_name_norm and state found by case-insensitive header name.

    fips: a text ``fips`` column padded to 5 characters, else ``geo id2`` or
    ``fips_code`` as integers padded to 5 digits. county_name_norm: normalised
    ``county`` or ``county_name``. state: ``state``, else ``state abbr``. A source
    column that only differs in case from a key is replaced by the key, since
    Spark column names are case-insensitive.
    """
    cols = _lookup(df)
    out = df
    if "fips" in cols:
        if cols["fips"] != "fips":
            out = out.withColumnRenamed(cols["fips"], "fips")
        out = out.withColumn("fips", pad_text_code(F.col("fips").cast("string")))
    elif "geo id2" in cols:
        out = out.withColumn("fips", pad_code(F.col(f"`{cols['geo id2']}`")))
    elif "fips_code" in cols:
        out = out.withColumn("fips", pad_code(F.col(cols["fips_code"])))
    else:
        out = out.withColumn("fips", F.lit(None).cast("string"))
    if "year" in cols:
        year = F.col(f"`{cols['year']}`").cast("int")
        if cols["year"] != "year":
            out = out.withColumn("_year", year).drop(cols["year"]).withColumnRenamed("_year", "year")
        else:
            out = out.withColumn("year", year)
    else:
        out = out.withColumn("year", F.lit(None).cast("int"))
    county = cols.get("county") or cols.get("county_name")
    out = out.withColumn("county_name_norm",
                         normalize_county(F.col(f"`{county}`")) if county else F.lit(None).cast("string"))
    if "state" in cols:
        if cols["state"] != "state":
            out = out.withColumnRenamed(cols["state"], "state")
    elif "state abbr" in cols:
        out = out.withColumn("state", F.col(f"`{cols['state abbr']}`").cast("string"))
    else:
        out = out.withColumn("state", F.lit(None).cast("string"))
    return out


def key_columns_present(df: DataFrame, keys: tuple[str, ...]) -> list[str]:
    """Keys whose source header is missing (checked at plan time)."""
    cols = _lookup(df)
    found = {
        "fips": any(k in cols for k in ("fips", "geo id2", "fips_code")),
        "year": "year" in cols,
        "county_name_norm": any(k in cols for k in ("county", "county_name")),
        "state": any(k in cols for k in ("state", "state abbr")),
    }
    return [k for k in keys if not found[k]]


def nan_free(df: DataFrame) -> DataFrame:
    """Replace NaN by null in every floating-point column."""
    return df.select(*[nan_to_null(F.col(f"`{f.name}`")).alias(f.name)
                       if isinstance(f.dataType, (DoubleType, FloatType)) else F.col(f"`{f.name}`")
                       for f in df.schema.fields])


def keep_first(df: DataFrame, keys: tuple[str, ...] | list[str], order: list[str],
               count_as: str | None = None) -> DataFrame:
    """One row per key: the row smallest in ``order`` (then in the other columns).

    A min over a struct led by the order columns, so the choice happens in the
    partial aggregate before the shuffle."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(f"`{c}`") for c in (*order, *rest)])
    aggs = [F.min(packed).alias("_r")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    sel = [*keys, *[F.col("_r").getField(c).alias(c) for c in (*order, *rest)]]
    if count_as:
        sel.append(count_as)
    return out.select(*sel)


def external_key_index(spark: SparkSession, folder: str) -> DataFrame:
    """Standard join keys of every row of the housing, transit and labor tables."""
    parts = []
    for name in ("ext_housing", "ext_transit", "ext_labor"):
        df = with_standard_keys(read_table(spark, folder, name))
        parts.append(df.select(F.lit(name).alias("source"), "source_line", "fips", "year",
                               "county_name_norm", "state"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def housing_dedup(housing: DataFrame) -> DataFrame:
    """Housing rows with normalised fips, one per (fips, year): smallest source_line,
    NaN as null, with the number of competing rows."""
    df = nan_free(with_standard_keys(housing)).where(F.col("fips").isNotNull())
    df = df.select("fips", "year", "source_line", "median_rent", "cost_burden_share", "note")
    return keep_first(df, FIPS_KEYS, ["source_line"], count_as="rows")


def prefixed(df: DataFrame, keys: tuple[str, ...], prefix: str) -> DataFrame:
    return df.select(*keys, *[F.col(f"`{c}`").alias(f"{prefix}{c}") for c in df.columns if c not in keys])


def enrich(panel: DataFrame, external: DataFrame, keys: tuple[str, ...], prefix: str) -> DataFrame:
    """Left-join a deduplicated external table (unique on ``keys``) as prefixed columns;
    the panel keeps its row count."""
    return panel.join(prefixed(external, keys, prefix), on=list(keys), how="left")


@dataclass(frozen=True)
class ExternalSide:
    """An external table ready to join: standard keys, unique per key, NaN as null."""

    frame: DataFrame          # keys + value columns
    raw_keyed: DataFrame      # every row with its standard keys, before dedup


def own_file(local_file: str | None) -> bool:
    """Whether a registry entry names a file by its path instead of a delivered table."""
    return local_file is not None and local_file not in MAPPED_TABLES and "/" in local_file


def external_side(spark: SparkSession, folder: str, table: str, keys: tuple[str, ...],
                  parsed_archives: DataFrame | None = None) -> ExternalSide | None:
    """Prepare one mapped table or file for joining on ``keys``; None when key columns are missing."""
    if table == "ext_archives":
        parsed = parsed_archives if parsed_archives is not None else \
            A.parse_archives(read_table(spark, folder, "ext_archives"))
        rows = parsed.where("reject_reason IS NULL").select(
            "archive_name", "received_at", "line_number",
            F.col("geo_id2").alias("GEO id2"), F.col("year").alias("Year"),
            "broadband_share", "provider_count")
        keyed = nan_free(with_standard_keys(rows))
        missing = key_columns_present(rows, keys)
        if missing:
            return None
        keyed = keyed.where(" AND ".join(f"{k} IS NOT NULL" for k in keys))
        dedup = keep_first(keyed.select(*keys, "received_at", "archive_name", "line_number",
                                        "broadband_share", "provider_count"),
                           keys, ["received_at", "archive_name", "line_number"])
        return ExternalSide(dedup.select(*keys, "broadband_share", "provider_count"), keyed)
    raw = read_file(spark, table) if own_file(table) else read_table(spark, folder, table)
    if key_columns_present(raw, keys):
        return None
    keyed = nan_free(with_standard_keys(raw))
    keyed = keyed.where(" AND ".join(f"{k} IS NOT NULL" for k in keys))
    # value columns: the delivered ones, except the area-code / year sources and the keys
    values = [c for c in raw.columns if c.lower() not in ("fips", "year") and c not in keys]
    frame = keyed.select(*keys, *[F.col(f"`{c}`") for c in values])
    order = ["source_line"] if "source_line" in values else []
    return ExternalSide(keep_first(in_small_tasks(frame, *keys), keys, order), keyed)


def registry_plan(registry: DataFrame) -> DataFrame:
    """Approved registry rows with the key decision of each (plan-time columns)."""
    keys_norm = F.transform("join_keys", lambda k: F.lower(F.trim(k)))

    def has(k: str) -> Column:
        return F.array_contains(keys_norm, k)

    chosen = (F.when(has("fips") & has("year"), F.lit("fips,year"))
              .when(has("county_name_norm") & has("state") & has("year"),
                    F.lit("county_name_norm,state,year")))
    return (registry.where(F.col("status") == "approved")
            .select(F.col("name").alias("dataset_name"), "local_file",
                    F.array_join("join_keys", ",").alias("given_keys"),
                    chosen.alias("chosen_keys"), "status",
                    F.coalesce("allow_low_match_override", F.lit(False)).alias("override")))


def _key_string(keys: tuple[str, ...]) -> Column:
    return F.concat_ws("\u0001", *[F.col(k).cast("string") for k in keys])


AUDIT_SCHEMA = ("dataset_name string, local_file string, join_keys string, rows_external bigint, "
                "rows_fact bigint, matched_rows bigint, match_rate double, blocked_reason string, "
                "approval_status string, join_outcome string")


@dataclass
class EnrichmentPlan:
    audit: DataFrame
    used: list[tuple[str, tuple[str, ...], ExternalSide]]


def plan_enrichment(spark: SparkSession, folder: str, panel: DataFrame, registry: DataFrame,
                    min_match_rate: float = MIN_MATCH_RATE,
                    parsed_archives: DataFrame | None = None) -> EnrichmentPlan:
    """Audit every approved dataset and list the ones to join.

    ``panel`` is the clean panel with fips, year, county_name_norm and state. The
    registry is a small fixed table; its approved rows are read back once.
    """
    decisions = registry_plan(registry).collect()
    rows_fact = None
    candidates = []
    blocked = []
    for d in decisions:
        base = dict(dataset_name=d["dataset_name"], approval_status=d["status"])
        if d["chosen_keys"] is None:
            blocked.append({**base, "local_file": None, "join_keys": d["given_keys"],
                            "blocked_reason": KEY_POLICY_MESSAGE})
            continue
        keys = tuple(d["chosen_keys"].split(","))
        own = own_file(d["local_file"])
        if d["local_file"] not in MAPPED_TABLES and not own:
            blocked.append({**base, "local_file": None, "join_keys": d["chosen_keys"],
                            "blocked_reason": NO_FILE_MESSAGE})
            continue
        if own and file_type(d["local_file"]) not in FILE_TYPES:
            blocked.append({**base, "local_file": d["local_file"], "join_keys": d["chosen_keys"],
                            "blocked_reason": f"unsupported file type: {file_type(d['local_file']) or 'none'}"})
            continue
        try:
            side = external_side(spark, folder, d["local_file"], keys, parsed_archives)
        except AnalysisException as error:
            if not own:
                raise
            blocked.append({**base, "local_file": d["local_file"], "join_keys": d["chosen_keys"],
                            "blocked_reason": f"{UNREADABLE_MESSAGE}: {error.getCondition() or 'unknown reason'}"})
            continue
        if side is None:
            raw_cols = ["GEO id2", "Year", "broadband_share", "provider_count"] if d["local_file"] == "ext_archives" else \
                (read_file(spark, d["local_file"]) if own else read_table(spark, folder, d["local_file"])).columns
            probe = spark.createDataFrame([], ", ".join(f"`{c}` string" for c in raw_cols))
            missing = key_columns_present(probe, keys)
            blocked.append({**base, "local_file": d["local_file"], "join_keys": d["chosen_keys"],
                            "blocked_reason": f"missing join columns: {','.join(missing)}"})
            continue
        candidates.append((d, keys, side))

    if rows_fact is None:
        rows_fact = panel.count()
    stats = {}
    if candidates:
        # one job: distinct keys of every candidate against the distinct panel keys
        ext_keys = None
        for d, keys, side in candidates:
            k = side.frame.select(F.lit(d["dataset_name"]).alias("dataset_name"),
                                  F.lit(",".join(keys)).alias("kind"), _key_string(keys).alias("k"))
            ext_keys = k if ext_keys is None else ext_keys.unionByName(k)
        kinds = sorted({",".join(keys) for _, keys, _ in candidates})
        base_keys = None
        for kind in kinds:
            keys = tuple(kind.split(","))
            b = panel.where(" AND ".join(f"{c} IS NOT NULL" for c in keys)).select(
                F.lit(kind).alias("kind"), _key_string(keys).alias("k"))
            base_keys = b if base_keys is None else base_keys.unionByName(b)
        # More keys make more tasks, not larger ones, and tasks that choose rows needn't hold keys as well.
        tasks = max(spark.sparkContext.defaultParallelism, rows_fact * len(kinds) // KEYS)
        ext_keys, base_keys = (keys.repartition(tasks, "kind", "k").distinct() for keys in (ext_keys, base_keys))
        per_ds = ext_keys.groupBy("dataset_name", "kind").agg(F.count(F.lit(1)).alias("rows_external"))
        matched = (ext_keys.join(base_keys, on=["kind", "k"], how="inner")
                   .groupBy("dataset_name").agg(F.count(F.lit(1)).alias("matched_rows")))
        base_n = base_keys.groupBy("kind").agg(F.count(F.lit(1)).alias("base_keys"))
        table = (per_ds.join(matched, on="dataset_name", how="left").join(base_n, on="kind", how="left"))
        for r in table.collect():
            stats[r["dataset_name"]] = (r["rows_external"], r["matched_rows"] or 0, r["base_keys"] or 0)

    audit_rows = []
    used = []
    for b in blocked:
        audit_rows.append((b["dataset_name"], b["local_file"], b["join_keys"], 0, rows_fact, 0, 0.0,
                           b["blocked_reason"], b["approval_status"], "blocked"))
    for d, keys, side in candidates:
        n_ext, n_match, n_base = stats.get(d["dataset_name"], (0, 0, 0))
        rate = float(n_match) / n_base if n_base else 0.0
        if rate < min_match_rate and not d["override"]:
            reason = f"match_rate={rate:.3f} below threshold={min_match_rate:.3f}"
            outcome = "blocked"
        else:
            reason, outcome = "", "used"
            used.append((d["dataset_name"], keys, side))
        audit_rows.append((d["dataset_name"], d["local_file"], ",".join(keys), int(n_ext), rows_fact,
                           int(n_match), rate, reason, d["status"], outcome))
    audit = spark.createDataFrame(audit_rows, AUDIT_SCHEMA)
    return EnrichmentPlan(audit, used)


def check_prefixes(names: list[str]) -> None:
    """Two datasets whose names give the same slug would write the same columns."""
    seen: dict[str, str] = {}
    for n in names:
        s = slug(n)
        if s in seen and seen[s] != n:
            raise ValueError(f"datasets {seen[s]!r} and {n!r} share the column prefix ext_{s}__")
        seen[s] = n


def apply_enrichment(panel: DataFrame, plan: EnrichmentPlan) -> DataFrame:
    """Join every used dataset onto the panel as prefixed columns."""
    check_prefixes([name for name, _, _ in plan.used])
    out = panel
    for name, keys, side in plan.used:
        out = enrich(out, side.frame, keys, prefix_for(name))
    return out


def blocked_warnings(audit: DataFrame) -> DataFrame:
    """One ingestion warning per audit row with a block reason."""
    msg = F.format_string("External dataset '%s' excluded: %s", F.col("dataset_name"), F.col("blocked_reason"))
    return audit.where(F.col("blocked_reason") != "").select(F.lit("ingestion").alias("source"),
                                                             msg.alias("message"))


def dataset_slugs(registry: DataFrame) -> DataFrame:
    """Column prefix of each registered dataset and whether another name shares its slug."""
    from pyspark.sql import Window
    from ..functions.columns import slug_column
    s = registry.select("name", slug_column("name").alias("slug"))
    n = F.count(F.lit(1)).over(Window.partitionBy("slug"))
    return s.select("name", "slug", F.concat(F.lit("ext_"), F.col("slug"), F.lit("__")).alias("prefix"),
                    (n > 1).alias("collides"))
