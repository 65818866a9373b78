"""The dataset-approval registry as a table, and the operations that change it.

The registry holds one row per dataset name. New recommendations are added with
the default status of the approval mode, the review screen fills missing
sources and keys, and review decisions change status, file mapping and
override flag in time order. Every operation is a join of the registry with an
aggregate of the incoming rows, so it scales with the number of recommendations
and decisions, not with a driver-side loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..settings import MODE_STATUS, STATUSES

REGISTRY_COLUMNS = ("name", "source_url", "join_keys", "approved_at", "status", "local_file",
                    "allow_low_match_override")


def status_for_mode(mode: str) -> str:
    if mode not in MODE_STATUS:
        raise ValueError(f"Unsupported approval mode {mode!r}; expected one of {sorted(MODE_STATUS)}")
    return MODE_STATUS[mode]


def _empty_keys() -> Column:
    return F.array().cast("array<string>")


def apply_decisions(registry: DataFrame, decisions: DataFrame) -> DataFrame:
    """Apply review decisions per name in (decided_at, normalised status) order.

    Equivalent to replaying the decisions one by one: a valid status becomes the
    status; approving stamps approved_at when it is empty; moving to another
    non-approved status clears it. After the last clearing move the stamp is the
    time of the first approval that follows (or stays null), and without any
    clearing move an empty stamp takes the first approval's time. File mapping
    and override take the last non-null value (empty file text means null).
    """
    reg = registry.select(*REGISTRY_COLUMNS)
    d = decisions.dropDuplicates().join(reg.select("name"), on="name", how="left_semi")
    norm = F.lower(F.trim(F.col("status")))
    d = d.select("name", "decided_at", norm.alias("s"), "local_file", "allow_low_match_override",
                 norm.isin(list(STATUSES)).alias("valid"))
    order = F.struct("decided_at", "s", F.coalesce("local_file", F.lit("")),
                     F.coalesce(F.col("allow_low_match_override").cast("int"), F.lit(-1)))
    d = d.withColumn("_o", order)

    valid = d.where("valid").join(reg.select("name", F.col("status").alias("s0")), on="name", how="left")
    w = Window.partitionBy("name").orderBy("_o")
    prior = F.coalesce(F.lag("s").over(w), F.col("s0"))
    valid = valid.withColumn("_clears", (F.col("s") != "approved") & (F.col("s") != prior))
    last_clear = F.max(F.when(F.col("_clears"), F.col("_o"))).over(Window.partitionBy("name"))
    valid = valid.withColumn("_last_clear", last_clear)
    status_agg = valid.groupBy("name").agg(
        F.max_by("s", "_o").alias("new_status"),
        F.max("_last_clear").alias("_last_clear"),
        F.min(F.when((F.col("s") == "approved")
                     & (F.col("_last_clear").isNull() | (F.col("_o") > F.col("_last_clear"))),
                     F.col("decided_at"))).alias("_first_approval_after"))
    file_agg = d.where(F.col("local_file").isNotNull()).groupBy("name").agg(
        F.max_by("local_file", "_o").alias("new_file"))
    flag_agg = d.where(F.col("allow_low_match_override").isNotNull()).groupBy("name").agg(
        F.max_by("allow_low_match_override", "_o").alias("new_flag"))

    out = reg.join(status_agg, on="name", how="left").join(file_agg, on="name", how="left") \
        .join(flag_agg, on="name", how="left")
    touched = F.col("new_status").isNotNull()
    cleared = F.col("_last_clear").isNotNull()
    approved_at = (F.when(~touched, F.col("approved_at"))
                   .when(cleared, F.col("_first_approval_after"))
                   .otherwise(F.coalesce(F.col("approved_at"), F.col("_first_approval_after"))))
    new_file = F.when(F.col("new_file").isNull(), F.col("local_file")) \
        .when(F.col("new_file") == "", F.lit(None).cast("string")).otherwise(F.col("new_file"))
    return out.select(
        "name", "source_url", "join_keys", approved_at.alias("approved_at"),
        F.coalesce("new_status", "status").alias("status"), new_file.alias("local_file"),
        F.coalesce("new_flag", "allow_low_match_override").alias("allow_low_match_override"))
