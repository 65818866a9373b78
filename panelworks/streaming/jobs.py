"""Structured Streaming jobs over landing folders of Parquet files.

Every job reads a folder with ``readStream`` (files in any order and batch
size) and keeps its progress and state in a checkpoint folder. Keyed tables
hold one row a key: each batch writes the merged table as a new version,
``batch_id=<n>``, which a replayed batch overwrites, so a restart from the
checkpoint neither loses nor repeats rows. Readers take the newest complete
version. Since a batch rewrites the table, large tables want long triggers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import text as TX
from ..operators.panel import KEY
from ..operators.recommendations import recommended_items
from ..operators.registry import REGISTRY_COLUMNS
from ..sources import archives as A

PANEL_OUTPUT = ("geo_id2", "year", "loaded_at", "state", "county", "households", "poverty_households",
                "alice_households", "above_alice_households", "threshold_under_65", "threshold_65_plus")
# Order of deliveries: latest load first, then larger households, then larger ALICE count.
_DELIVERY_ORDER = ("loaded_at", "households", "alice_households", "poverty_households",
                   "above_alice_households", "threshold_under_65", "threshold_65_plus")


def _stream(spark: SparkSession, source_dir: str, max_files: int | None) -> DataFrame:
    schema = spark.read.parquet(source_dir).schema
    reader = spark.readStream.format("parquet").schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.load(source_dir)


def _file_system(spark: SparkSession, path: str):
    """Spark's own view of a path, which may lie in any store, and its file system."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where, where.getFileSystem(spark._jsc.hadoopConfiguration())


def _versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Completely written versions of a keyed table, oldest first."""
    marks, files = _file_system(spark, f"{table_dir}/batch_id=*/_SUCCESS")
    return sorted(int(f.getPath().getParent().getName().partition("=")[2]) for f in files.globStatus(marks) or [])


def _upsert(table_dir: str, keys: list[str], fixed: DataFrame | None = None):
    """Batch writer for a table with one row a key, of which a batch brings the changed ones.

    Rows of ``fixed`` are always part of the table, unchanged; batches never touch their keys.
    The version before the last stays, for a replayed batch and for readers; older ones that
    this run wrote are removed."""
    table_dir, written = table_dir.rstrip("/"), []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.withColumn("_new", F.lit(True))
        before = [v for v in _versions(spark, table_dir) if v < batch_id]
        if before:
            rows = rows.unionByName(spark.read.parquet(f"{table_dir}/batch_id={before[-1]}").withColumn("_new", F.lit(False)))
        if fixed is not None:
            rows = rows.dropna(subset=keys).join(fixed.select(*keys), keys, "left_anti")
        values = [c for c in batch.columns if c not in keys]
        table = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "_new").alias("_r")).select(*keys, "_r.*")
        if fixed is not None:
            table = fixed.unionByName(table)
        table.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")
        if batch_id not in written:
            written.append(batch_id)
        while len(written) > 2:
            old, files = _file_system(spark, f"{table_dir}/batch_id={written.pop(0)}")
            files.delete(old, True)
    return write


def _read_keyed(spark: SparkSession, table_dir: str) -> DataFrame:
    table_dir = table_dir.rstrip("/")
    return spark.read.parquet(f"{table_dir}/batch_id={_versions(spark, table_dir)[-1]}")


def _start(df: DataFrame, writer, checkpoint_dir: str, output_mode: str, available_now: bool,
           name: str) -> StreamingQuery:
    w = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint_dir) \
        .foreachBatch(writer).queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


# ------------------------------------------------------------------ panel upsert

def start_panel_upsert(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                       max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Maintain the latest delivery per (geo_id2, year) and the delivery count.

    The state is one row per key (the running max of the delivery struct and the
    count), so an older delivery arriving late never replaces a newer one."""
    src = _stream(spark, source_dir, max_files).where(F.col("year").isNotNull())
    others = [c for c in PANEL_OUTPUT if c not in KEY and c not in _DELIVERY_ORDER]
    packed = F.struct(*[F.col(c) for c in (*_DELIVERY_ORDER, *others)])
    agg = src.groupBy(*KEY).agg(F.max(packed).alias("_d"), F.count(F.lit(1)).alias("deliveries"))
    out = agg.select(*KEY, *[F.col(f"_d.{c}").alias(c) for c in PANEL_OUTPUT if c not in KEY], "deliveries")
    return _start(out, _upsert(table_dir, list(KEY)), checkpoint_dir, "update", available_now, "panel_upsert")


def read_panel_upsert(spark: SparkSession, table_dir: str) -> DataFrame:
    return _read_keyed(spark, table_dir).select(*PANEL_OUTPUT, "deliveries")


# ------------------------------------------------------------------ checkpoints

def start_checkpoints(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                      max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Append one row per dated line match; repeated pages are dropped by a state of
    (doc_id, page_number, text hash)."""
    src = _stream(spark, source_dir, max_files).where(F.col("text").isNotNull())
    src = src.withColumn("_th", F.sha2("text", 256)).dropDuplicates(["doc_id", "page_number", "_th"])
    out = TX.checkpoints_from_lines(TX.split_lines(src))
    w = (out.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
         .option("path", table_dir).queryName("checkpoints"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def read_checkpoints(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_dir)


# ------------------------------------------------------------------ archives

def start_archives(spark: SparkSession, source_dir: str, rows_dir: str, rejects_dir: str,
                   checkpoint_dir: str, max_files: int | None = None,
                   available_now: bool = True) -> StreamingQuery:
    """Rows of each new archive's first table member, and rejects with reasons.
    An archive name seen before adds nothing."""
    src = _stream(spark, source_dir, max_files).dropDuplicates(["archive_name"])

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = A.parse_archives(batch).cache()
        A.archive_rows(parsed).write.mode("overwrite").parquet(f"{rows_dir.rstrip('/')}/batch_id={batch_id}")
        A.archive_rejects(parsed).write.mode("overwrite").parquet(
            f"{rejects_dir.rstrip('/')}/batch_id={batch_id}")
        parsed.unpersist()

    return _start(src, write, checkpoint_dir, "append", available_now, "archives")


def read_archive_rows(spark: SparkSession, rows_dir: str) -> DataFrame:
    return spark.read.parquet(rows_dir).drop("batch_id")


def read_archive_rejects(spark: SparkSession, rejects_dir: str) -> DataFrame:
    return spark.read.parquet(rejects_dir).drop("batch_id")


# ------------------------------------------------------------------ recommendations

def start_recommendations(spark: SparkSession, source_dir: str, registry: DataFrame, table_dir: str,
                          checkpoint_dir: str, max_files: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Write the registry with one more row, 'rejected_or_pending', for each newly recommended name.

    A name takes its first item in (received_at, rec_id, position) order, whatever the arrival
    order. Rows of the starting ``registry`` stay as they are; names are case-sensitive."""
    items = recommended_items(_stream(spark, source_dir, max_files))
    items = items.where(F.col("name").isNotNull() & (F.col("name") != ""))
    first = items.groupBy("name").agg(F.min(F.struct(
        F.struct("received_at", "rec_id", "item_index").alias("o"),
        F.get("suggested_sources", 0).alias("source_url"),
        F.coalesce("join_keys", F.array().cast("array<string>")).alias("join_keys"))).alias("_f"))
    out = first.select("name", "_f.source_url", "_f.join_keys", F.lit(None).cast("timestamp").alias("approved_at"),
                       F.lit("rejected_or_pending").alias("status"), F.lit(None).cast("string").alias("local_file"),
                       F.lit(False).alias("allow_low_match_override"))
    writer = _upsert(table_dir, ["name"], registry.select(*REGISTRY_COLUMNS))
    return _start(out, writer, checkpoint_dir, "update", available_now, "recommendations")


def read_registry(spark: SparkSession, table_dir: str) -> DataFrame:
    return _read_keyed(spark, table_dir).select(*REGISTRY_COLUMNS)
