"""Runs made of steps, which can be stopped and continued.

Each step writes one table into a fresh folder. Only when that is complete does a record
of it join the list of finished steps, with a fingerprint of what it was made from: the
files of its input tables, its settings and the steps it builds on. A later run over the
same results takes over every step whose fingerprint is on the list. Tables are read by
that list alone, so a half-written one is never found.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from hashlib import sha256
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import Folder, read_table

FINISHED = "step string, fingerprint string, path string, rows bigint, finished_at timestamp"


@dataclass(frozen=True)
class Step:
    """``job`` gets a reader of the tables that earlier steps have written."""

    reads: tuple[str, ...]
    job: Callable[[Callable[[str], DataFrame]], DataFrame]
    settings: Mapping[str, object] = field(default_factory=dict)
    after: tuple[str, ...] = ()
    by_year: bool = False


class Done(NamedTuple):
    step: str
    action: str  # "run" or "reused"
    rows: int


def file_fingerprint(table: DataFrame) -> str:
    """Changes with the name, size or time of any file of the table; reads no rows."""
    files = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    found = files.agg(F.count("*"), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()
    return f"{found[0]}:{found[1]}"


def finished_steps(spark: SparkSession, out: str) -> DataFrame:
    """Every step that was ever finished under ``out``."""
    return spark.read.schema(FINISHED).parquet(f"{out}/finished")


def read_result(spark: SparkSession, out: str, step: str) -> DataFrame:
    """The table that ``step`` wrote last under ``out``."""
    last = finished_steps(spark, out).where(F.col("step") == step).orderBy(F.desc("finished_at")).first()
    if last is None:
        raise ValueError(f"step {step!r} was never finished under {out}")
    return spark.read.parquet(last["path"])


def run_steps(spark: SparkSession, folder: Folder, out: str, steps: Mapping[str, Step]) -> Iterator[Done]:
    """Run ``steps`` in order, or take over their tables from earlier runs; gives each when it is finished."""
    record = lambda rows: spark.createDataFrame(rows, FINISHED.replace(", finished_at timestamp", "")).withColumn(
        "finished_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{out}/finished")
    record([])
    known = {(r["step"], r["fingerprint"]): r for r in finished_steps(spark, out).orderBy("finished_at").collect()}
    inputs: dict[str, str] = {}
    prints: dict[str, str] = {}
    paths: dict[str, str] = {}
    for name, step in steps.items():
        for table in step.reads:
            if table not in inputs:
                inputs[table] = file_fingerprint(read_table(spark, folder, table))
        made_from = [name, dict(step.settings), {t: inputs[t] for t in step.reads}, [prints.get(s) for s in step.after]]
        prints[name] = sha256(json.dumps(made_from, sort_keys=True, default=str).encode()).hexdigest()
        done, action = known.get((name, prints[name])), "reused"
        if done is None:
            path, action = f"{out}/{name}/{uuid4().hex[:12]}", "run"
            writer = step.job(lambda s: spark.read.parquet(paths[s])).write
            (writer.partitionBy("year") if step.by_year else writer).parquet(path)
            done = {"path": path, "rows": spark.read.parquet(path).count()}
        # A step that is taken over is recorded again, as the latest of its name.
        record([(name, prints[name], done["path"], done["rows"])])
        paths[name] = done["path"]
        yield Done(name, action, done["rows"])
