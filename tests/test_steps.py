"""Runs that are stopped and continued."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from panelworks.plans.steps import Step, finished_steps, read_result, run_steps


def actions(spark, folder, out, steps):
    return {d.step: (d.action, d.rows) for d in run_steps(spark, folder, out, steps)}


def test_only_what_changed_runs_again(spark, tmp_path):
    table = lambda name, n: spark.range(n).write.mode("overwrite").parquet(f"{tmp_path}/{name}.parquet")
    table("one", 3), table("two", 5)
    source = lambda name: spark.read.parquet(f"{tmp_path}/{name}.parquet")
    steps = {
        "first": Step(("one",), lambda read: source("one")),
        "second": Step(("two",), lambda read: source("two").where("id > 0"), {"least": 1}),
        "third": Step((), lambda read: read("first").union(read("second")), after=("first", "second")),
    }
    folder, out = str(tmp_path), f"{tmp_path}/out"
    assert actions(spark, folder, out, steps) == {"first": ("run", 3), "second": ("run", 4), "third": ("run", 7)}
    assert actions(spark, folder, out, steps) == {"first": ("reused", 3), "second": ("reused", 4), "third": ("reused", 7)}
    table("one", 4)
    assert actions(spark, folder, out, steps) == {"first": ("run", 4), "second": ("reused", 4), "third": ("run", 8)}
    changed = steps | {"second": Step(("two",), lambda read: source("two").where("id > 1"), {"least": 2})}
    assert actions(spark, folder, out, changed) == {"first": ("reused", 4), "second": ("run", 3), "third": ("run", 7)}
    assert actions(spark, folder, out, steps)["third"] == ("reused", 8)
    assert read_result(spark, out, "third").count() == 8, "the one taken over last"


def test_half_written_tables_are_not_found(spark, tmp_path):
    spark.range(1000).write.parquet(f"{tmp_path}/one.parquet")
    rows = spark.read.parquet(f"{tmp_path}/one.parquet")
    stopped = F.when(F.col("id") == 999, F.raise_error(F.lit("stopped"))).otherwise(F.col("id"))
    steps = {"good": Step(("one",), lambda read: rows), "bad": Step(("one",), lambda read: rows.repartition(8).select(stopped.alias("id")))}
    out, done = f"{tmp_path}/out", []
    with pytest.raises(Exception, match="stopped"):
        for step in run_steps(spark, str(tmp_path), out, steps):
            done.append(step.step)
    assert done == ["good"] == [r.step for r in finished_steps(spark, out).collect()]
    with pytest.raises(ValueError, match="never finished"):
        read_result(spark, out, "bad")
    mended = steps | {"bad": Step(("one",), lambda read: rows)}
    assert actions(spark, str(tmp_path), out, mended) == {"good": ("reused", 1000), "bad": ("run", 1000)}
