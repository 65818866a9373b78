"""Result tables as CSV files in report order."""

import random

from pyspark.sql import functions as F

from panelworks.plans import exports as E
from panelworks.plans.steps import Step, run_steps
from panelworks.sources.exports import read_ordered_csv, write_ordered_csv

TEXTS = ["", None, " a ", 'say "x", y', "two\nlines", "é ñ", "\ttab", "a\r\nb", "null", "#1", "\\", 'a\\"b']


def test_rows_come_back_in_order_and_unchanged(spark, tmp_path):
    rng = random.Random(3)
    rows = [(k, rng.choice([None, rng.random() * 10 ** rng.randrange(-9, 9), float(k)]), TEXTS[k % len(TEXTS)]) for k in range(500)]
    table = spark.createDataFrame(rows, "id long, score double, text string").repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so few rows would make one file
    try:
        assert write_ordered_csv(table, f"{tmp_path}/out", [F.desc_nulls_last("score"), F.asc("id")])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(list((tmp_path / "out").glob("part-*.csv"))) > 1
    found = read_ordered_csv(spark, f"{tmp_path}/out", table.schema).orderBy("line").collect()
    expected = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert [tuple(r) for r in found] == [(*r, k + 1) for k, r in enumerate(expected)]


def test_empty_tables_write_no_file(spark, tmp_path):
    steps = {"drivers": Step((), lambda read: spark.createDataFrame([], "variant string, target string, method string, "
                                                                       "coefficient_or_importance double, feature string")),
             "anomalies": Step((), lambda read: spark.createDataFrame([("1", 2020, 0.5, ["a", "b"]), ("2", 2021, 0.7, [])],
                                                                      "fips string, year int, anomaly_score double, why array<string>"))}
    list(run_steps(spark, str(tmp_path), f"{tmp_path}/run", steps))
    assert E.export_run(spark, f"{tmp_path}/run", f"{tmp_path}/out") == ["anomalies"]
    assert not (tmp_path / "out/drivers").exists()
    lines = [line for file in sorted((tmp_path / "out/anomalies").glob("part-*.csv")) for line in file.read_text().split("\n")[1:] if line]
    assert lines == ['2,2021,0.7,""', '1,2020,0.5,"a,b"']
