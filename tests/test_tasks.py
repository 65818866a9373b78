from pyspark.sql import functions as F

from panelworks.functions import tasks as T
from panelworks.operators import external as X
from panelworks.operators import panel as P


def largest_task(table):
    return table.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_large_tables_are_sorted_in_more_tasks(spark, monkeypatch):
    """Tasks stay small where the session's own number of them would make them large."""
    monkeypatch.setattr(T, "ROWS", 100)
    panel = spark.range(4_000).selectExpr(
        "id div 2 AS geo_id2", "cast(2000 + id div 2 % 20 AS int) AS year", "timestamp_seconds(id) AS loaded_at", "id AS households", "id AS alice_households",
        "id AS poverty_households", "id AS above_alice_households", "0D AS threshold_under_65", "0D AS threshold_65_plus")
    latest = P.latest_deliveries(panel)
    assert largest_task(latest) < 100
    assert latest.where("households = 2 * geo_id2 + 1").count() == latest.count() == 2_000


def test_large_external_tables_keep_their_first_lines_in_more_tasks(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(T, "ROWS", 100)
    spark.range(4_000).selectExpr("id AS source_line", "cast(10000 + id div 2 AS string) AS fips", "2023 AS year", "cast(id AS double) AS rent"
                                  ).write.parquet(f"{tmp_path}/ext_housing.parquet")
    first = X.external_side(spark, str(tmp_path), "ext_housing", X.FIPS_KEYS).frame
    assert largest_task(first) < 100
    assert first.where("source_line = 2 * (cast(fips AS int) - 10000)").count() == first.count() == 2_000
