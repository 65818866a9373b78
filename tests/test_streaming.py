"""Streams stopped and started again give what one uninterrupted run gives. All rows are made up for the tests."""

import datetime as dt
import json

import pytest

from panelworks.streaming import jobs as S

PANEL = ("geo_id2 bigint, year int, loaded_at timestamp, state string, county string, households bigint, "
         "poverty_households bigint, alice_households bigint, above_alice_households bigint, "
         "threshold_under_65 double, threshold_65_plus double")
REGISTRY = ("name string, source_url string, join_keys array<string>, approved_at timestamp, status string, "
            "local_file string, allow_low_match_override boolean")


def land(spark, folder, rows, schema):
    """Add the rows to the folder as one more file."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def delivery(area, year, day, households):
    return (area, year, dt.datetime(2024, 1, day), "XX", f"County {area}", households, 1, 2, 3, None, None)


def test_panel_keeps_one_row_a_key_over_restarts(spark, tmp_path):
    source, table, progress = (str(tmp_path / x) for x in ("in", "table", "progress"))
    files = [
        [delivery(1, 2020, 5, 50), delivery(2, 2020, 1, 20), delivery(None, 2020, 1, 7), delivery(3, None, 1, 9)],
        [delivery(1, 2020, 3, 99), delivery(2, 2020, 1, 20)],
        [delivery(2, 2020, 9, 21), delivery(1, 2021, 1, 10)],
        [delivery(1, 2020, 5, 50)],
    ]
    for rows in files:  # a run for each file, each started from where the last one stopped
        land(spark, source, rows, PANEL)
        S.start_panel_upsert(spark, source, table, progress, max_files=1).awaitTermination()
    got = {(r["geo_id2"], r["year"]): (r["households"], r["deliveries"]) for r in S.read_panel_upsert(spark, table).collect()}
    assert got == {(1, 2020): (50, 3), (2, 2020): (21, 3), (None, 2020): (7, 1), (1, 2021): (10, 1)}
    assert S.read_panel_upsert(spark, table).count() == 4


def test_replayed_batch_changes_nothing(spark, tmp_path):
    write = S._upsert(str(tmp_path / "table"), ["k"])
    batches = [[(1, "a"), (2, "b")], [(2, "c")], [(3, "d")], [(1, "e")]]
    for number, rows in enumerate(batches):
        for _ in range(2):
            write(spark.createDataFrame(rows, "k int, v string"), number)
    assert sorted(map(tuple, S._read_keyed(spark, str(tmp_path / "table")).collect())) == [(1, "e"), (2, "c"), (3, "d")]
    assert S._versions(spark, str(tmp_path / "table")) == [2, 3]


def test_registry_table_over_restarts(spark, tmp_path):
    source, table, progress = (str(tmp_path / x) for x in ("in", "table", "progress"))
    known = ("Known", "https://example.org/known", ["fips", "year"], None, "approved", "ext_housing", False)
    registry = spark.createDataFrame([known, known], REGISTRY)  # a repeated row stays repeated

    def recommendation(rec, day, *names):
        payload = {"recommended_datasets": [{"name": n, "suggested_sources": [f"https://example.org/{rec}"],
                                             "join_keys": ["fips", "year"]} for n in names]}
        return rec, dt.datetime(2024, 1, day), json.dumps(payload)

    for rows in ([recommendation(2, 5, "New", "Known")], [recommendation(1, 2, "New"), recommendation(3, 9, "new")]):
        land(spark, source, rows, "rec_id bigint, received_at timestamp, payload string")
        S.start_recommendations(spark, source, registry, table, progress, max_files=1).awaitTermination()
    got = sorted((r["name"], r["source_url"], r["status"]) for r in S.read_registry(spark, table).collect())
    assert got == [("Known", known[1], "approved")] * 2 + [
        ("New", "https://example.org/1", "rejected_or_pending"), ("new", "https://example.org/3", "rejected_or_pending")]


@pytest.mark.parametrize("runs", [1, 2])
def test_repeated_pages_add_no_checkpoints(spark, tmp_path, runs):
    source, table, progress = (str(tmp_path / x) for x in ("in", "table", "progress"))
    pages = [[(1, 1, "Kickoff: 1/5/2024")], [(1, 1, "Kickoff: 1/5/2024"), (1, 2, "Review: Mar 3, 2025")]]
    for number, rows in enumerate(pages, start=1):
        land(spark, source, rows, "doc_id bigint, page_number int, text string")
        if runs == 2 or number == 2:
            S.start_checkpoints(spark, source, table, progress, max_files=1).awaitTermination()
    got = sorted((r["page_number"], r["date"], r["checkpoint_name"]) for r in S.read_checkpoints(spark, table).collect())
    assert got == [(1, "1/5/2024", "Kickoff"), (2, "Mar 3, 2025", "Review")]
