"""Payloads and archives as they are delivered, with made-up content."""

import io
import zipfile

import pytest
from panelworks.plans import pipeline as PL
from panelworks.plans import queries as QY
from panelworks.sources import archives as A

ITEM = '{"recommended_datasets": [{"name": "%s"}]}'


def test_lines_of_empty_fields_are_rows():
    rows = list(A.csv_rows(b"Year,share\r\n2020,1\r\n,\r\n\r\n2022,\r\n"))
    assert rows == [(1, {"year": "2020", "share": "1"}), (2, {"year": None, "share": None}), (3, {"year": "2022", "share": None})]


def test_rejected_archives_are_listed_and_logged(spark, tmp_path, caplog):
    good = io.BytesIO()
    with zipfile.ZipFile(good, "w") as z:
        z.writestr("data/a.csv", "GEO id2,Year,broadband_share,provider_count\n1234,2020,0.5,3\n,,,\n")
    rows = [("good.zip", None, good.getvalue()), ("bad.zip", None, b"no archive")]
    spark.createDataFrame(rows, "archive_name string, received_at timestamp, content binary").write.parquet(
        f"{tmp_path}/ext_archives.parquet")
    found = sorted(map(tuple, QY.archive_rows(spark, str(tmp_path)).collect()))
    assert found == [("good.zip", 1, 1234, 2020, 0.5, 3), ("good.zip", 2, None, None, None, None)]
    assert "1 archives rejected" in caplog.text
    assert [r.archive_name for r in QY.archive_rejects(spark, str(tmp_path)).collect()] == ["bad.zip"]


def test_identifiers_are_no_driver_features(spark):
    df = spark.createDataFrame([], "fips string, alice_pct double, ext_a___b__FIPS_Code long, ext_a___b__source_line long, "
                                   "ext_a__rent double, ext_b__labor_force long, ext_b__note string")
    assert PL.driver_features(df, ()) == ["ext_a__rent", "ext_b__labor_force"]
    assert PL.driver_features(df, ("labor",)) == ["ext_b__labor_force"]
