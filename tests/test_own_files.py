"""Users' own files and delivered panel files, with made-up content."""

import datetime as dt

import pytest

from panelworks.operators import external as X
from panelworks.sources.files import read_file

REGISTRY = ("name string, source_url string, join_keys array<string>, approved_at timestamp, status string, "
            "local_file string, allow_low_match_override boolean")


def test_values_survive_the_file_type(spark, tmp_path):
    (tmp_path / "a.csv").write_text('fips,year,rent,note,code\n01234,2020,10.5,"a ""b"", c\nd",007\n99999,2021,NaN,"",8\n,,,,\n')
    (tmp_path / "a.json").write_text('{"fips": "01234", "year": 2020, "rent": 10.5, "note": "a \\"b\\", c\\nd", "code": "007"}\n'
                                     '{"fips": "99999", "year": 2021, "rent": "NaN", "note": "", "code": "8"}\n{"fips": null}\n')
    for name in ("a.csv", "a.json"):
        df = read_file(spark, str(tmp_path / name)).select("fips", "year", "rent", "note", "code")
        assert dict(df.dtypes) == {"fips": "string", "year": "bigint", "rent": "double", "note": "string", "code": "string"}
        rows = [tuple(map(str, r)) for r in df.collect()]
        assert rows == [("01234", "2020", "10.5", 'a "b", c\nd', "007"), ("99999", "2021", "nan", "", "8"), ("None",) * 5]
    with pytest.raises(ValueError):
        read_file(spark, str(tmp_path / "a.xlsx"))


def test_codes_stay_apart_in_files(spark, tmp_path):
    (tmp_path / "codes.csv").write_text("long,version,small,whole,large\n1234567890123456789,1.1,0.00001,7,1.5E300\n"
                                        "1234567890123456788,1.10,0.25,5.5,2\n")
    df = read_file(spark, str(tmp_path / "codes.csv"))
    assert dict(df.dtypes) == {"long": "string", "version": "string", "small": "double", "whole": "double", "large": "double"}
    assert sorted(map(tuple, df.collect())) == [("1234567890123456788", "1.10", 0.25, 5.5, 2.0),
                                                ("1234567890123456789", "1.1", 0.00001, 7.0, 1.5e300)]


def test_own_files_join_with_an_audit_row_each(spark, tmp_path):
    (tmp_path / "rent.csv").write_text("source_line,FIPS,Year,rent\n2,1234,2020,7\n1,1234,2020,5\n3,55555,2020,9\n")
    (tmp_path / "no_key.csv").write_text("fips,rent\n1234,1\n")
    panel = spark.createDataFrame([("01234", 2020), ("00077", 2020)], "fips string, year int")
    files = {"Rent": "rent.csv", "Keyless": "no_key.csv", "Sheet": "rent.xlsx", "Gone": "gone.csv"}
    registry = spark.createDataFrame([(n, None, ["fips", "year"], None, "approved", f"{tmp_path}/{f}", False)
                                      for n, f in files.items()] + [("Bare", None, ["fips", "year"], None, "approved", "rent.csv", True)],
                                     REGISTRY)
    plan = X.plan_enrichment(spark, "unused", panel, registry)
    audit = {r["dataset_name"]: (r["rows_external"], r["matched_rows"], r["match_rate"], r["join_outcome"], r["blocked_reason"])
             for r in plan.audit.collect()}
    assert audit["Rent"] == (2, 1, 0.5, "used", "")
    assert audit["Keyless"][3:] == ("blocked", "missing join columns: year")
    assert audit["Sheet"][3:] == ("blocked", "unsupported file type: xlsx")
    assert audit["Gone"][3:] == ("blocked", "file can't be read: PATH_NOT_FOUND")
    assert audit["Bare"][3:] == ("blocked", "No mapped local file")
    joined = X.apply_enrichment(panel, plan)
    assert sorted(map(tuple, joined.select("fips", "ext_rent__rent").collect())) == [("00077", None), ("01234", 5)]
