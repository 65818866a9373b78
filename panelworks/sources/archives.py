"""Delivered zip archives -> rows of their first table member.

Each archive is one row (name, receive time, bytes). ``mapInPandas`` opens the
archives inside the tasks, so archives are read in parallel and no archive
passes through the driver; rows are emitted in bounded batches.

For every archive the members whose names end in ``.csv`` or ``.xlsx`` (any
case) are candidates, in archive order. The first candidate is read when it is
a CSV (header line names the columns, LF or CR LF line ends, empty field =
null). Archives that are not zip files, have no candidate, or whose first
candidate is a workbook yield one reject row with the reason instead.
"""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

REJECT_NOT_ZIP = "not a zip archive"
REJECT_NO_TABLE = "no table member"
REJECT_WORKBOOK = "first table member is a workbook"

PARSED_SCHEMA = ("archive_name string, received_at timestamp, line_number int, geo_id2 bigint, "
                 "year int, broadband_share double, provider_count int, reject_reason string")

# Header names of the broadband table (matched case-insensitively) -> output columns.
_FIELDS = {"geo id2": "geo_id2", "year": "year", "broadband_share": "broadband_share",
           "provider_count": "provider_count"}
_BATCH = 50_000


def _to_int(text: str | None) -> int | None:
    if text is None:
        return None
    t = text.strip()
    if not t:
        return None
    try:
        return int(t)
    except ValueError:
        try:
            f = float(t)
        except ValueError:
            return None
        return int(f) if f.is_integer() else None


def _to_float(text: str | None) -> float | None:
    if text is None:
        return None
    t = text.strip()
    if not t:
        return None
    try:
        return float(t)
    except ValueError:
        return None


def first_table_member(content: bytes) -> tuple[str | None, bytes | None, str | None]:
    """(member name, member bytes, reject reason) of the first candidate member."""
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
    except (zipfile.BadZipFile, ValueError, OSError):
        return None, None, REJECT_NOT_ZIP
    with zf:
        for info in zf.infolist():
            name = info.filename.lower()
            if name.endswith(".csv"):
                try:
                    return info.filename, zf.read(info), None
                except (zipfile.BadZipFile, OSError, RuntimeError):
                    return info.filename, None, REJECT_NOT_ZIP
            if name.endswith(".xlsx"):
                return info.filename, None, REJECT_WORKBOOK
    return None, None, REJECT_NO_TABLE


def csv_rows(data: bytes) -> Iterator[tuple[int, dict[str, str | None]]]:
    """(data line number from 1, {header: value or None}) for each data line.

    Blank lines don't count; a line of empty fields does."""
    text = data.decode("utf-8-sig", errors="replace")
    reader = csv.reader(io.StringIO(text, newline=""))
    header = None
    n = 0
    for fields in reader:
        if not fields:
            continue
        if header is None:
            header = [h.strip().lower() for h in fields]
            continue
        n += 1
        row = {h: (fields[i] if i < len(fields) and fields[i] != "" else None)
               for i, h in enumerate(header)}
        yield n, row


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["archive_name", "received_at", "line_number", "geo_id2", "year", "broadband_share",
            "provider_count", "reject_reason"]
    out: list[tuple] = []
    for pdf in batches:
        for name, received, content in zip(pdf["archive_name"], pdf["received_at"], pdf["content"]):
            _, data, reason = first_table_member(bytes(content))
            if reason is not None or data is None:
                out.append((name, received, None, None, None, None, None, reason or REJECT_NOT_ZIP))
            else:
                for line, row in csv_rows(data):
                    vals = {_FIELDS[k]: v for k, v in row.items() if k in _FIELDS}
                    out.append((name, received, line, _to_int(vals.get("geo_id2")),
                                _to_int(vals.get("year")), _to_float(vals.get("broadband_share")),
                                _to_int(vals.get("provider_count")), None))
                    if len(out) >= _BATCH:
                        yield _frame(out, cols)
                        out = []
            if len(out) >= _BATCH:
                yield _frame(out, cols)
                out = []
    if out:
        yield _frame(out, cols)


def _frame(rows: list[tuple], cols: list[str]) -> pd.DataFrame:
    df = pd.DataFrame.from_records(rows, columns=cols)
    for c in ("line_number", "year", "provider_count"):
        df[c] = df[c].astype("Int32")
    df["geo_id2"] = df["geo_id2"].astype("Int64")
    df["broadband_share"] = df["broadband_share"].astype("float64")
    return df


def parse_archives(archives: DataFrame) -> DataFrame:
    """Rows and rejects of every archive in one pass (reject_reason null for data rows).

    Archives are spread over tasks first, so large deliveries parse in parallel."""
    src = archives.select("archive_name", "received_at", "content")
    parts = max(1, src.sparkSession.sparkContext.defaultParallelism)
    src = src.repartition(parts, "archive_name")
    return src.mapInPandas(_parse, PARSED_SCHEMA)


def archive_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where("reject_reason IS NULL").select(
        "archive_name", "line_number", "geo_id2", "year", "broadband_share", "provider_count")


def archive_rejects(parsed: DataFrame) -> DataFrame:
    return parsed.where("reject_reason IS NOT NULL").select(
        "archive_name", "reject_reason")
