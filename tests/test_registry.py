"""Registry operations against a plain-Python replay of the same rules."""

import pandas as pd
import pytest
from panelworks.operators import registry as RG

STATUSES = {"approved", "pending_user_input", "rejected_or_pending"}


def none_if_nan(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NaT else v


def replay(registry: pd.DataFrame, decisions: pd.DataFrame) -> dict:
    reg = {r["name"]: {k: none_if_nan(v) for k, v in r.items()} for r in registry.to_dict("records")}
    d = decisions.drop_duplicates()
    d = d[d["name"].isin(list(reg))].copy()
    d["s"] = d["status"].str.strip().str.lower()
    d["_f"] = d["local_file"].fillna("")
    d["_o"] = d["allow_low_match_override"].map(lambda v: -1 if pd.isna(v) else int(v))
    d = d.sort_values(["decided_at", "s", "_f", "_o"])
    for r in d.to_dict("records"):
        row = reg[r["name"]]
        if r["s"] in STATUSES:
            prior = row["status"]
            row["status"] = r["s"]
            if r["s"] == "approved":
                if row["approved_at"] is None:
                    row["approved_at"] = r["decided_at"]
            elif r["s"] != prior:
                row["approved_at"] = None
        lf = none_if_nan(r["local_file"])
        if lf is not None:
            row["local_file"] = None if lf == "" else lf
        ov = none_if_nan(r["allow_low_match_override"])
        if ov is not None:
            row["allow_low_match_override"] = bool(ov)
    return reg


def test_apply_decisions_matches_replay(spark, sf001, odd):
    for folder in (sf001, odd):
        reg_pdf = pd.read_parquet(f"{folder}/dataset_registry.parquet")
        dec_pdf = pd.read_parquet(f"{folder}/registry_decisions.parquet")
        expect = replay(reg_pdf, dec_pdf)
        got = RG.apply_decisions(spark.read.parquet(f"{folder}/dataset_registry.parquet"),
                                 spark.read.parquet(f"{folder}/registry_decisions.parquet")).toPandas()
        assert len(got) == len(expect)
        for r in got.to_dict("records"):
            e = expect[r["name"]]
            for c in ("status", "local_file", "allow_low_match_override"):
                assert none_if_nan(r[c]) == none_if_nan(e[c]), (r["name"], c)
            ga, ea = none_if_nan(r["approved_at"]), none_if_nan(e["approved_at"])
            if ea is None:
                assert ga is None, r["name"]
            else:
                assert pd.Timestamp(ga).tz_localize(None) == pd.Timestamp(ea).tz_convert("UTC").tz_localize(None), r["name"]
