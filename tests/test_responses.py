"""Saved-response jobs against the standard-library JSON parser."""

from __future__ import annotations

import json

import pandas as pd

from starforge.plans import response_jobs as RJ

FIVE = ["calendar_date", "borough", "zip_code", "number_of_persons_injured", "number_of_persons_killed"]


def _load(data_root):
    return pd.read_parquet(f"{data_root}/sf0.01/query_responses.parquet")


def _expected(df):
    cells, outcome = [], {}
    for r in df.itertuples():
        try:
            v = json.loads(r.body)
        except ValueError:
            v = None
        if r.status_code != 200 or (isinstance(v, dict) and "error" in v):
            out = "error"
        elif v is None:
            out = "invalid_json"
        elif v.get("jobComplete") is False:
            out = "incomplete"
        elif not (v.get("schema") or {}).get("fields"):
            out = "no_schema"
        elif not v.get("rows"):
            out = "no_rows"
        else:
            out = "rows"
        outcome[r.response_id] = out
        if out in ("rows", "incomplete") and r.status_code == 200 and v.get("rows") and (v.get("schema") or {}).get("fields"):
            names = [f["name"] for f in v["schema"]["fields"]]
            for i, row in enumerate(v["rows"], 1):
                for j, name in enumerate(names, 1):
                    f = row.get("f") or []
                    cells.append((r.response_id, i, j, name, f[j - 1]["v"] if j <= len(f) else None))
    return cells, outcome


def test_flatten_matches_json_module(spark, data_root):
    cells, _ = _expected(_load(data_root))
    got = RJ.export_response_flatten(spark, f"{data_root}/sf0.01").collect()
    assert sorted(map(tuple, got), key=str) == sorted(cells, key=str)


def test_envelope_outcomes(spark, data_root):
    _, outcome = _expected(_load(data_root))
    got = {r.response_id: r.outcome for r in RJ.response_envelope_audit(spark, f"{data_root}/sf0.01").collect()}
    assert got == outcome


def test_typed_rows_only_for_export_schema(spark, data_root):
    df = _load(data_root)
    n = 0
    for r in df.itertuples():
        try:
            v = json.loads(r.body)
        except ValueError:
            continue
        fields = [f["name"] for f in (v.get("schema") or {}).get("fields") or []]
        if r.status_code == 200 and fields == FIVE and v.get("rows"):
            n += len(v["rows"])
    typed = RJ.response_rows_typed(spark, f"{data_root}/sf0.01")
    assert typed.count() == n
    assert typed.where("calendar_date IS NULL").count() < n
