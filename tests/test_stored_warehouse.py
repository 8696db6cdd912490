"""Exports and models over a refreshed warehouse."""

from __future__ import annotations

import os

from starforge.plans import model_jobs


def test_fatality_model_ranks_fatal_crashes_higher(spark, data_root):
    got = model_jobs.fatality_risk_model(spark, f"{data_root}/sf0.1").select("label", "fatal_probability").toPandas()
    ranks, fatal = got["fatal_probability"].rank(), got["label"]
    n, m = fatal.sum(), (~fatal).sum()
    area = (ranks[fatal].sum() - n * (n + 1) / 2) / (n * m)
    assert area > 0.65
