"""Building and refreshing the collision star schema.

``build_star`` returns the seven tables as lazy DataFrames over one clean table.
``refresh_star`` is the warehouse load: it stages the clean table once, writes the six dimensions,
reads them back, resolves the fact against the written dimensions and writes the fact last. Every
write fully replaces the previous table, so a rerun after a failure part-way completes all seven.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starforge.operators import dimensions as D
from starforge.operators.cleaning import clean_collisions
from starforge.operators.fact import fact_collision
from starforge.schema import DIMENSION_TABLES, STAR_TABLES
from starforge.session import remove_run_folder, run_concurrently, run_folder, stage


@dataclass
class Star:
    """The seven star tables."""

    tables: dict[str, DataFrame]

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    @property
    def fact(self) -> DataFrame:
        return self.tables["fact_collision"]

    def register(self, prefix: str = "") -> None:
        """Expose the seven tables as temporary views under their names."""
        for name, df in self.tables.items():
            df.createOrReplaceTempView(f"{prefix}{name}")


def build_dimensions(
    clean: DataFrame, mode: str = "resolve", staging: str | None = None
) -> dict[str, DataFrame]:
    """The six dimensions of a clean table.

    Members are collected in two passes over ``clean`` (one grouping-sets aggregation for the
    five one-value-per-line dimensions, one for the stacked street roles). With ``staging`` the
    small member tables are written there once, so numbering the six dimensions reads them
    instead of rescanning the clean table.
    """
    lines = D.line_members(clean)
    streets = D.street_members(clean)
    if staging:
        staged = run_concurrently(
            {
                "lines": lambda: stage(lines, f"{staging}/line_members"),
                "streets": lambda: stage(streets, f"{staging}/street_members"),
            }
        )
        lines, streets = staged["lines"], staged["streets"]
    return D.dimensions_from_members(lines, streets, mode)


def build_star(clean: DataFrame, mode: str = "resolve", run_date: dt.date | None = None) -> Star:
    """The seven tables over ``clean`` without writing them (stage ``clean`` first if reused)."""
    dims = build_dimensions(clean, mode)
    return Star({**dims, "fact_collision": fact_collision(clean, dims, mode, run_date)})


def build_star_staged(clean: DataFrame, folder: str, mode: str = "resolve", run_date: dt.date | None = None) -> Star:
    """Like ``build_star``, but the dimension members are written once under ``folder``."""
    dims = build_dimensions(clean, mode, staging=folder)
    return Star({**dims, "fact_collision": fact_collision(clean, dims, mode, run_date)})


def stage_clean(raw: DataFrame, folder: str) -> DataFrame:
    """Clean the extract once and stage it, so every output reuses the same written rows."""
    return stage(clean_collisions(raw), f"{folder}/_staging/clean_collisions")


def refresh_star(
    raw: DataFrame,
    target: str | Callable[[str], str],
    mode: str = "resolve",
    run_date: dt.date | None = None,
    staging: str | None = None,
) -> Star:
    """Full refresh of the seven warehouse tables from an extract, as ``store_star`` writes them.

    The clean table is staged on the way; without a ``staging`` folder of the caller's it is deleted at the end.
    """
    own_staging = None if staging else run_folder(raw.sparkSession, "refresh-staging")
    star = store_star(stage_clean(raw, staging or own_staging), target, staging or own_staging, mode, run_date)
    if own_staging:
        remove_run_folder(raw.sparkSession, own_staging)
    return star


def store_star(
    clean: DataFrame, target: str | Callable[[str], str], staging: str, mode: str = "resolve", run_date: dt.date | None = None
) -> Star:
    """Write the seven tables over a stored clean table under ``target`` (one folder per table, or what it gives for a name).

    The dimensions are written first and read back; the fact is resolved against the written
    dimensions and written last. Returns the seven tables as read back.
    """
    folder_of = target if callable(target) else lambda name: f"{target}/{name}"
    dims = build_dimensions(clean, mode, staging=f"{staging}/_members")
    # The six dimension writes are independent; they run side by side, the fact strictly after.
    written = run_concurrently({name: (lambda n=name, df=df: stage(df, folder_of(n))) for name, df in dims.items()})
    fact = fact_collision(clean, {n: written[n] for n in DIMENSION_TABLES}, mode, run_date)
    written["fact_collision"] = stage(fact, folder_of("fact_collision"))
    return Star({n: written[n] for n in STAR_TABLES})


def read_star(spark: SparkSession, target: str) -> Star:
    """The seven tables of a warehouse written by ``refresh_star``."""
    return Star({n: spark.read.parquet(f"{target}/{n}") for n in STAR_TABLES})
