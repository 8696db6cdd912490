"""Finding misspelled names by comparing rare names with frequent ones.

Two names are one edit apart if inserting, deleting or replacing one character turns one into the other. Then they
agree once a character is left out of either or both. So each name is dealt to the keys of all its shortened forms,
names meet on equal keys, and only those pairs are measured. Each name has about as many keys as characters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.session import run_folder, stage


def one_edit_pairs(rare: DataFrame, frequent: DataFrame) -> DataFrame:
    """``rare`` and ``frequent`` names one edit apart, once each, with their ``n`` as ``rare_n`` and ``frequent_n``.

    Digits tell names apart (5 STREET is no misspelling of 6 STREET), so both must hold the same ones in the same order.
    """

    def keyed(names: DataFrame, side: str) -> DataFrame:
        name, digits = F.col("name"), F.regexp_replace("name", "[^0-9]", "")
        shortened = F.transform(
            F.sequence(F.lit(0), F.length(name)),
            # Place 0 leaves the name whole.
            lambda k: F.xxhash64(digits, F.when(k == 0, name).otherwise(F.concat(F.substring(name, F.lit(1), k - 1), F.substring(name, k + 1, F.length(name))))),
        )
        return names.select(name.alias(side), F.col("n").alias(f"{side}_n"), digits.alias(f"{side}_digits"), F.explode(F.array_distinct(shortened)).alias("key"))

    met = keyed(rare, "rare").join(keyed(frequent, "frequent"), "key")
    same_digits = F.col("rare_digits") == F.col("frequent_digits")
    near = met.where(same_digits & (F.levenshtein("rare", "frequent", 1) == 1))
    return near.select("rare", "rare_n", "frequent", "frequent_n").distinct()


def canonical_names(names: DataFrame, times: int = 50) -> DataFrame:
    """``street_name, canonical_name, occurrences`` of every name that misspells another.

    ``names`` holds ``street_name``, a row per occurrence; nulls are ignored. A name misspells another that is one edit
    away and at least ``times`` as frequent. Its canonical name is the most frequent one it misspells (ties: the first
    by code point) or, if that is a misspelling itself, the canonical name of that one.
    """
    folder = run_folder(names.sparkSession, "misspellings")
    counts = names.where("street_name is not null").groupBy(F.col("street_name").alias("name")).agg(F.count(F.lit(1)).alias("n"))
    counts = stage(counts, f"{folder}/counts")
    most = counts.agg(F.max("n")).first()[0] or 0
    pairs = one_edit_pairs(counts.where(F.col("n") * times <= most), counts.where(F.col("n") >= times)).where(F.col("rare_n") * times <= F.col("frequent_n"))
    best = F.min(F.struct((-F.col("frequent_n")).alias("order"), F.col("frequent").alias("name")))
    found = stage(pairs.groupBy("rare", "rare_n").agg(best.alias("best")).select("rare", "rare_n", F.col("best.name").alias("name")), f"{folder}/found-0")

    # Each step up is ``times`` as frequent, so there are few.
    parents, step = found.select(F.col("rare").alias("name"), F.col("name").alias("above")), 0
    while not found.join(parents, "name", "left_semi").isEmpty():
        step += 1
        found = found.join(parents, "name", "left").select("rare", "rare_n", F.coalesce("above", "name").alias("name"))
        found = stage(found, f"{folder}/found-{step}")
    return found.select(F.col("rare").alias("street_name"), F.col("name").alias("canonical_name"), F.col("rare_n").alias("occurrences"))
