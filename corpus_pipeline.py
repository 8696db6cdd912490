"""From raw documents to packed training windows.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is written as Parquet and
read again as the next stage's documents. All stages but the last return the documents' columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import language_mixture, parity_join, secret_scan, window_packing
from starforge.llm.jobs import tokenizer_file
from starforge.session import run_folder, stage
from starforge.sources.tables import read_table

# A document goes if no language makes up at least this share of it.
LEAST_LANGUAGE_SHARE = 0.3
# It also goes if the learned languages together explain less than this share of it. Texts in learned
# languages reach 0.76 and more, random letters stay under 0.4. A close relative of a learned language
# can still pass.
LEAST_KNOWN_SHARE = 0.65


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that are mostly in one of the languages the labelled ones are in.

    Texts that are null or without letters go. Without any labelled text nothing can be told apart, and all stay.
    """
    model = language_mixture.learn_languages(docs)
    if not model.languages:
        return docs
    return language_mixture.known_texts(docs, model, LEAST_KNOWN_SHARE, LEAST_LANGUAGE_SHARE)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest id, null ids last.

    Ids may be null or repeated, so every row gets a key of its own, stored with it. Texts that are null or empty are
    no duplicates and stay.
    """
    keyed = docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document"))
    keyed = stage(keyed, f"{run_folder(spark, 'near-duplicates')}/keyed")
    groups = parity_join.similarity_components(keyed.select(F.col("row").alias("doc_id"), "document.text"))
    named = groups.select(F.col("doc_id").alias("row"), "component_id").join(keyed.select("row", "document.doc_id"), "row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    kept = named.groupBy("component_id").agg(first.alias("first")).select("first.row")
    return keyed.join(kept, "row", "left_semi").select("document.*")


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret by a mark; null and empty texts stay as they are."""
    clean = secret_scan.redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into windows of at most 4096 tokens; a null or empty text holds only the end id."""
    return window_packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_near_duplicates),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for k, (_, apply) in enumerate(STAGES):
        docs = stage(apply(spark, docs, data_dir), f"{folder}/stage-{k}")
    return docs
