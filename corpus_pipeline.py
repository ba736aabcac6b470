"""Prepares documents for training: filter, de-duplicate and pack.

Each stage takes the documents that the one before kept, with all their columns, and
is written before the next one starts.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equiscope.llm import near_copies, packing, quality, repeats, toxicity
from equiscope.llm.shared import documents, saved
from equiscope.sources.tables import table_path

REPEATED_WORDS = 50


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return docs.where(quality.rules_for(docs, labels)["kept"])


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without toxic language."""
    model = toxicity.severity_model(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return docs.where(toxicity.expected_severity(model)("text") < model.toxic_from)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies, once if its row is repeated."""
    groups = near_copies.near_copy_groups(docs)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_kept_id")).distinct()
    kept = docs.join(first.hint("merge"), docs["doc_id"] == first["_kept_id"], "left_semi")
    # Repeated rows can differ in their other columns; the first in JSON order stays.
    others = F.to_json(F.struct(*(docs[c] for c in docs.columns if c != "text")))
    place = F.row_number().over(Window.partitionBy("doc_id", "text").orderBy(others))
    return kept.withColumn("_place", place).where("_place = 1").drop("_place")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the long passages that an earlier one holds, and without empty ones."""
    joined, cut = repeats.without_repeats(docs, REPEATED_WORDS)
    others = [docs[c] for c in docs.columns if c not in ("text", "n_chars")]
    left = joined.select(*others, cut.alias("_cut")).where("_cut.n_removed < _cut.n_words")
    text = F.col("_cut.text")
    made = {"text": text, "n_chars": F.length(text).cast("long")}
    return left.select(*(made[c].alias(c) if c in made else F.col(c) for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences, as pieces of documents with their token ids."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good),
    ("toxicity", keep_civil),
    ("near copies", keep_one_copy),
    ("repeated passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents under ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
