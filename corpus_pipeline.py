"""From raw documents to token files: a pipeline of corpus operators.

Each stage takes the documents that the stage before it kept and returns those
that it keeps, with the columns of the `documents` table. The last stage returns
the index of the token files. `run` writes the result of every stage as a table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import decontamination, mixing, quality, shingle_join, token_files
from ledgerlens.llm.tables import stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop junk and abuse."""
    models = quality.fit_quality(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return quality.score_quality(docs, models).where("keep").select(*COLUMNS)


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one text of each group of near duplicates, that with the smallest id.

    Different texts under one `doc_id` are judged each for itself, equal ones count
    once. Rows without `doc_id` all stay.
    """
    row = F.xxhash64("doc_id", "text").alias("row")
    known = docs.where("doc_id IS NOT NULL")
    groups = shingle_join.near_duplicate_groups(known.select(row.alias("doc_id"), "text")).select(F.col("doc_id").alias("row"), "component_id").distinct()
    first = known.select(row, "doc_id").join(groups, "row").groupBy("component_id").agg(F.min(F.struct("doc_id", "row")).alias("first")).select("first.row")
    kept = known.select(*COLUMNS, row).join(first, "row").select(*COLUMNS).dropDuplicates(["doc_id", "text"])
    return kept.union(docs.where("doc_id IS NULL").select(*COLUMNS))


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark; other texts under their `doc_id` stay."""
    items = decontamination.question_and_answer(spark.read.parquet(f"{root}/benchmark.parquet"))
    text = F.xxhash64("text").alias("text_hash")
    leaks = decontamination.find_leaks(docs.select(text.alias("doc_id"), "text"), items).select(F.col("doc_id").alias("text_hash")).distinct()
    return docs.select(*COLUMNS, text).join(leaks, "text_hash", "left_anti").select(*COLUMNS)


def weighted_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mix sources to their weights; a document that is taken twice has two rows."""
    return mixing.mixed(docs).select(*COLUMNS)


def token_index(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write token files and return each document's place in them, as read back."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_files.read_token_files(token_files.write_token_files(docs, tokenizer, end=2))


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("source mixture", weighted_sources),
    ("token files", token_index),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under `root`."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
