"""Turning raw documents into training tokens: keep good ones, remove copies and test passages, encode.

Each stage takes all rows that the one before it kept. ``run`` writes every stage's result as Parquet
in the shared folder and reads it back, so a lost executor costs part of one stage at most.

The stages take any columns beside doc_id and text and return them, apart from the last. Null and empty
texts pass every stage without a change. Rows without a doc_id are filtered by their text like others,
but are no one's copy. Rows that share a doc_id are one document, and stay or go together.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.bpe import encode_documents
from ledgerlens.llm.decontamination import benchmark_spans, is_contaminated
from ledgerlens.llm.minhash_dedup import near_duplicates
from ledgerlens.llm.quality_classifier import held_out, is_good, learn_quality_of_texts
from ledgerlens.llm.substring_dedup import remove_repeated_passages
from ledgerlens.session import run_dir


def _empty():
    return F.coalesce(F.trim("text"), F.lit("")) == ""


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality model rejects; it learns from labels outside the test quarter."""
    model = learn_quality_of_texts(docs, spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out()))
    return docs.filter(_empty() | is_good(F.col("text"), model))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group that is linked by a similarity of 0.8 or more."""
    copies = near_duplicates(docs, percent=80).filter(~F.col("kept")).select(F.col("doc_id").alias("_copy")).distinct()
    return docs.join(copies, docs["doc_id"] == copies["_copy"], "left_anti")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 20 words or more that an earlier document has; texts without any stay as they are."""
    cut = remove_repeated_passages(docs).filter((F.col("n_removed") > 0) & F.col("doc_id").isNotNull()).select(
        "doc_id", F.col("kept_text").alias("kept")).dropDuplicates(["doc_id"])
    rows = docs.select("doc_id", F.struct("*").alias("row")).join(cut, "doc_id", "left")  # in a struct no column can clash
    kept, row = F.col("kept"), F.col("row")
    new = {"text": F.coalesce(kept, row["text"])}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(kept.isNull(), row["n_chars"]).otherwise(F.length(kept))
    return rows.select(*(new.get(c, row[c]).alias(c) for c in docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more are words of benchmark passages."""
    found = benchmark_spans(F.col("text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.select(F.struct("*").alias("row"), found.alias("found")).filter(~is_contaminated(F.col("found"))).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, their number, and the text that they decode to."""
    encoded = encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return encoded.select("doc_id", F.size("ids").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", drop_repeated_passages),
    ("benchmark passages", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the tokens."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{k}")
        docs = spark.read.parquet(f"{out}/{k}")
    return docs
