"""A training corpus from stored documents: filter, deduplicate, mix and pack.

Each stage takes ``(spark, docs, folder)``: all documents that the stage before
kept, and the folder of the stored tables.  All but the last return documents
with the columns they came with.  ``run`` writes each stage's result as Parquet
and hands it to the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinledger.llm.mixing import mixed_documents
from coinledger.llm.near_documents import link_documents
from coinledger.llm.packing import pack_documents
from coinledger.llm.repeated_passages import remove_repeats
from coinledger.llm.tables import named, read
from coinledger.llm.toxicity import fit, score_toxicity
from coinledger.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = fit(docs, read(spark, folder, "labels"))
    return score_toxicity(docs, model, docs.columns).where("predicted = 0").select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id.

    Rows that repeat an id are one document, and one of them stays.  Rows
    without an id all stay.
    """
    links = link_documents(docs)
    repeated = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows")).where(
        "rows > 1 AND doc_id IS NOT NULL").select("doc_id")
    copies = links.where("NOT kept").select("doc_id").distinct()
    firsts = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    kept = docs.join(repeated, "doc_id", "left_anti").unionByName(firsts)
    return kept.join(copies, "doc_id", "left_anti").select([named(c) for c in docs.columns])


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of 50 bytes or more that an earlier one has.

    Characters that a cut divides are left out, all others stay.  A column ``n_chars`` follows
    the text.
    """
    text = F.when(~F.col("missing"), F.col("kept").cast("string"))
    changed = {"text": text, "n_chars": F.char_length(text).cast(dict(docs.dtypes).get("n_chars", "long"))}
    others = [c for c in docs.columns if c != "text"]  # the text itself comes back as what is kept
    return remove_repeats(docs, others, divide=False).select(
        *[changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences: the pieces of all documents with their token ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the stored documents; returns the packed pieces."""
    work = new_run_dir(spark, "corpus")
    docs = read(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
