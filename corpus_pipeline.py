"""From raw documents to packed training sequences.

Each stage gets what the one before kept, and all but the last return the columns of documents.
None fails on null, empty or very long texts, on repeated rows or on an empty table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mkopo.llm.decontaminate import find_items
from mkopo.llm.jobs import read, tokenizer_file
from mkopo.llm.line_dedup import drop_repeated_lines
from mkopo.llm.ngram_join import similar_documents
from mkopo.llm.packing import pack_documents
from mkopo.llm.quality import judge, quality_weights
from mkopo.plans.folders import shared_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that fail the plain rules or read unlike the trusted ones."""
    weights = quality_weights(docs, read(spark, folder, "labels"))
    own = docs.withColumnsRenamed({c: f"_{c}" for c in docs.columns})
    return judge(own, weights, text="_text").where("kept").select(*(F.col(f"_{c}").alias(c) for c in docs.columns))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes lines that many documents share out of all but one; a document stays even if no line does."""
    kept = drop_repeated_lines(docs).withColumns({"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")})
    return kept.select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, and one of rows that repeat id and text.

    Every pair of id and text is a document of its own, so that merged corpora may use an id twice.
    """
    keyed = docs.withColumn("__key", F.xxhash64("doc_id", "text"))
    groups = similar_documents(keyed, id="__key", count_links=False)
    chosen = groups.where("component_id = __key").select("__key")
    kept = keyed.join(chosen.hint("shuffle_hash"), "__key", "left_semi")
    return kept.selectExpr("*", "row_number() over (partition by __key order by source) as __copy").where("__copy = 1").select(docs.columns)


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold passages of benchmark items; items of fewer than 5 words are no evidence and left out."""
    items = read(spark, folder, "benchmark").where(F.regexp_count("text", F.lit(r"[^\x00-/:-`{-\x7F]+")) >= 5)
    own = docs.withColumnsRenamed({c: f"_{c}" for c in docs.columns})
    found = find_items(own, items, text="_text")
    return found.where(F.size("hits") == 0).select(*(F.col(f"_{c}").alias(c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lays the token ids of the documents into sequences of 1024."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_boilerplate_lines),
    ("n-gram join", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over a folder's documents. What a stage returns is written to the shared folder and read by the next."""
    docs = read(spark, folder, "documents")
    place = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{place}/{k}")
        docs = spark.read.parquet(f"{place}/{k}")
    return docs
