"""One job for each operator over the tables of a folder: documents, benchmark, pages and labels."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mkopo.llm import decontaminate, line_dedup, mixing, ngram_join, packing, passage_dedup, personal_data, quality, secret_scan, sharding, url_filter
from mkopo.plans.folders import shared_folder


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    shared_folder(spark)  # for checkpoints, where the session names none
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _listed(spans: Column) -> Column:
    """kind:start:end of every span, with commas between them."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _span_columns(spans: str, rules) -> dict[str, Column]:
    """A count for each basic kind, a digest of the basic spans, and all spans as text."""
    kinds = [r.kind for r in rules]
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    counts = {f"n_{k}": count(k) for k in kinds}
    basic = F.filter(spans, lambda s: s["kind"].isin(kinds))
    return {**counts, "base_sha256": F.sha2(_listed(basic), 256), "spans": _listed(F.col(spans))}


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold passwords, access keys and tokens, and how many."""
    found = secret_scan.find_secrets(read(spark, folder, "documents"), carry=["doc_id"])
    return found.withColumns(_span_columns("secrets", secret_scan.BASE_RULES)).drop("secrets")


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold personal data, and how many of each kind."""
    found = personal_data.find_personal_data(read(spark, folder, "documents").select("doc_id", "text"))
    columns = _span_columns("personal_data", personal_data.BASE_RULES)
    return found.select("doc_id", *(c.alias(name) for name, c in columns.items()), F.col("personal_data.score").alias("scores"))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of test items, and of which ones."""
    found = decontaminate.find_items(read(spark, folder, "documents"), read(spark, folder, "benchmark"), carry=["doc_id"])
    n_hit = F.aggregate("hits", F.lit(0), lambda n, r: n + r["end"] - r["start"]).cast("long")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard and slot for every document, with equally many documents in each shard and copies together."""
    placed = sharding.shard_documents(read(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses because others have them too, and a digest of what stays."""
    kept = line_dedup.drop_repeated_lines(read(spark, folder, "documents"), carry=["doc_id"])
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for the URL of every page."""
    pages = read(spark, folder, "pages").select("page_id", "url")
    model = url_filter.UrlModel(url_filter.labelled_by_words(pages))
    return url_filter.filter_urls(pages, model).drop("url")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of documents in training sequences of 1024 tokens."""
    pieces = packing.pack_documents(read(spark, folder, "documents"), tokenizer_file())
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents read like the trusted ones, with the counts behind the plain rules."""
    documents = read(spark, folder, "documents")
    weights = quality.quality_weights(documents, read(spark, folder, "labels"))
    return quality.judge(documents, weights, carry=["doc_id"])


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 90% of their distinct three-word shingles."""
    return ngram_join.similar_documents(read(spark, folder, "documents"), width=3, percent=90)


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands elsewhere too, in passages of 200 bytes or more, and a digest of what doesn't."""
    kept = passage_dedup.remove_repeated_passages(read(spark, folder, "documents"), carry=["doc_id"])
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes that gives its sources their weights and prefers good documents."""
    documents = read(spark, folder, "documents")
    judged = quality.judge(documents, quality.quality_weights(documents, read(spark, folder, "labels")), carry=["doc_id", "source"])
    return mixing.mix_sources(judged, "n_words", F.exp("log_ratio"))
