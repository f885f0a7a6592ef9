"""The corpus operators as jobs over a folder of tables.

Each takes the session and the folder that holds ``<table>.parquet`` and works
on the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlake.llm import (
    fingerprints, mixing, near_copies, neighbours, packing, phrases, quality, sharding, substrings, token_files, toxicity, warc,
    whitening,
)
from tenantlake.llm.tokens import tokenizer_text
from tenantlake.session import configure

MIX_WEIGHTS = [5, 2, 1]
MIX_SHARE = 1.5
MOST_REPEATS = 2.0
REPEAT_WORDS = 35
SHARDS = 24


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{base_dir}/{name}.parquet")


def base_rules_failed():
    """Texts of under 50 words, or mostly made of repeated three-word runs."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that each document loses to passages found elsewhere as well, and a
    digest of what is left."""
    documents = _table(spark, base_dir, "documents").select("doc_id", "text")
    return substrings.remove_repeats(documents, window=REPEAT_WORDS).drop("text")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of the sources by weight takes from each document."""
    taken = mixing.mix(_table(spark, base_dir, "documents"), MIX_WEIGHTS, MIX_SHARE, MOST_REPEATS)
    return taken.select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
        "source", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))).alias("row"),
    ).drop("row")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and place in it of each document, all shards equally long."""
    data = F.coalesce("text", F.lit(""))
    documents = _table(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(data) + 8).cast("long").alias("size"), F.crc32(data).alias("text_crc32"))
    return sharding.assign_shards(documents, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "moved")


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page as a WARC record, written to archives and read back."""
    pages = _table(spark, base_dir, "pages").select("page_id", "url", "html")
    records = warc.read_archives(warc.archive_pages(pages), payloads=False).where("problem is null")
    page = lambda c: F.regexp_extract(c, r"(-?\d+)$", 1).try_cast("long")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page("refers_to").alias("refers_to"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures of each document and whether the quality rules keep it."""
    verdicts = quality.quality_verdicts(_table(spark, base_dir, "documents"), base_rules_failed())
    return verdicts.select(F.col("id").alias("doc_id"), *quality.MEASURES, "base_failed", "kept", "shared_words")


def token_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents' token ids, written to files of equal sequences and read back."""
    files = token_files.write_token_files(
        _table(spark, base_dir, "documents"), tokenizer_text("byte_bpe_50k.json"), end_id=2)
    return token_files.read_documents(files).withColumnRenamed("id", "doc_id")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens, near ones together."""
    pieces = packing.pack(_table(spark, base_dir, "documents"), tokenizer_text("word_bpe_49k.json"), end_id=1)
    return pieces.withColumnRenamed("id", "doc_id")


def near_copy_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group of near copies that each document belongs to."""
    groups = near_copies.near_copy_groups(_table(spark, base_dir, "documents"))
    return groups.withColumnRenamed("id", "doc_id")


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that each document is toxic, and the verdict."""
    return toxicity.toxic_documents(
        _table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"), ["quality", "toxic"])


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbours.nearest(_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words go together most."""
    return phrases.collocations(_table(spark, base_dir, "documents"))


def near_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near ones it is in."""
    return fingerprints.near_fingerprints(_table(spark, base_dir, "documents")).withColumnRenamed("id", "doc_id")


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """All embeddings on their 16 principal components, whitened. A deviation beyond
    64 bits is null."""
    found = whitening.whiten(_table(spark, base_dir, "embeddings"))
    return found.withColumnRenamed("id", "vec_id").withColumn("deviation", F.col("deviation").try_cast("long"))
