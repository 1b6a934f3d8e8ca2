"""Corpus jobs: each applies one operator to a whole table of ``folder``."""

from __future__ import annotations

import hashlib
import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from budgetlens.llm import (byte_pairs, chunked_encoding, classifier, importance, packing, prefix_trie, quality_rules,
                            shards, simhash, token_counts, url_filter, vector_search, warc)
from budgetlens.llm.encoder import TextEncoder
from budgetlens.session import cut_lineage, new_work_dir, ship_package

TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
LEAST_SCORE = 0.3  # of quality: texts below are rejected
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def tokenizer_file(name: str = TOKENIZER) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC records, repeated payloads as revisits, and read them back."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = table(spark, folder, "pages").select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    shared = cut_lineage(warc.shared_payloads(pages), "payloads")
    store = new_work_dir(spark, "warc")
    written = warc.write_archives(warc.with_revisits(pages, shared), store)
    archives = cut_lineage(warc.normalise(written, store), "archives")
    records = warc.read_archives(archives.repartition(max(1, archives.count())), store)
    page = lambda column: F.substring_index(column, ":", -1).try_cast("long")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page("refers_to").alias("refers_to"), "url")


def packed_documents(spark: SparkSession, docs: DataFrame, capacity: int = 4096, keep_tokens: bool = False) -> DataFrame:
    """Every token piece of ``docs`` with its place in a training sequence, and its ``token_ids`` if asked for."""
    ship_package(spark)
    pieces = packing.token_pieces(docs, tokenizer_file(), capacity)
    pieces = pieces.withColumn("ids_crc32", F.crc32("token_ids"))
    if not keep_tokens:
        pieces = pieces.drop("token_ids")
    return packing.pack(pieces, capacity=capacity)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences of 4096 tokens."""
    return packed_documents(spark, table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector among all others."""
    return vector_search.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_rules.judge(table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def document_token_counts(spark: SparkSession, folder: str, cache: str | None = None, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document; counts are kept in ``cache``, or a new folder of the run."""
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes")
    docs = table(spark, folder, "documents").select("doc_id", "text", n_bytes)
    counted = token_counts.count_tokens(docs, tokenizer_file(), cache or new_work_dir(spark, "token-counts"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_shards(spark: SparkSession, folder: str, count: int = 64) -> DataFrame:
    """The shard of every document among ``count``."""
    names = [f"shard-{i:03}" for i in range(count)]
    return shards.place(table(spark, folder, "documents").select("doc_id"), names)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def id_digests(ids: np.ndarray, encode: TextEncoder) -> tuple[int, str, str]:
    """Number of ids, digest of the ids as decimal text, and digest of the text they decode to."""
    numbers = ids.tolist()
    return (len(numbers), hashlib.sha256(" ".join(map(str, numbers)).encode()).hexdigest(),
            hashlib.sha256(encode.decoded(numbers).encode()).hexdigest())


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; digests of both."""
    return chunked_encoding.encode_texts(table(spark, folder, "documents").select("doc_id", "text"), tokenizer_file(),
                                         "n_tokens long, ids_sha256 string, decoded_sha256 string", id_digests).drop("text")


def held_out() -> Column:
    """A fifth of the documents, by their id, is kept from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_scored(spark: SparkSession, docs: DataFrame, labels: DataFrame, name: str = "score") -> DataFrame:
    """Add the quality score ``name`` to ``docs``, from a model fitted on their labelled rows that are not held out."""
    ship_package(spark)
    known = classifier.sampled_labels(labels.where("doc_id is not null and quality is not null").where(~held_out()))
    known = known.select("doc_id", F.col("quality").alias("label"))
    # The sample is bounded by classifier.SAMPLE, so it is safe to broadcast.
    weights = classifier.fit(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id"))
    return classifier.score(docs, weights, name)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document and whether it was held out from training."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = quality_scored(spark, docs, table(spark, folder, "labels"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by the address rules."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(table(spark, folder, "pages"), rules)


def recoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document into byte-level tokens and decode them; digests of both."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = byte_pairs.recode(docs, tokenizer_file(BYTE_RANKS))
    return found.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def conversation_beginnings(spark: SparkSession, folder: str) -> DataFrame:
    """The beginnings that conversations share, as a trie with subtree totals."""
    return prefix_trie.prefix_trie(table(spark, folder, "conversations"))


def target_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a quarter of the documents, those more like the benchmark texts first."""
    return importance.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
