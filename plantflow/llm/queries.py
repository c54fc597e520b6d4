"""Queries that run the corpus operators on full tables with production parameters.

Each query takes a SparkSession and a folder containing `documents.parquet`, `pages.parquet` or `embeddings.parquet`.
Large outputs are summarized as lengths and digests so that runs are cheap to compare.
"""

import warnings
import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.llm import (
    bpe,
    mixing,
    neighbours,
    pii,
    quality,
    sharding,
    simhash,
    token_counts,
    token_store,
    warc,
)
from plantflow.llm.batches import convert_column, get_offsets
from plantflow.llm.columns import text_or_empty, word_count
from plantflow.storage.scratch import materialize, scratch_folder

MIXTURE = mixing.MixtureConfig(weights=(3, 1, 2), total_share=1.5, max_copies=2)
CONTEXT_TOKENS = 512
EOS_TOKEN_ID = 2
QUERY_STRIDE = 20
NUM_NEIGHBOURS = 20
NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_CONF = "spark.plantflow.pseudonym.secret"
_PUBLIC_FALLBACK_KEY = "a public key for trial runs"


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read a corpus table from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the key set in `spark.plantflow.pseudonym.secret`, or warn and fall back to a publicly known key."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if not key:
        warnings.warn(
            f"{PSEUDONYM_KEY_CONF} is not set, so anyone can undo these pseudonyms",
            stacklevel=2,
        )
    return (key or _PUBLIC_FALLBACK_KEY).encode()


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, deduplicating payloads, and read back each page's record metadata."""
    archive_path = scratch_folder(spark, "warc")
    warc.write_archives(read_table(spark, folder, "pages"), archive_path)
    digest = F.substring_index("payload_digest", ":", -1).alias("payload_digest")
    return warc.read_archives(spark, archive_path).select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to"
    )


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's pseudonymized text with its PII count and spans."""
    docs = pii.pseudonymize(
        read_table(spark, folder).select("doc_id", "text"), get_pseudonym_key(spark)
    )
    return docs.select(
        "doc_id", "text", F.size("pii_spans").cast("long").alias("n_pii"), "pii_spans"
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, whether it exceeds the context window, and how many characters fit."""
    return token_counts.count_prefix_tokens(
        read_table(spark, folder).select("doc_id", "text")
    ).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        token_counts.longest_prefix_within(CONTEXT_TOKENS).alias("chars_within_limit"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document for the training mix, with its source's size and target."""
    docs = read_table(spark, folder)
    size = word_count(text_or_empty()).alias("size")
    sampling_key = mixing.sampling_key(docs).alias("ticket")
    sizes_df = materialize(docs.select("doc_id", "source", size, sampling_key))
    plan_df = mixing.plan_mix(sizes_df, MIXTURE, F.col("size"), F.col("ticket"))
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, removed line counts and filter flags."""
    return quality.assess_quality(
        read_table(spark, folder).select("doc_id", "text")
    ).drop("text", "clean_text")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token IDs and decoded text."""
    return bpe.encode_and_decode(
        read_table(spark, folder).select("doc_id", "text")
    ).select(
        "doc_id",
        F.expr("length(packed_ids) div 4").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all token IDs to ORC, then read them back and return each document's offset, length and checksum."""
    store_path = scratch_folder(spark, "tokens")
    token_store.write_tokens(read_table(spark, folder), store_path, EOS_TOKEN_ID)
    checksum = convert_column(spark, F.col("token_ids"), _crc32_checksums, "long")
    return token_store.read_tokens(spark, store_path).select(
        "doc_id", "start", "n_tokens", checksum.alias("ids_crc32")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for every 20th embedding."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), NUM_NEIGHBOURS
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest ID in its near-duplicate group."""
    groups_df = simhash.near_duplicate_groups(read_table(spark, folder))
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot across 40 shards of roughly equal byte size.

    Identical texts share a shard. Documents are ordered by text digest, which also randomizes the corpus order.
    Shards are balanced by size rather than assigned by key, so `grown_shard` (the assignment after adding a shard) is null.
    """
    text = text_or_empty().cast("binary")
    docs = read_table(spark, folder).select(
        "doc_id",
        (F.length(text).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    sharded_df = sharding.assign_shards(
        materialize(docs), NUM_SHARDS, F.col("digest"), F.col("size"), F.col("doc_id")
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def _crc32_checksums(lists: pa.Array) -> pa.Array:
    """Compute the CRC-32 of each list, encoded as little-endian unsigned 32-bit integers."""
    token_ids = lists.flatten().to_numpy().astype("<u4")
    offsets = get_offsets(lists)
    return pa.array(
        [
            zlib.crc32(token_ids[start:end])
            for start, end in pairwise(offsets - offsets[0])
        ],
        pa.int64(),
    )
