"""ORC storage for token ids, sorted by document.

A store has two directories. `tokens` contains one file per `doc_id` range, with one row per document.
Integers are run-length encoded, stripes are small enough to split a file across many tasks, and the
stripe statistics, row indexes and Bloom filters on `doc_id` let lookups skip almost all of the data.
`manifest` has one row per file and is used for file pruning. It is written last, so an incomplete
store cannot be read.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plantflow.llm.batches import ship_library_to_workers, iter_slices, split_items
from plantflow.llm.columns import text_or_empty
from plantflow.llm.pieces import PreTokenCache, PreTokenizer
from plantflow.llm.vocabulary import read_tokenizer_definition, bytes_to_vocab_token
from plantflow.operators.ordering import sort_evenly

_TOKENS_SCHEMA = (
    "doc_id long, part int, start_in_part long, n_tokens long, token_ids array<int>"
)
_MANIFEST_SCHEMA = (
    "part int, part_start long, file string, first_doc_id long, last_doc_id long"
)
_ORC_OPTIONS = {
    "compression": "zstd",
    # Format 0.12 stores integers with ORC's RLEv2 run-length encoding.
    "orc.write.format": "0.12",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    # Stripes are only flushed at a memory check, and the default of 5000 rows would overshoot the stripe size.
    "orc.rows.between.memory.checks": "1000",
}


def write_tokens(
    docs: DataFrame,
    folder: str,
    eos_id: int,
    tokenizer: str | None = None,
    files: int | None = None,
    stripe_bytes: int = 16 * 2**20,
) -> None:
    """Encode each full `text` with the tokenizers library, append `eos_id`, and write the ids to a new `folder`.

    A null or empty text is stored as just `eos_id`. Every row is written, sorted by `doc_id` ascending
    with nulls first. Ties are broken by text hash, and a heavily skewed id spans multiple files.
    Other columns are ignored, and empty input produces an empty store. `files` defaults to the number
    of shuffle partitions chosen by adaptive query execution. Raises if the folder already contains
    a store.
    """
    definition = read_tokenizer_definition(tokenizer)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        tokens_written = 0
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                token_ids, offsets = _get_encoder(definition).encode(
                    batch["text"][row_slice]
                )
                token_ids = np.insert(token_ids, offsets[1:], eos_id)
                offsets = offsets + np.arange(len(offsets))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice],
                        "part": np.full(len(offsets) - 1, partition_id, np.int32),
                        "start_in_part": tokens_written + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "token_ids": split_items(token_ids, offsets),
                    }
                )
                tokens_written += len(token_ids)

    spark = docs.sparkSession
    ship_library_to_workers(spark)
    # Sort before encoding, because computing the range partition boundaries evaluates the input a second time.
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    sorted_texts = sort_evenly(
        texts.withColumn("text_hash", F.xxhash64("text")),
        ["doc_id", "text_hash"],
        files,
    )
    writer = sorted_texts.mapInArrow(encode_partition, _TOKENS_SCHEMA).write.options(
        **_ORC_OPTIONS
    )
    writer.option("orc.stripe.size", stripe_bytes).orc(f"{folder}/tokens")

    file_stats = (
        _read_token_files(spark, f"{folder}/tokens")
        .groupBy("part", F.col("_metadata.file_name").alias("file"))
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            F.count("*").alias("n_documents"),
            F.sum("n_tokens").alias("n_tokens"),
        )
    )
    preceding_parts = Window.orderBy("part").rangeBetween(Window.unboundedPreceding, -1)
    part_start = F.zeroifnull(F.sum("n_tokens").over(preceding_parts))
    file_stats.withColumn("part_start", part_start).write.orc(f"{folder}/manifest")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read `doc_id`, `start`, `n_tokens` and `token_ids` from a store. `start` is the global token offset.

    Tasks read separate stripes, filters on `doc_id` are pushed down to the ORC indexes, and token ids are
    never shuffled.
    """
    return _with_global_offsets(
        _read_token_files(spark, f"{folder}/tokens"), _read_manifest(spark, folder)
    )


def read_range(
    spark: SparkSession, folder: str, first_id: int, last_id: int
) -> DataFrame:
    """Return the `read_tokens` rows from `first_id` to `last_id` inclusive, pruning files outside that range."""
    manifest = _read_manifest(spark, folder)
    overlapping = manifest.filter(
        (F.col("first_doc_id") <= last_id) & (F.col("last_doc_id") >= first_id)
    )
    files = [
        f"{folder}/tokens/{row.file}" for row in overlapping.select("file").collect()
    ]
    return _with_global_offsets(
        _read_token_files(spark, *files).filter(
            F.col("doc_id").between(first_id, last_id)
        ),
        manifest,
    )


def _with_global_offsets(tokens: DataFrame, manifest: DataFrame) -> DataFrame:
    # Safe to broadcast: 12 bytes per write task, regardless of the number of documents.
    part_offsets = F.broadcast(manifest.select("part", "part_start").distinct())
    start = F.col("part_start") + F.col("start_in_part")
    return tokens.join(part_offsets, "part").select(
        "doc_id", start.alias("start"), "n_tokens", "token_ids"
    )


def _read_token_files(spark: SparkSession, *paths: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).orc(list(paths))


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_MANIFEST_SCHEMA).orc(f"{folder}/manifest")


class _CachingEncoder:
    """Caches token ids by pre-token to avoid calling the tokenizers library for every occurrence."""

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        self._tokenize = tokenizer.model.tokenize
        added_tokens = tokenizer.get_added_tokens_decoder()
        self._special_ids = {
            token.content.encode(): token_id for token_id, token in added_tokens.items()
        }
        self._splitter = PreTokenizer(self._special_ids)
        self._piece_ids = PreTokenCache(self._encode_piece, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pre_tokens = self._splitter.split(texts)
        boundaries = np.flatnonzero(pre_tokens.is_cut)
        token_ids, offsets = self._piece_ids.concatenate(pre_tokens.data, boundaries)
        return token_ids, offsets[np.searchsorted(boundaries, pre_tokens.text_bounds)]

    def _encode_piece(self, pre_token: bytes) -> list[int]:
        if pre_token in self._special_ids:
            return [self._special_ids[pre_token]]
        return [token.id for token in self._tokenize(bytes_to_vocab_token(pre_token))]


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    return _CachingEncoder(definition)
