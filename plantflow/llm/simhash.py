"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

If two fingerprints differ in at most d bits and are split into blocks, at most d of those blocks
differ. Distinct fingerprints are therefore bucketed on every combination of blocks that could match,
and the Hamming distance is only verified within a bucket. Oversized buckets are split recursively on
their remaining bits in the same way, which bounds the work per task without missing any edges.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from plantflow.llm.batches import (
    convert_column,
    get_offsets,
    ship_library_to_workers,
    iter_slices,
)
from plantflow.llm.columns import pack_row, text_or_empty, unpack_row
from plantflow.llm.components import connected_components
from plantflow.operators.frames import union_all
from plantflow.operators.joins import lookup_join
from plantflow.storage.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_FINGERPRINT_BITS = 64
_SEED = 42
# With three shared blocks, a distance of 3 gives bucket keys of about 32 bits, enough for billions of documents.
_SHARED_BLOCKS = 3
_BUCKET_SIZE = 4096
_LINK_BATCH_SIZE = 2**15


def add_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a 64-bit SimHash `fingerprint`, where each bit is set if over half of the shingle hashes set it.

    Shingles are the word n-grams of size `shingle_words` over the full `text`, ASCII-lowercased and hashed
    with XXH64. A shorter text forms a single shingle, and a null or blank text gets fingerprint zero.
    """
    return docs.withColumn("fingerprint", _fingerprint_column(docs, shingle_words))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the `doc_id`, `fingerprint` and `component_id` of every row.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. `component_id` is the
    smallest `doc_id` in the row's connected component, and is null only if all of its ids are null. Null
    and blank texts share one group. Texts are not truncated, duplicate rows each get a result, other columns
    are ignored, and empty input returns no rows. The text is never shuffled.
    """
    members = _assign_groups(docs, shingle_words, max_distance)
    return members.select(
        "identity.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from `near_duplicate_groups`, choosing the smallest `doc_id` (nulls last)."""
    members = _assign_groups(docs, shingle_words, max_distance)
    join_keys = {
        "id_hash": F.xxhash64("identity.doc_id"),
        "text_hash": F.col("identity.text_hash"),
    }
    canonical_keys = (
        members.filter("identity = first")
        .withColumns(join_keys)
        .select(*join_keys)
        .distinct()
    )
    packed = pack_row(docs, identity=_document_key()).withColumns(join_keys)
    # Spark also applies this window limit before the shuffle, so heavily duplicated rows do not cause skew.
    row_number = F.row_number().over(Window.partitionBy(*join_keys).orderBy("identity"))
    deduplicated = packed.withColumn("repetition", row_number).filter("repetition = 1")
    return unpack_row(deduplicated.join(canonical_keys, list(join_keys)))


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = _BUCKET_SIZE,
) -> DataFrame:
    """Return edges between distinct fingerprints that form the same components as all pairs within `max_distance`.

    Each bucket emits at most one edge per member rather than every pair. No task processes a bucket
    larger than `max(bucket_size, 2 ** max_distance)`.
    """
    if not 0 <= max_distance <= _FINGERPRINT_BITS - _SHARED_BLOCKS:
        raise ValueError(
            f"a distance of {max_distance} bits cannot be searched by blocks"
        )
    ship_library_to_workers(fingerprints.sparkSession)
    bucket_keys = ["mask", "key"]
    is_oversized = F.col("count") > max(bucket_size, 2**max_distance)
    pending, masks, shared_blocks = (
        fingerprints.select("fingerprint", F.lit(0).cast("long").alias("mask")),
        [0],
        _SHARED_BLOCKS,
    )
    edges = []
    while masks:
        bucketed = _explode_into_buckets(
            pending,
            {mask: _expand_mask(mask, max_distance, shared_blocks) for mask in masks},
        )
        bucket_counts = materialize(
            bucketed.groupBy(bucket_keys).count().filter("count > 1")
        )
        candidates = materialize(lookup_join(bucketed, bucket_counts, bucket_keys))
        buckets = (
            candidates.filter(~is_oversized)
            .groupBy(bucket_keys)
            .agg(F.collect_list("fingerprint").alias("all"))
        )
        edges.append(
            buckets.select("all").mapInArrow(
                partial(_verify_candidates, max_distance=max_distance), "a long, b long"
            )
        )

        # Safe to collect: the possible masks depend only on the parameters, not on the data size.
        masks = [
            row.mask
            for row in bucket_counts.filter(is_oversized)
            .select("mask")
            .distinct()
            .collect()
        ]
        pending, shared_blocks = candidates.filter(is_oversized), 1
    return union_all(edges)


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's `identity` and `fingerprint`, with the smallest identity in its group as `first`."""
    doc_fingerprints = materialize(
        docs.select(
            _document_key().alias("identity"), _fingerprint_column(docs, shingle_words)
        )
    )
    fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("identity").alias("first"))
    )
    roots = connected_components(
        find_near_duplicate_edges(fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    root_or_self = F.coalesce("root", "fingerprint")
    with_roots = materialize(
        fingerprints.join(roots, "fingerprint", "left").withColumn("root", root_or_self)
    )
    canonical_ids = with_roots.groupBy("root").agg(F.min("first").alias("first"))
    return lookup_join(
        doc_fingerprints,
        lookup_join(with_roots.drop("first"), canonical_ids, ["root"]).drop("root"),
        ["fingerprint"],
    )


def _document_key() -> Column:
    """Build a key that sorts by id (nulls last) and distinguishes different texts with the same id."""
    return F.struct(
        F.isnull("doc_id").alias("has_no_id"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def _fingerprint_column(docs: DataFrame, shingle_words: int) -> Column:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text, shingle_words) for text in texts.to_pylist()],
            pa.int64(),
        )

    return convert_column(
        docs.sparkSession, text_or_empty().cast("binary"), compute_fingerprints, "long"
    ).alias("fingerprint")


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.int32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def _expand_mask(mask: int, max_distance: int, shared_blocks: int) -> list[int]:
    """Split the bits outside `mask` into blocks and extend it with every combination of `shared_blocks` of them."""
    free_bits = [1 << bit for bit in range(_FINGERPRINT_BITS) if not mask >> bit & 1]
    num_blocks = max_distance + shared_blocks
    blocks = [
        sum(
            free_bits[
                len(free_bits)
                * i
                // num_blocks : len(free_bits)
                * (i + 1)
                // num_blocks
            ]
        )
        for i in range(num_blocks)
    ]
    return [
        _to_signed_long(mask | sum(combination))
        for combination in combinations(blocks, shared_blocks)
    ]


def _to_signed_long(bits: int) -> int:
    return (bits + 2 ** (_FINGERPRINT_BITS - 1)) % 2**_FINGERPRINT_BITS - 2 ** (
        _FINGERPRINT_BITS - 1
    )


def _explode_into_buckets(
    df: DataFrame, expanded_masks: dict[int, list[int]]
) -> DataFrame:
    """Explode each fingerprint into one row per expansion of its mask, with the masked bits as `key`."""
    cases = (
        f"WHEN {mask}L THEN array({', '.join(f'{expanded}L' for expanded in masks)})"
        for mask, masks in expanded_masks.items()
    )
    exploded = df.select(
        "fingerprint",
        F.explode(F.expr(f"CASE mask {' '.join(cases)} END")).alias("mask"),
    )
    # Deduplicate, since different masks can expand to the same mask.
    exploded = exploded.distinct() if len(expanded_masks) > 1 else exploded
    return exploded.withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs in each bucket and emit an edge from each fingerprint to the smallest one connected to it."""
    for batch in batches:
        for row_slice in iter_slices(batch["all"], _LINK_BATCH_SIZE):
            buckets = batch["all"][row_slice]
            members = buckets.flatten().to_numpy()
            offsets = get_offsets(buckets)
            bucket_ends = np.repeat(offsets[1:] - offsets[0], np.diff(offsets))
            fingerprints, node_ids = np.unique(members, return_inverse=True)
            roots = np.arange(len(fingerprints))
            left = np.arange(len(members))
            gap = 1
            while len(left := left[left + gap < bucket_ends[left]]):
                matches = left[
                    np.bitwise_count(
                        (members[left] ^ members[left + gap]).view(np.uint64)
                    )
                    <= max_distance
                ]
                roots = _union_sets(roots, node_ids[matches], node_ids[matches + gap])
                gap += 1
            non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
            yield pa.record_batch(
                {"a": fingerprints[non_roots], "b": fingerprints[roots[non_roots]]}
            )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each `left`/`right` pair (union-find) and return the smallest node in each node's set."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
