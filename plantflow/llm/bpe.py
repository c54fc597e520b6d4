"""Byte-pair encoding and decoding by forced-boundary splitting.

Two bytes that are not adjacent in any vocabulary token can never be merged, which forces a token
boundary between them. Texts are split at all such pairs and at the pre-tokenizer's boundaries. Each
distinct fragment is encoded once, independently of the others, and the token ids are concatenated.
"""

from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantflow.llm.batches import (
    convert_column,
    flatten_bytes,
    get_offsets,
    split_bytes,
    split_items,
)
from plantflow.llm.columns import pack_row, text_or_empty, unpack_row
from plantflow.llm.pieces import PreTokenCache, PreTokenizer
from plantflow.llm.vocabulary import Vocabulary, read_tokenizer_definition

_NO_TOKEN = -1


def encode(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add `token_ids`: the full `text` as the tokenizers library encodes it with the file at `tokenizer_path`.

    No tokens are added, truncated or padded; a special token in the text maps to its id. Null or
    empty text gives an empty array. Rows are encoded independently, with no deduplication or shuffle.
    An existing `token_ids` column is replaced, others are preserved, and empty input gives no rows.
    """
    definition = read_tokenizer_definition(tokenizer_path)

    def encode_batch(texts: pa.Array) -> pa.Array:
        return split_items(*_get_codec(definition).encode(texts))

    return docs.withColumn(
        "token_ids",
        convert_column(docs.sparkSession, text_or_empty(), encode_batch, "array<int>"),
    )


def decode(df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add `decoded`: the text decoded from `token_ids`, including special tokens.

    A null array decodes to an empty string, null or unknown ids are skipped, and invalid UTF-8 bytes
    become U+FFFD.
    """
    definition = read_tokenizer_definition(tokenizer_path)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        offsets = get_offsets(id_lists)
        return _get_codec(definition).decode(
            id_lists.flatten().fill_null(_NO_TOKEN).to_numpy(), offsets - offsets[0]
        )

    token_ids = F.coalesce("token_ids", F.array().cast("array<int>"))
    return df.withColumn(
        "decoded", convert_column(df.sparkSession, token_ids, decode_batch, "string")
    )


def encode_and_decode(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Encode and decode in one pass, adding `packed_ids` and the round-tripped text `decoded`.

    The ids are little-endian unsigned 32-bit integers, the layout that training data loaders memory-map.
    """
    definition = read_tokenizer_definition(tokenizer_path)

    def round_trip_batch(texts: pa.Array) -> pa.Array:
        codec = _get_codec(definition)
        ids, offsets = codec.encode(texts)
        packed_ids = split_bytes(ids.astype("<u4"), 4 * offsets).cast(pa.binary())
        return pa.StructArray.from_arrays(
            [packed_ids, codec.decode(ids, offsets)], ["ids", "text"]
        )

    round_trip_col = convert_column(
        docs.sparkSession,
        text_or_empty(),
        round_trip_batch,
        "struct<ids: binary, text: string>",
    )
    return unpack_row(
        pack_row(docs, both=round_trip_col),
        packed_ids=F.col("both.ids"),
        decoded=F.col("both.text"),
    )


class Codec:
    """Batch BPE encoder and decoder. Token ids are held in a flat array with per-text offsets."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._splitter = PreTokenizer(vocabulary.special_ids)
        self._fragment_ids = PreTokenCache(self._merge, np.int32)
        self._token_bytes = pa.array([*vocabulary.tokens, b""], pa.large_binary())
        self._is_forced = np.ones(256 * 256, bool)
        self._is_forced[
            [
                left << 8 | right
                for token in vocabulary.tokens
                for left, right in pairwise(token)
            ]
        ] = False

    def forced_cuts(self, data: bytes) -> np.ndarray:
        """Return a mask of the positions in `data` that no token can span, including both ends."""
        byte_values = np.frombuffer(data, np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._is_forced.take(
            byte_values[:-1].astype(np.uint16) << 8 | byte_values[1:]
        )
        return is_boundary

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode `texts` into a flat array of token ids and per-text offsets."""
        pre_tokens = self._splitter.split(texts)
        boundaries = np.flatnonzero(
            self.forced_cuts(pre_tokens.data) | pre_tokens.is_cut
        )
        ids, id_offsets = self._fragment_ids.concatenate(pre_tokens.data, boundaries)
        return ids, id_offsets[np.searchsorted(boundaries, pre_tokens.text_bounds)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode `ids` into one string for each pair of consecutive `offsets`."""
        empty_id = len(self._vocabulary.tokens)
        data, byte_offsets = flatten_bytes(
            self._token_bytes.take(
                np.where((ids < 0) | (ids > empty_id), empty_id, ids)
            )
        )
        spans = pairwise(byte_offsets[offsets].tolist())
        return pa.array(
            [data[start:end].decode(errors="replace") for start, end in spans],
            pa.string(),
        )

    def _merge(self, fragment: bytes) -> list[int]:
        """Apply BPE merges, lowest rank and leftmost first. The heap avoids quadratic time on long fragments."""
        if fragment in self._vocabulary.special_ids:
            return [self._vocabulary.special_ids[fragment]]
        get_merge = self._vocabulary.merges.get
        byte_ids = self._vocabulary.byte_ids
        # One sentinel covers both ends: it follows the last token and, at index -1, precedes the first.
        ids = [*(byte_ids[byte] for byte in fragment), _NO_TOKEN]
        prev_index = list(range(-1, len(fragment)))
        next_index = list(range(1, len(fragment) + 2))
        heap = [
            (merge, left)
            for left, pair in enumerate(pairwise(ids))
            if (merge := get_merge(pair))
        ]
        heapify(heap)
        while heap:
            merge, left = heappop(heap)
            right = next_index[left]
            if get_merge((ids[left], ids[right])) is not merge:
                continue
            ids[left], ids[right] = merge[1], _NO_TOKEN
            next_index[left] = next_index[right]
            prev_index[next_index[left]] = left
            if next_merge := get_merge((ids[left], ids[next_index[left]])):
                heappush(heap, (next_merge, left))
            if prev_merge := get_merge((ids[prev_index[left]], ids[left])):
                heappush(heap, (prev_merge, prev_index[left]))
        return [token_id for token_id in ids if token_id != _NO_TOKEN]


@lru_cache(maxsize=1)
def _get_codec(definition: str) -> Codec:
    return Codec(Vocabulary.parse(definition))
