"""Exact token counts for every prefix of a text, computed with dynamic programming.

Removing the last token from a BPE encoding leaves the encoding of the remaining text. The last token
of a prefix is therefore the unique token that ends there and can follow the last token of the
preceding prefix, and its count is that prefix's count plus one. Once the counts are stored, truncation
and token budget queries are array lookups that need no tokenizer.
"""

import math
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantflow.llm.batches import convert_column, split_items
from plantflow.llm.columns import pack_row, text_or_empty, unpack_row
from plantflow.llm.pieces import (
    PreTokenCache,
    PreTokens,
    PreTokenizer,
    is_utf8_start_byte,
)
from plantflow.llm.vocabulary import Vocabulary, read_tokenizer_definition

_SINGLE_BYTE = (-1, None, None)
_PAIR_CACHE_SIZE = 2**16


def count_prefix_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add `prefix_tokens` and `n_tokens`, matching the tokenizers library's counts for the `tokenizer` file.

    `prefix_tokens[i]` is the token count of the first i characters of `text` encoded in isolation,
    and `n_tokens` is the last element. Counts are not monotonic, since a longer text may have fewer
    tokens. A null or empty text yields `[0]`. Every row, including duplicates, is counted independently
    and in full. Other columns are preserved unless they use either name, and empty input returns no rows.
    """
    definition = read_tokenizer_definition(tokenizer)

    def count_batch(texts: pa.Array) -> pa.Array:
        return _get_prefix_counter(definition).count(texts)

    packed = pack_row(
        docs,
        prefix_tokens=convert_column(
            docs.sparkSession, text_or_empty(), count_batch, "array<int>"
        ),
    )
    return unpack_row(
        packed, "prefix_tokens", n_tokens=F.element_at("prefix_tokens", -1).cast("long")
    )


def tokens_in_prefix(num_chars: Column | int) -> Column:
    """Look up the token count of the first `num_chars` characters in `prefix_tokens`, clamping to the text length."""
    return F.get(
        "prefix_tokens",
        F.least(F.greatest(F.lit(num_chars), F.lit(0)), F.size("prefix_tokens") - 1),
    )


def longest_prefix_within(budget: Column | int) -> Column:
    """Use `prefix_tokens` to find the length in characters of the longest prefix with at most `budget` tokens.

    The length is 0 if `budget` is null or negative.
    """
    reversed_counts = F.reverse("prefix_tokens")
    allowed_counts = F.sequence(
        F.lit(0),
        F.least(F.greatest(F.lit(budget), F.lit(0)), F.array_max(reversed_counts)).cast(
            "int"
        ),
    )
    last_allowed_count = F.array_intersect(reversed_counts, allowed_counts)[0]
    return (
        F.size(reversed_counts) - F.array_position(reversed_counts, last_allowed_count)
    ).cast("int")


def truncate_to_budget(docs: DataFrame, budget: Column | int) -> DataFrame:
    """Truncate each `text` and its counts from `count_prefix_tokens` to the longest prefix within `budget`."""
    packed = pack_row(
        docs,
        text=F.col("text"),
        prefix_tokens=F.col("prefix_tokens"),
        kept=longest_prefix_within(budget),
    )
    prefix_length = F.col("kept")
    return unpack_row(
        packed,
        text=F.left("text", prefix_length),
        prefix_tokens=F.slice("prefix_tokens", 1, prefix_length + 1),
        n_tokens=tokens_in_prefix(prefix_length).cast("long"),
    )


class PrefixCounter:
    """Computes the token count of every prefix for a batch of texts."""

    def __init__(self, vocabulary: Vocabulary):
        self._special = vocabulary.special_ids
        self._ranks = {pair: rank for pair, (rank, _) in vocabulary.merges.items()}
        self._splitter = PreTokenizer(vocabulary.special_ids)
        self._piece_steps = PreTokenCache(self._steps, np.int16)
        # Map each token to the (rank, left, right) merge that actually produces it when its bytes are encoded.
        self._origins = dict.fromkeys(vocabulary.byte_ids, _SINGLE_BYTE)
        for (left, right), (rank, merged) in vocabulary.merges.items():
            if (
                left in self._origins
                and right in self._origins
                and self._stay_apart(left, right, rank)
            ):
                self._origins[merged] = (rank, left, right)
        self._ids = {
            vocabulary.tokens[token_id]: token_id for token_id in self._origins
        }
        self._can_follow = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def count(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's prefix token counts, indexed by prefix length in characters starting at 0."""
        pre_tokens = self._splitter.split(texts)
        running_counts = self._running_counts(pre_tokens)
        start_counts = running_counts[pre_tokens.text_bounds[:-1]]
        self._settle(pre_tokens, running_counts)

        char_ends = np.flatnonzero(
            is_utf8_start_byte(np.frombuffer(pre_tokens.data + b" ", np.uint8))
        )[1:]
        offsets = np.searchsorted(char_ends, pre_tokens.text_bounds, "right")
        counts = running_counts[char_ends] - np.repeat(start_counts, np.diff(offsets))
        return split_items(
            np.insert(counts, offsets[:-1], 0), offsets + np.arange(len(offsets))
        )

    def _running_counts(self, pre_tokens: PreTokens) -> np.ndarray:
        """Return the cumulative token count at each byte offset, including the partial pre-token that ends there."""
        deltas, _ = self._piece_steps.concatenate(
            pre_tokens.data, np.flatnonzero(pre_tokens.is_cut)
        )
        running_counts = np.zeros(len(deltas) + 1, np.int32)
        np.cumsum(deltas, dtype=np.int32, out=running_counts[1:])
        return running_counts

    def _settle(self, pre_tokens: PreTokens, running_counts: np.ndarray) -> None:
        """Recount prefixes that pre-tokenize differently from the full text. At most three pre-tokens are affected."""
        ends = pre_tokens.unsettled
        boundaries = np.flatnonzero(pre_tokens.is_cut)
        text_starts = pre_tokens.text_bounds[
            np.searchsorted(pre_tokens.text_bounds, ends) - 1
        ]
        starts = np.maximum(
            boundaries[np.maximum(np.searchsorted(boundaries, ends) - 3, 0)],
            text_starts,
        )
        suffixes = [
            pre_tokens.data[start:end]
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        suffix_pre_tokens = self._splitter.split(pa.array(suffixes, pa.large_binary()))
        running_counts[ends] = running_counts[starts] + np.diff(
            self._running_counts(suffix_pre_tokens)[suffix_pre_tokens.text_bounds]
        )

    def _steps(self, pre_token: bytes) -> list[int]:
        """Return the change in prefix token count for each successive byte of `pre_token`."""
        if pre_token in self._special:
            return [1] + [0] * (len(pre_token) - 1)
        get_token_id = self._ids.get
        can_follow = self._can_follow
        last_tokens, counts, start = [None], [0], 0
        for end in range(1, len(pre_token) + 1):
            # Exactly one start is valid. The new byte usually extends the previous token, so try that start first.
            for start in chain((start,), range(end - 1, -1, -1)):
                token_id = get_token_id(pre_token[start:end])
                if token_id is not None and (
                    start == 0 or can_follow(last_tokens[start], token_id)
                ):
                    break
            else:
                raise ValueError(
                    "the tokenizer lists a merge before the merges that form its halves"
                )
            last_tokens.append(token_id)
            counts.append(counts[start] + 1)
        return [current - previous for previous, current in pairwise(counts)]

    def _stay_apart(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Return True if no merge ranked below `rank_limit` crosses the boundary between two adjacent tokens.

        Undoes the merges at the boundary in reverse order, checking that the newly adjacent subtokens
        would not have been merged first. On equal ranks, the leftmost merge takes precedence.
        """
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_suffix = self._origins[left]
            right_rank, right_prefix, _ = self._origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_prefix is not None:
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False


@lru_cache(maxsize=1)
def _get_prefix_counter(definition: str) -> PrefixCounter:
    return PrefixCounter(Vocabulary.parse(definition))
