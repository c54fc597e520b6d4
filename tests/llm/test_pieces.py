from itertools import accumulate

import numpy as np
import pytest

from plantflow.llm import pieces
from plantflow.llm.pieces import PreTokenCache


def recording_memo() -> tuple[PreTokenCache, list[bytes]]:
    """Return a cache that maps each pre-token to its odd-valued bytes, and a list that records cache misses."""
    cache_misses = []

    def extract_odd_bytes(pre_token: bytes) -> list[int]:
        cache_misses.append(pre_token)
        return [byte for byte in pre_token if byte % 2]

    return PreTokenCache(extract_odd_bytes, np.int16), cache_misses


def assert_maps(cache: PreTokenCache, pre_tokens: list[bytes]) -> None:
    data = b"".join(pre_tokens)
    input_offsets = np.array(list(accumulate(map(len, pre_tokens), initial=0)))
    byte_values = np.frombuffer(data, np.uint8)
    odd_byte_indices = np.flatnonzero(byte_values % 2)
    output_values, output_offsets = cache.concatenate(data, input_offsets)
    assert np.array_equal(
        output_values, byte_values[odd_byte_indices]
    ) and np.array_equal(
        output_offsets, np.searchsorted(odd_byte_indices, input_offsets)
    )


def test_million_distinct_words_are_each_computed_once():
    cache, cache_misses = recording_memo()
    words = [b" %d" % i for i in range(10**6)]
    for start in 2 * list(range(0, len(words), 100_000)):
        assert_maps(cache, words[start : start + 100_000])
    assert len(cache_misses) == len(words)


def test_cache_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        pieces,
        "_hashes",
        lambda pre_tokens: np.full(len(pre_tokens), pieces._MEMO_SLOTS - 1),
    )
    cache, cache_misses = recording_memo()
    pre_tokens = [
        b"a",
        b"a\0",
        b"\0",
        b"\0\0",
        b"b",
        b"ac",
        b"ca",
        b"\xff",
        b"a" * 5000,
        b"a" * 4999 + b"c",
    ]
    for batch in ([], 2 * pre_tokens[:4], pre_tokens[::-1], [], pre_tokens):
        assert_maps(cache, batch)
    assert sorted(cache_misses) == sorted(pre_tokens)


def test_distinguishes_pre_tokens_differing_only_in_length_or_one_byte():
    cache, cache_misses = recording_memo()
    pre_tokens = [bytes(length) for length in range(1, 20)]
    pre_tokens += [
        bytes(prefix_len) + b"\x81" + bytes(suffix_len)
        for prefix_len in range(20)
        for suffix_len in range(20)
    ]
    for pre_token in pre_tokens:
        assert_maps(cache, [pre_token])
    assert_maps(cache, pre_tokens[::-1])
    assert cache_misses == pre_tokens


@pytest.mark.parametrize(
    ("limit", "value"),
    [("_MEMO_BYTES", 1000), ("_MEMO_SLOTS", 64), ("_MEMO_SLOTS", 512)],
)
def test_batch_exceeding_cache_capacity_is_mapped_then_evicted(
    monkeypatch, limit, value
):
    monkeypatch.setattr(pieces, limit, value)
    cache, cache_misses = recording_memo()
    words = [b" %d" % i for i in range(300)]
    assert_maps(cache, 2 * words)
    assert_maps(cache, words)
    assert cache_misses == 2 * words
