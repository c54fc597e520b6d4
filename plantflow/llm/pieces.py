"""Byte-level pre-tokenization, which splits texts before BPE merges are applied.

A pre-token is a special token, an English contraction, a run of whitespace, or a run of letters, of
digits or of other characters with at most one leading space. Tokens never cross pre-token boundaries.
"""

import re
import sys
from array import array
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from plantflow.llm.batches import flatten_bytes, get_offsets, split_bytes

_UNKNOWN, _LETTER, _DIGIT, _OTHER, _SPACE = range(5)
# Contraction suffixes (after the apostrophe) that form separate pre-tokens.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_MEMO_BYTES = 96 * 2**20
_MEMO_SLOTS = 2**22
_FREE = -1


@dataclass(frozen=True)
class PreTokens:
    """Concatenated texts in `data`, with the byte positions of their text and pre-token boundaries."""

    data: bytes
    text_bounds: np.ndarray
    is_cut: np.ndarray
    # Truncating a text at one of these offsets would change how its last pre-tokens are split.
    unsettled: np.ndarray


class PreTokenizer:
    """Splits batches of texts into pre-tokens using vectorized byte operations."""

    def __init__(self, special_tokens: Collection[bytes]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if special_tokens
            else None
        )
        self._kinds = np.full(sys.maxunicode + 1, _UNKNOWN, np.uint8)
        self._learn(range(128))

    def split(self, texts: pa.Array) -> PreTokens:
        """Split `texts` into pre-tokens. All values must be non-null, valid UTF-8."""
        data, text_offsets = flatten_bytes(texts)
        byte_values = np.frombuffer(data, np.uint8)
        special_spans = self._special_spans(data, text_offsets)
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[text_offsets] = is_hard_boundary[special_spans] = True

        char_classes = self._byte_kinds(byte_values)
        is_boundary = is_hard_boundary.copy()
        is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]
        unstable_offsets = [
            _split_whitespace(
                byte_values, char_classes == _SPACE, is_hard_boundary, is_boundary
            ),
            _split_contractions(byte_values, is_hard_boundary, is_boundary),
        ]
        for start, end in special_spans:
            is_boundary[start + 1 : end] = False
            unstable_offsets.append(
                start
                + 1
                + np.flatnonzero(is_utf8_start_byte(byte_values[start + 1 : end]))
            )
        return PreTokens(
            data, text_offsets, is_boundary, np.concatenate(unstable_offsets)
        )

    def _special_spans(self, data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        text_spans = pairwise(text_offsets.tolist()) if self._special else ()
        spans = [
            match.span()
            for start, end in text_spans
            for match in self._special.finditer(data, start, end)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _byte_kinds(self, byte_values: np.ndarray) -> np.ndarray:
        """Return the class of the character that each byte belongs to."""
        char_classes = self._kinds.take(byte_values)
        non_ascii = np.flatnonzero(byte_values >= 128)
        code_points = np.frombuffer(
            byte_values[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        self._learn(
            np.unique(code_points[self._kinds[code_points] == _UNKNOWN]).tolist()
        )
        char_classes[non_ascii] = self._kinds[code_points][
            np.cumsum(is_utf8_start_byte(byte_values[non_ascii])) - 1
        ]
        return char_classes

    def _learn(self, code_points: Iterable[int]) -> None:
        """Classify and cache code points using `tokenizers`, since its Unicode version may differ from Python's."""
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code_point in code_points:
            probes = ((_LETTER, "a"), (_DIGIT, "1"), (_OTHER, "!"))
            self._kinds[code_point] = next(
                (
                    char_class
                    for char_class, probe in probes
                    if len(pre_tokenize(probe + chr(code_point))) == 1
                ),
                _SPACE,
            )


class PreTokenCache:
    """Memoizes a function from byte strings to integer lists, resetting when it runs out of capacity.

    Entries are stored in flat buffers and looked up in batches, so only cache misses become Python objects.
    """

    def __init__(self, compute: Callable[[bytes], list[int]], kind: type[np.integer]):
        self._compute = compute
        self._kind = np.dtype(kind)
        self._start_afresh(_MEMO_SLOTS)

    def concatenate(
        self, data: bytes, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split `data` at `offsets` and return the segments' concatenated results and the corresponding result offsets."""
        segments = split_bytes(data, offsets).dictionary_encode()
        unique_keys = segments.dictionary
        self._make_room(len(unique_keys))
        slots = self._find(unique_keys)
        entry_indices = self._entries[slots]
        misses = np.flatnonzero(entry_indices == _FREE)
        entry_indices[misses] = self._learn(unique_keys.take(misses), slots[misses])
        result_bytes, byte_offsets = flatten_bytes(
            self._results.take(entry_indices).take(segments.indices)
        )
        return (
            np.frombuffer(result_bytes, self._kind),
            byte_offsets // self._kind.itemsize,
        )

    def _start_afresh(self, num_slots: int) -> None:
        self._stretches, self._results = _ByteStringBuffer(), _ByteStringBuffer()
        self._entries = np.full(num_slots, _FREE, np.int32)

    def _make_room(self, count: int) -> None:
        """Reset the cache if it exceeds its memory limit or `count` more entries would fill over half the slots.

        Limiting the load factor keeps probe sequences short.
        """
        used_bytes = (
            self._entries.nbytes + self._stretches.nbytes + self._results.nbytes
        )
        if used_bytes > _MEMO_BYTES or 2 * (len(self._stretches) + count) > len(
            self._entries
        ):
            self._start_afresh(max(_MEMO_SLOTS, 2 * count))

    def _find(self, keys: pa.Array) -> np.ndarray:
        """Return the first matching or free slot for each key, using linear probing."""
        slots = _hashes(keys) % len(self._entries)
        pending = np.arange(len(keys))
        while len(pending := pending[self._entries[slots[pending]] != _FREE]):
            stored_keys = self._stretches.take(self._entries[slots[pending]])
            pending = pending[
                pc.not_equal(stored_keys, keys.take(pending)).to_numpy(
                    zero_copy_only=False
                )
            ]
            slots[pending] = (slots[pending] + 1) % len(self._entries)
        return slots

    def _learn(self, keys: pa.Array, slots: np.ndarray) -> np.ndarray:
        """Compute and cache results for new keys whose probes ended at `slots`, and return their entry indices."""
        results = list(map(self._compute, keys.to_numpy(zero_copy_only=False)))
        result_array = pa.array(results, pa.large_list(pa.from_numpy_dtype(self._kind)))
        pending = np.arange(len(keys))
        entry_indices = len(self._stretches) + pending
        self._stretches.extend(keys)
        self._results.extend(
            split_bytes(
                result_array.values.to_numpy(),
                get_offsets(result_array) * self._kind.itemsize,
            )
        )
        while len(pending):
            # When keys collide on a slot, one is inserted and the others probe again.
            self._entries[slots] = entry_indices[pending]
            pending = pending[self._entries[slots] != entry_indices[pending]]
            slots = self._find(keys.take(pending))
        return entry_indices


class _ByteStringBuffer:
    """An append-only list of byte strings stored in a contiguous buffer."""

    def __init__(self):
        self._data = bytearray()
        self._bounds = array("q", [0])

    def __len__(self) -> int:
        return len(self._bounds) - 1

    @property
    def nbytes(self) -> int:
        return len(self._data) + len(self._bounds) * self._bounds.itemsize

    def extend(self, values: pa.Array) -> None:
        data, offsets = flatten_bytes(values)
        self._bounds.frombytes((len(self._data) + offsets[1:]).tobytes())
        self._data += data

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).take(
            indices
        )


def is_utf8_start_byte(byte_values: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return (byte_values & 0xC0) != 0x80


def _hashes(keys: pa.Array) -> np.ndarray:
    """Compute a 32-bit hash of each key from the sum of its bytes, using a fixed random weight per position."""
    data, offsets = flatten_bytes(keys)
    lengths = np.diff(offsets)
    weights = np.random.PCG64(0).random_raw(lengths.max(initial=0))
    terms = weights.take(np.arange(len(data)) - np.repeat(offsets[:-1], lengths))
    terms *= np.frombuffer(data, np.uint8) + np.uint16(1)
    return (np.add.reduceat(terms, offsets[:-1]) >> 32).astype(np.int64)


def _split_whitespace(
    byte_values: np.ndarray,
    is_space: np.ndarray,
    is_hard_boundary: np.ndarray,
    is_boundary: np.ndarray,
) -> np.ndarray:
    """Split the last character off each whitespace run before a word, attaching it to the word if it is a space.

    Updates `is_boundary` in place and returns the end offsets of the runs that were split.
    """
    run_ends = (
        np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_hard_boundary[1:-1]) + 1
    )
    last_char_starts = run_ends - 1
    while (is_continuation := ~is_utf8_start_byte(byte_values[last_char_starts])).any():
        last_char_starts -= is_continuation
    is_new_boundary = ~is_boundary[last_char_starts]
    is_boundary[last_char_starts] = True
    is_boundary[run_ends] = byte_values[last_char_starts] != ord(" ")
    return run_ends[is_new_boundary]


def _split_contractions(
    byte_values: np.ndarray, is_hard_boundary: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    """Make each contraction a separate pre-token if its apostrophe is at a pre-token boundary.

    Updates `is_boundary` in place and returns the offset just past the first letter of each suffix.
    """
    apostrophes = np.flatnonzero((byte_values == ord("'")) & is_boundary[:-1])
    unstable_offsets = []
    for suffix in _CONTRACTIONS:
        starts = apostrophes
        for offset, letter in enumerate(suffix, 1):
            starts = starts[~is_hard_boundary[starts + offset]]
            starts = starts[byte_values[starts + offset] == letter]
        is_boundary[starts + 1] = False
        is_boundary[starts + 1 + len(suffix)] = True
        unstable_offsets.append(starts + 2)
    return np.concatenate(unstable_offsets)
