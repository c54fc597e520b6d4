"""Keyed, format-preserving permutations of integer ranges and strings."""

import hashlib
import hmac
import math
from collections.abc import Iterable, Sequence
from typing import TypeVar

Symbol = TypeVar("Symbol")

_ROUNDS = 10


class FeistelCipher:
    """A Feistel network over the smallest square domain covering the range, with cycle walking to stay in range."""

    def __init__(self, key: bytes):
        if not key:
            raise ValueError("the key is empty")
        self._key = key

    def permute(self, value: int, domain_size: int, tweak: str) -> int:
        """Permute `value` within `range(domain_size)`. Each domain size and tweak selects its own permutation.

        The network defines a secret cyclic order of the range and each value maps to its successor,
        so there are no fixed points unless the domain has only one value.
        """
        derived_key = hmac.digest(
            self._key, f"{tweak}:{domain_size:x}".encode(), "sha256"
        )
        position = _cycle_walk(derived_key, value, domain_size, range(_ROUNDS), 1)
        return _cycle_walk(
            derived_key,
            (position + 1) % domain_size,
            domain_size,
            range(_ROUNDS - 1, -1, -1),
            -1,
        )

    def permute_symbols(
        self,
        symbols: Sequence[Symbol],
        alphabets: Sequence[Sequence[Symbol]],
        tweak: str,
    ) -> list[Symbol]:
        """Encrypt `symbols`, preserving each position's alphabet. Every output symbol depends on the whole input."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.permute(value, math.prod(map(len, alphabets)), tweak)
        output_symbols = []
        for alphabet in reversed(alphabets):
            value, index = divmod(value, len(alphabet))
            output_symbols.append(alphabet[index])
        return output_symbols[::-1]


def _cycle_walk(
    derived_key: bytes, value: int, domain_size: int, rounds: Iterable[int], sign: int
) -> int:
    modulus = math.isqrt(domain_size - 1) + 1
    byte_width = modulus.bit_length() // 8 + 1
    while True:
        halves = list(divmod(value, modulus))
        for round_index in rounds:
            message = (
                derived_key
                + bytes([round_index])
                + halves[1 - round_index % 2].to_bytes(byte_width)
            )
            round_output = int.from_bytes(
                hashlib.shake_256(message).digest(byte_width + 16)
            )
            halves[round_index % 2] = (
                halves[round_index % 2] + sign * round_output
            ) % modulus
        value = halves[0] * modulus + halves[1]
        if value < domain_size:
            return value
