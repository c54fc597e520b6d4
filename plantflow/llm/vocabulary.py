"""Load the vocabulary and merges of a byte-level BPE tokenizer from the tokenizers library's JSON format."""

import codecs
import json
import os
from dataclasses import dataclass
from pathlib import Path

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Cap the size, since the definition is serialized into the task closure and sent to every executor.
_MAX_DEFINITION_BYTES = 64 * 2**20
# Bytes that map to their own code point in a vocabulary file. The rest map to code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_NON_PRINTABLE_BYTES = tuple(
    byte for byte in range(256) if byte not in _PRINTABLE_BYTES
)
_BYTE_TO_CODE_POINT = {byte: byte for byte in _PRINTABLE_BYTES} | {
    byte: 256 + n for n, byte in enumerate(_NON_PRINTABLE_BYTES)
}
_ALPHABET = "".join(chr(_BYTE_TO_CODE_POINT[byte]) for byte in range(256))


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary. `tokens` is indexed by id, and `merges` maps id pairs to (rank, merged id) in rank order."""

    tokens: list[bytes]
    byte_ids: list[int]
    merges: dict[tuple[int, int], tuple[int, int]]
    special_ids: dict[bytes, int]

    @classmethod
    def parse(cls, definition: str) -> "Vocabulary":
        """Parse the JSON contents of a tokenizer file."""
        config = json.loads(definition)
        token_to_id = config["model"]["vocab"]
        code_point_to_byte = {
            code_point: byte for byte, code_point in _BYTE_TO_CODE_POINT.items()
        }

        special_ids = {
            added_token["content"].encode(): added_token["id"]
            for added_token in config["added_tokens"]
        }
        id_to_token = {token_id: token for token, token_id in special_ids.items()}
        for token, token_id in token_to_id.items():
            if token_id not in id_to_token:
                id_to_token[token_id] = token.translate(code_point_to_byte).encode(
                    "latin-1"
                )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        return cls(
            tokens=[
                id_to_token.get(token_id, b"")
                for token_id in range(max(id_to_token) + 1)
            ],
            byte_ids=[
                token_to_id[chr(_BYTE_TO_CODE_POINT[byte])] for byte in range(256)
            ],
            merges={
                (token_to_id[left], token_to_id[right]): (
                    rank,
                    token_to_id[left + right],
                )
                for rank, (left, right) in enumerate(pairs)
            },
            special_ids=special_ids,
        )


def read_tokenizer_definition(path: str | None = None) -> str:
    """Return the contents of a tokenizer file, defaulting to `$TOKENIZER_DIR/byte_bpe_50k.json`.

    The file only needs to exist on the submitting machine. Raises `ValueError` unless it defines a plain
    byte-level BPE tokenizer, because any other kind would silently produce different ids here.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    if file.stat().st_size > _MAX_DEFINITION_BYTES:
        raise ValueError(f"{file} is too large to send to every executor")
    definition = file.read_text(encoding="utf-8")
    if not _is_plain_byte_level(json.loads(definition)):
        raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
    return definition


def bytes_to_vocab_token(token: bytes) -> str:
    """Convert token bytes to their string representation in a vocabulary file."""
    return codecs.charmap_decode(token, "strict", _ALPHABET)[0]


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            added_token.get(name)
            for added_token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    )
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )
