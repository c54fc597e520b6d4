"""Format-preserving pseudonymization of personally identifiable information (PII).

Each valid value is replaced using a keyed permutation of the valid values of its format. The mapping is
deterministic and one-to-one, which preserves referential integrity across documents without a lookup
table or a shuffle. See `pii_formats` for the supported formats.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from plantflow.llm.batches import convert_column
from plantflow.llm.columns import pack_row, text_or_empty, unpack_row
from plantflow.llm.feistel import FeistelCipher
from plantflow.llm.pii_formats import PII_FORMATS

# Every supported format contains a match for this pattern, so lines without one can be skipped.
_PII_PREFILTER = re.compile(r"[0-9@=:_-]|AKIA")
_MASK_CHAR = "\0"
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
_RESULT_TYPE = pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Pseudonymize PII in `text` and add `pii_spans` with the `kind`, `start` and `end` of each pseudonym.

    Covers card, IBAN, social security and phone numbers, IP and MAC addresses, dates, email addresses and
    credentials. Values that fail checksum, range or date validation are left unchanged. Spans are zero-based,
    end-exclusive character offsets into the output text. Texts without PII, including null and empty ones,
    are unchanged and have no spans. Each row, including duplicates, is processed in full and independently.
    Other columns are preserved, but an existing `pii_spans` is overwritten. Empty input returns no rows.

    Anyone with `key` can reverse the pseudonymization, so treat it as being as sensitive as the data.
    """
    cipher = FeistelCipher(key)

    def pseudonymize_batch(texts: pa.Array) -> pa.Array:
        results = (pseudonymize_text(text, cipher) for text in texts.to_pylist())
        # Return null for unchanged texts to avoid serializing them back to the JVM.
        return pa.array(
            [(text if spans else None, spans) for text, spans in results], _RESULT_TYPE
        )

    result = convert_column(
        docs.sparkSession,
        text_or_empty(),
        pseudonymize_batch,
        from_arrow_type(_RESULT_TYPE).simpleString(),
    )
    packed = pack_row(docs, original=F.col("text"), result=result)
    return unpack_row(
        packed,
        text=F.coalesce("result.text", "original"),
        pii_spans=F.col("result.spans"),
    )


def pseudonymize_text(
    text: str, cipher: FeistelCipher
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the pseudonymized text and the `(kind, start, end)` span of each pseudonym in it."""
    parts, spans = [], []
    input_pos = output_pos = line_start = 0
    for line in text.split("\n"):
        for start, end, kind, pseudonym in (
            _find_replacements(line, cipher) if _PII_PREFILTER.search(line) else ()
        ):
            parts += [text[input_pos : line_start + start], pseudonym]
            output_pos += len(parts[-2]) + len(pseudonym)
            spans.append((kind, output_pos - len(pseudonym), output_pos))
            input_pos = line_start + end
        line_start += len(line) + 1
    return "".join([*parts, text[input_pos:]]), spans


def _find_replacements(
    line: str, cipher: FeistelCipher
) -> list[tuple[int, int, str, str]]:
    """Return `(start, end, kind, pseudonym)` for each valid PII value in `line`, sorted by position."""
    replacements = []
    for pii_format in PII_FORMATS:
        masked_parts, input_pos, search_pos = [], 0, 0
        while match := pii_format.pattern.search(line, search_pos):
            search_pos = match.start() + 1
            for candidate in _iter_candidate_matches(match):
                if (pseudonym := pii_format.replace(candidate, cipher)) is not None:
                    start, search_pos = candidate.span("value")
                    replacements.append((start, search_pos, pii_format.kind, pseudonym))
                    masked_parts += [
                        line[input_pos:start],
                        _MASK_CHAR * (search_pos - start),
                    ]
                    input_pos = search_pos
                    break
        line = "".join([*masked_parts, line[input_pos:]])
    return sorted(replacements)


def _iter_candidate_matches(match: re.Match | None) -> Iterator[re.Match]:
    """Yield `match`, then progressively shorter ones, since matching a space-separated value can capture the next word."""
    while match:
        yield match
        match = match.re.match(
            match.string, match.start(), match.start() + match[0].rfind(" ")
        )
