import hashlib
import os
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from plantflow.llm import bpe, pieces
from plantflow.llm.batches import split_items
from plantflow.llm.queries import encoded_documents
from plantflow.llm.vocabulary import Vocabulary, read_tokenizer_definition
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    reference_token_ids,
    library_tokenizer,
    generate_prose,
    stored_rows,
    edge_case_texts,
    with_clashing_columns,
)
from tests.support import assert_same_rows, physical_plan, create_dataframe


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.parse(read_tokenizer_definition())


def test_token_ids_match_reference_and_round_trip(spark):
    texts = [
        None,
        "",
        *edge_case_texts(3000),
        "a" * 100_000,
        "-" * 5000 + " " * 300,
        generate_prose(1, 200_000),
        "",
    ]
    decoded_df = bpe.decode(bpe.encode(documents(spark, texts)))
    assert collect_by_doc_id(decoded_df, "token_ids", "decoded") == [
        (reference_token_ids(text), text or "") for text in texts
    ]


def test_forced_cuts_align_with_token_boundaries(vocabulary):
    codec = bpe.Codec(vocabulary)
    assert np.flatnonzero(codec.forced_cuts(b"the cat qzx")).tolist() == [
        0,
        3,
        7,
        9,
        11,
    ]
    for text in edge_case_texts(500):
        token_boundaries = accumulate(
            (
                len(vocabulary.tokens[token_id])
                for token_id in reference_token_ids(text)
            ),
            initial=0,
        )
        assert set(np.flatnonzero(codec.forced_cuts(text.encode()))) <= set(
            token_boundaries
        )


def test_full_cache_resets_without_changing_results(vocabulary, monkeypatch):
    monkeypatch.setattr(pieces, "_MEMO_BYTES", 1000)
    codec = bpe.Codec(vocabulary)
    for text in (generate_prose(1), generate_prose(2), generate_prose(1)):
        assert split_items(*codec.encode(pa.array([text]))).to_pylist() == [
            reference_token_ids(text)
        ]


def test_decode_matches_reference_for_edge_case_ids(spark):
    partial_char_ids = reference_token_ids("😀")[:1]
    id_lists = [
        None,
        [],
        [50256, 15496],
        partial_char_ids,
        [15496, 10**6],
        [None, -4, 15496],
    ]
    decoded_df = bpe.decode(
        create_dataframe(
            spark, "doc_id long, token_ids array<int>", enumerate(id_lists)
        )
    )
    valid_id_lists = (
        [token_id for token_id in ids or () if token_id is not None and token_id >= 0]
        for ids in id_lists
    )
    assert collect_by_doc_id(decoded_df, "decoded") == [
        library_tokenizer().decode(ids, skip_special_tokens=False)
        for ids in valid_id_lists
    ]


def test_handles_null_ids_duplicates_column_collisions_and_invalid_utf8(spark):
    binary_df = create_dataframe(
        spark,
        "doc_id long, text binary",
        [(None, b"Hello"), (None, b"Hello"), (1, b"\xff")],
    )
    docs_df = with_clashing_columns(
        binary_df.selectExpr("doc_id", "string(text) AS text"), "both", "Decoded"
    )
    result_df = bpe.encode_and_decode(docs_df)
    assert result_df.columns == [
        "doc_id",
        "text",
        "both",
        "decoded",
        "_row",
        "_salt",
        "a.b `c`",
        "packed_ids",
    ]
    assert_same_rows(
        result_df.select("doc_id", "both", "decoded"),
        [(None, "mine", "Hello")] * 2 + [(1, "mine", "�")],
    )


def test_empty_input_returns_no_rows(spark):
    assert bpe.decode(bpe.encode(documents(spark, []))).collect() == []


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(
            documents(spark, ["a"]),
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        )


def test_sample_corpus_digests_are_computed_in_one_pass_without_shuffle(
    spark, small_folder
):
    def build_expected_row(row):
        ids = reference_token_ids(row["text"])
        payloads = (np.array(ids, "<u4").tobytes(), row["text"].encode())
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    digests_df = encoded_documents(spark, small_folder)
    assert physical_plan(digests_df).count(
        ") ArrowEvalPython"
    ) == 1 and "Exchange" not in physical_plan(digests_df)
    assert_same_rows(digests_df, map(build_expected_row, stored_rows(small_folder)))
