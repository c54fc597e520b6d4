"""Corpus pipeline tests. The documents, email address and key are synthetic."""

import pytest

import corpus_pipeline
from plantflow.llm.feistel import FeistelCipher
from plantflow.llm.pii import pseudonymize_text
from plantflow.llm.queries import PSEUDONYM_KEY_CONF
from plantflow.session import session_settings
from plantflow.storage.scratch import materialize
from tests.llm.corpus import reference_token_ids, generate_prose, with_clashing_columns
from tests.support import assert_same_rows, create_dataframe, values

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
KEY = "made-up key"


@pytest.fixture(autouse=True)
def keyed(spark):
    with session_settings(spark, {PSEUDONYM_KEY_CONF: KEY}):
        yield


def test_each_stage_applies_its_transformation(spark):
    long_text = generate_prose(1, 3000)
    pii_text = f"Write to ann@example.com soon. {generate_prose(2, 996)}"
    texts = {
        1: f"Home | News | Sport\n{long_text}",
        2: f"{long_text} End.",
        3: pii_text,
        4: "Too short.",
        5: None,
        6: "",
    }
    rows = [
        (doc_id, text, None, None if doc_id < 3 else "letters", None)
        for doc_id, text in texts.items()
    ]
    docs_df = with_clashing_columns(
        create_dataframe(spark, DOCUMENTS_SCHEMA, rows + rows[2:3]),
        "kept",
        "pii_spans",
        "size",
        "copies",
    )

    stage_dfs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], "")))
    _, cleaned_df, deduplicated_df, pseudonymized_df, mixed_df, encoded_df = stage_dfs
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    assert values(cleaned_df, "doc_id") == [1, 2, 3, 3] and values(
        deduplicated_df, "doc_id"
    ) == [1, 3]

    pseudonymized_text, _ = pseudonymize_text(pii_text, FeistelCipher(KEY.encode()))
    assert_same_rows(
        pseudonymized_df.select("text", "n_chars"),
        [(long_text, len(long_text)), (pseudonymized_text, len(pii_text))],
    )
    assert (
        values(mixed_df, "doc_id") == [1, 3, 3]
        and values(mixed_df, "copies") == ["mine"] * 3
    )
    assert_same_rows(
        encoded_df.select("doc_id", "token_ids"),
        [
            (1, reference_token_ids(long_text)),
            *[(3, reference_token_ids(pseudonymized_text))] * 2,
        ],
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    create_dataframe(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "encoded")])
    encoded_df = spark.read.parquet(str(tmp_path / "encoded"))
    assert (
        encoded_df.columns[-2:] == ["token_ids", "n_tokens"]
        and encoded_df.collect() == []
    )
