import pytest
from pyspark.sql import functions as F

from plantflow.llm.queries import document_token_counts
from plantflow.llm.token_counts import (
    count_prefix_tokens,
    longest_prefix_within,
    tokens_in_prefix,
    truncate_to_budget,
)
from plantflow.storage.scratch import materialize
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    reference_token_ids,
    generate_prose,
    stored_rows,
    edge_case_texts,
    with_clashing_columns,
)
from tests.support import assert_same_rows, physical_plan, create_dataframe

SENTENCE = "Internationalization isn't  straightforward, they're told."


def reference_prefix_token_counts(text: str | None) -> list[int]:
    return [
        len(reference_token_ids((text or "")[:length]))
        for length in range(len(text or "") + 1)
    ]


@pytest.fixture(scope="module")
def stored(spark):
    return materialize(count_prefix_tokens(documents(spark, [SENTENCE, "", None])))


def test_prefix_token_counts_match_reference(spark):
    texts = [
        None,
        "",
        SENTENCE,
        "a" * 200,
        "=" * 300,
        generate_prose(1),
        *edge_case_texts(1500),
    ]
    results = collect_by_doc_id(
        count_prefix_tokens(documents(spark, texts)), "prefix_tokens", "n_tokens"
    )
    assert results == [
        (reference_prefix_token_counts(text), len(reference_token_ids(text)))
        for text in texts
    ]


def test_long_text_is_counted_without_truncation(spark):
    text = generate_prose(2, 200_000)
    counts_df = count_prefix_tokens(documents(spark, [text])).select(
        "n_tokens", tokens_in_prefix(1_100_001)
    )
    assert_same_rows(
        counts_df,
        [(len(reference_token_ids(text)), len(reference_token_ids(text[:1_100_001])))],
    )


def test_finds_longest_prefix_within_budget_with_non_monotonic_counts(stored):
    counts = reference_prefix_token_counts(SENTENCE)
    assert counts != sorted(counts)
    budgets = range(max(counts) + 2)
    lengths_df = stored.filter("doc_id = 0").select(
        *map(longest_prefix_within, budgets)
    )
    assert "Python" not in physical_plan(lengths_df)
    expected = (
        max(length for length, count in enumerate(counts) if count <= budget)
        for budget in budgets
    )
    assert list(lengths_df.first()) == list(expected)


def test_prefix_lookups_handle_out_of_range_and_null_arguments(stored):
    null_budget = F.lit(None).cast("int")
    lookups = [
        tokens_in_prefix(-1),
        tokens_in_prefix(10**6),
        longest_prefix_within(-1),
        longest_prefix_within(null_budget),
    ]
    assert_same_rows(
        stored.select(lookups),
        [(0, len(reference_token_ids(SENTENCE)), 0, 0), (0, 0, 0, 0), (0, 0, 0, 0)],
    )


def test_truncation_updates_text_and_token_counts(stored):
    results = collect_by_doc_id(
        truncate_to_budget(stored, 3), "text", "n_tokens", "prefix_tokens"
    )
    assert results == [
        ("Internationalization isn", 3, reference_prefix_token_counts(SENTENCE[:24])),
        ("", 0, [0]),
        (None, 0, [0]),
    ]


def test_handles_null_ids_duplicate_rows_and_column_collisions(spark):
    docs = with_clashing_columns(
        create_dataframe(spark, "doc_id long, text string", [(None, "a b")] * 2),
        "n_tokens",
        "kept",
    )
    truncated_df = truncate_to_budget(count_prefix_tokens(docs), 1)
    assert_same_rows(
        truncated_df.select("doc_id", "text", "n_tokens", "kept"),
        [(None, "a", 1, "mine")] * 2,
    )


def test_empty_input_returns_no_rows(spark):
    assert count_prefix_tokens(documents(spark, [])).collect() == []


def test_sample_corpus_is_tokenized_in_one_pass(spark, small_folder):
    counts_df = document_token_counts(spark, small_folder)
    assert physical_plan(counts_df).count(") ArrowEvalPython") == 1
    texts = {row["doc_id"]: row["text"] for row in stored_rows(small_folder)}
    results = counts_df.collect()
    assert sorted(row.doc_id for row in results) == sorted(texts)
    for row in results:
        text = texts[row.doc_id]
        assert row[1:4] == (
            len(text.encode()),
            len(reference_token_ids(text)),
            len(reference_token_ids(text)) > 512,
        )
        assert len(reference_token_ids(text[: row.chars_within_limit])) <= 512
        assert row.over_limit == (
            len(reference_token_ids(text[: row.chars_within_limit + 1])) > 512
        )
