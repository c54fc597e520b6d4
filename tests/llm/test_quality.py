"""Tests for document quality filtering. The low-quality sample lines are synthetic."""

import random
import re
from collections import Counter

import pytest

from plantflow.llm.quality import RULES, QualityRules, assess_quality, clean_documents
from plantflow.llm.queries import document_quality
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    generate_prose,
    stored_rows,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_same_rows, physical_plan, create_dataframe

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LINES = {
    "Home | About us | Contact": "navigation",
    "Shop > Garden > Hand tools.": "navigation",
    "  Read more »": "navigation",
    "¡Haz clic aquí!": "navigation",
    "Weiterlesen …": "navigation",
    "© Example. All Rights Reserved.": "boilerplate",
    "© Beispiel. Alle Rechte vorbehalten.": "boilerplate",
    "Voir notre POLITIQUE DE CONFIDENTIALITÉ.": "boilerplate",
    "Este sitio utiliza cookies.": "boilerplate",
    "This site uses cookies.\r": "boilerplate",
    "a heading without an end": "punctuation",
    "see example.com": "punctuation",
    "No. " + "and on " * 10: "punctuation",
    "buy*** now### cheap$$$ pills.": "punctuation",
    "WOW!! LOOK!! HERE!!": "punctuation",
    "She asked, “Is that so?”": None,
    "A line from another system.\r": None,
    "这是一个句子。": None,
    "Sie ging nach oben.": None,
    "Write to us when the parcel has arrived. ann@example.com": None,
    "If a > b and if it is also true that b > c, then it follows that the first is the largest of all.": None,
    f"{generate_prose(7)} Few people have ever read a privacy policy.": None,
    " \t": None,
}


def reference_measures(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        base_failed,
    )


def test_quality_measures_match_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "ab",
        "é😀",
        "#",
        "<|>",
        " ",
        " ",
        "\n",
        "\r",
        "\t",
        "\x0b",
        "\xa0",
        " ",
    ]
    texts = [
        None,
        "",
        " \n ",
        "a",
        "a a",
        "a a a",
        "a a a a",
        "x\n\n\nx\n \n \nx ",
        generate_prose(1, 200_000),
        "a " * 100_000,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(300)]
    assert collect_by_doc_id(assess_quality(documents(spark, texts)), *MEASURES) == [
        reference_measures(text) for text in texts
    ]


def test_lines_are_classified_by_first_violated_rule(spark):
    before = generate_prose(1)
    after = generate_prose(2)
    assessed_df = assess_quality(
        documents(spark, [f"{before}\n{line}\n{after}" for line in LINES])
    )
    results = collect_by_doc_id(
        assessed_df, "kept", "clean_text", *(f"n_{rule}_lines" for rule in RULES)
    )
    for (line, violated_rule), result in zip(LINES.items(), results, strict=True):
        expected_text = (
            f"{before}\n{after}" if violated_rule else f"{before}\n{line}\n{after}"
        )
        assert result == (
            True,
            expected_text,
            *(int(rule == violated_rule) for rule in RULES),
        ), line


def test_line_deduplication_keeps_first_occurrence_and_preserves_order(spark):
    lines = ["Zed.", generate_prose(1), "Zed.", "", "Abe.", "", "Zed."]
    assert collect_by_doc_id(
        clean_documents(documents(spark, ["\n".join(lines)])), "text"
    ) == [f"Zed.\n{generate_prose(1)}\n\nAbe.\n"]


def test_rejects_documents_that_exceed_max_lost_share_or_fail_base_checks(spark):
    valid_text = generate_prose(1)
    half_junk = f"{valid_text}\n{'x' * len(valid_text)}"
    docs = documents(
        spark,
        [
            valid_text,
            half_junk,
            half_junk + "x",
            generate_prose(2, 49),
            f"{valid_text} {valid_text}",
            None,
        ],
    )
    assert collect_by_doc_id(assess_quality(docs), "kept") == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    assert collect_by_doc_id(
        assess_quality(docs, QualityRules(max_lost_share=0.1, min_words=10)), "kept"
    )[:4] == [True, False, False, True]
    assert collect_by_doc_id(assess_quality(docs), "lost_share")[:2] == [0, 0.5]


def test_handles_null_ids_duplicate_rows_column_collisions_and_empty_input(spark):
    df = create_dataframe(
        spark, "doc_id long, text string", [(None, generate_prose(1))] * 2
    )
    docs = with_clashing_columns(df, "words", "lines", "kept", "clean_text")
    assert clean_documents(docs).columns == docs.columns
    assert_same_rows(clean_documents(docs), docs)
    assert_same_rows(assess_quality(docs).select("words", "kept"), [("mine", True)] * 2)
    assert clean_documents(docs.limit(0)).collect() == []


def test_cleaning_plan_has_no_python_udfs_or_shuffle_and_builds_ngrams_once(
    spark, small_folder
):
    plan = physical_plan(
        clean_documents(spark.read.parquet(f"{small_folder}/documents.parquet"))
    )
    assert (
        not re.search("Python|Pandas|Arrow|Exchange", plan)
        and plan.count("arrays_zip") == 1
    )


@pytest.mark.parametrize("quality", [0, 1])
def test_sample_corpus_quality_matches_labels(spark, medium_folder, quality):
    results = {
        row.doc_id: row for row in document_quality(spark, medium_folder).collect()
    }
    texts = {row["doc_id"]: row["text"] for row in stored_rows(medium_folder)}
    labelled_ids = [
        row["doc_id"]
        for row in stored_rows(medium_folder, "labels")
        if row["quality"] == quality
    ]
    assert labelled_ids and results.keys() == texts.keys()
    for doc_id in labelled_ids:
        assert results[doc_id][1:7] == reference_measures(texts[doc_id])
    kept_flags = [
        results[doc_id].kept
        for doc_id in labelled_ids
        if not results[doc_id].base_failed
    ]
    assert kept_flags.count(bool(quality)) >= 0.98 * len(kept_flags)
