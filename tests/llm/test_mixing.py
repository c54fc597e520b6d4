import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from plantflow.llm.mixing import MixtureConfig, mix, plan_mix
from plantflow.llm.queries import MIXTURE, source_mix
from tests.llm.corpus import (
    generate_prose,
    stored_rows,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_same_rows, create_dataframe, values

SIZES_SCHEMA = "doc_id long, source string, words long"


def reference_targets(sizes: Counter) -> dict:
    """Allocate the budget by weight, redistributing the excess until no source exceeds its cap."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}
    capped_targets = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped_targets.values())
        targets = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            sources_over_cap := [
                source for source in targets if targets[source] > 2 * sizes[source]
            ]
        ):
            return targets | capped_targets
        for source in sources_over_cap:
            capped_targets[source] = 2.0 * sizes[source]
            del weights[source]


def sum_amounts(rows, column: str) -> Counter:
    totals = Counter()
    for row in rows:
        totals[row["source"]] += row[column]
    return totals


def test_assigns_weights_in_code_point_order_and_redistributes_excess(spark):
    sizes = Counter(
        {"Z": 10, "a": 1000, "b": 0, "é": 300, "￿": 700, "😀": 420, None: 50, "": 900}
    )
    docs_df = create_dataframe(
        spark,
        SIZES_SCHEMA,
        ((doc_id, *item) for doc_id, item in enumerate(sizes.items())),
    )
    plan_df = plan_mix(docs_df, MIXTURE, F.col("words")).select(
        "source", "source_size", "target"
    )
    assert_same_rows(
        plan_df,
        [
            (source, sizes[source], target)
            for source, target in reference_targets(sizes).items()
        ],
    )


def test_named_weights_exclude_unlisted_sources(spark):
    docs_df = create_dataframe(
        spark,
        SIZES_SCHEMA,
        ((doc_id, ("books", None, "spam")[doc_id % 3], 10) for doc_id in range(60)),
    )
    mixed_df = mix(
        docs_df,
        MixtureConfig({"books": 1, None: 3, "absent": 9}, total_share=0.4),
        F.col("words"),
    )
    assert Counter(values(mixed_df, "source")) == {"books": 6, None: 18}


def test_upsamples_with_full_copies_then_fixed_size_weighted_sample(
    spark, large_tables
):
    docs_df = spark.range(0, 6000, 1, 8).selectExpr(
        "id AS doc_id", "'hot' AS source", "if(id % 2 = 0, 10, 40) AS words"
    )
    config = MixtureConfig([1], total_share=1.68, max_copies=2, length_bias=1, draws=1)
    doc_counts = Counter(
        map(
            tuple,
            plan_mix(docs_df, config, F.col("words"))
            .select("size", "copies")
            .collect(),
        )
    )
    # Inclusion probabilities of 0.2 and 0.8 yield the remaining 102,000 words in expectation.
    assert doc_counts.keys() == {(10, 1), (10, 2), (40, 1), (40, 2)}
    assert (
        doc_counts[10, 2] + doc_counts[40, 2] == 3000 and 540 < doc_counts[10, 2] < 660
    )


def test_document_with_inclusion_probability_one_is_always_sampled(spark):
    docs_df = create_dataframe(
        spark,
        SIZES_SCHEMA,
        [(0, "a", 1000), *((doc_id, "a", 10) for doc_id in range(1, 101))],
    )
    plan_df = plan_mix(
        docs_df, MixtureConfig([1], total_share=0.75, length_bias=1), F.col("words")
    )
    assert values(plan_df, "taken") == [0] * 50 + [10] * 50 + [1000]


def test_sample_depends_on_seed_but_not_partitioning(spark):
    rng = random.Random(1)
    docs_df = create_dataframe(
        spark,
        SIZES_SCHEMA,
        ((doc_id, rng.choice("abc"), rng.randint(1, 500)) for doc_id in range(600)),
    )
    baseline, repartitioned, reseeded = (
        sorted(plan_mix(df, config, F.col("words")).collect())
        for df, config in (
            (docs_df, MIXTURE),
            (docs_df.repartition(5), MIXTURE),
            (docs_df, replace(MIXTURE, seed=1)),
        )
    )
    assert baseline == repartitioned != reseeded


def test_mix_preserves_columns_and_values_of_edge_case_rows(spark):
    rows = [
        (None, None, generate_prose(1, 100_000)),
        *[(1, "a", "twice over")] * 2,
        (2, "a", None),
        (3, "wordless", " "),
    ]
    docs_df = with_clashing_columns(
        create_dataframe(spark, "doc_id long, source string, text string", rows),
        "size",
        "copies",
    )
    mixed_df = mix(docs_df, MixtureConfig([1], total_share=5, max_copies=2))
    assert mixed_df.columns == docs_df.columns
    assert_same_rows(mixed_df, [(*row, *["mine"] * 5) for row in rows[:3]] * 2)


def test_documents_with_null_ids_are_sampled_individually(spark):
    docs_df = create_dataframe(
        spark,
        "doc_id long, source string, text string",
        ((None, "a", generate_prose(seed, 10)) for seed in range(100)),
    )
    assert mix(docs_df, MixtureConfig([1], total_share=0.3)).count() == 30


def test_empty_input_returns_no_rows(spark):
    assert (
        mix(
            create_dataframe(spark, SIZES_SCHEMA, []), MIXTURE, F.col("words")
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "wrong",
    [{"weights": []}, {"weights": [1, 0]}, {"max_copies": 0}, {"total_share": -1}],
)
def test_rejects_invalid_mixture_config(wrong):
    with pytest.raises(ValueError):
        replace(MIXTURE, **wrong)


def test_sample_corpus_sources_meet_targets_within_tolerance(spark, medium_folder):
    docs = [
        row | {"size": len(split_words(row["text"]))}
        for row in stored_rows(medium_folder)
    ]
    sizes = sum_amounts(docs, "size")
    targets = reference_targets(sizes)
    result_rows = source_mix(spark, medium_folder).collect()
    assert_same_rows(
        [row[:4] for row in result_rows],
        [
            (row["doc_id"], row["size"], sizes[row["source"]], targets[row["source"]])
            for row in docs
        ],
    )
    assert all(row.taken in (0, row.size, 2 * row.size) for row in result_rows)
    assert sum_amounts(result_rows, "taken") == pytest.approx(targets, rel=0.03)
