import random
import re
import string
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from plantflow.llm.components import connected_components
from plantflow.llm.queries import near_duplicates
from plantflow.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    add_fingerprints,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    generate_prose,
    stored_rows,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_same_rows, physical_plan, create_dataframe, values

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_fingerprint(text: str | None, width: int = 3) -> int:
    words = split_words((text or "").translate(LOWER_CASE))
    shingles = [
        words[start : start + width]
        for start in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(
    nodes: list[int], fingerprints: list[int], max_distance: int = 3
) -> list[int]:
    """Label each node with its component's minimum ID, using all-pairs Hamming distance and label propagation."""
    bits = np.array([value % 2**64 for value in fingerprints], np.uint64)
    labels = np.array(nodes)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    while (
        (new_labels := np.where(adjacency, labels, labels.max()).min(axis=1)) != labels
    ).any():
        labels = new_labels
    return labels.tolist()


@pytest.mark.parametrize("width", [1, 3])
def test_fingerprints_match_reference(spark, width):
    texts = [
        None,
        "",
        " \n",
        "One",
        "ÄB\xa0c\x0bD",
        "a b c d",
        "a a a a a b c d",
        generate_prose(1),
        generate_prose(2, 20_000),
    ]
    fingerprints = collect_by_doc_id(
        add_fingerprints(documents(spark, texts), width), "fingerprint"
    )
    assert [value % 2**64 for value in fingerprints] == [
        reference_fingerprint(text, width) for text in texts
    ]


@pytest.mark.parametrize(("distance", "bucket_size"), [(3, 4096), (3, 40), (1, 4096)])
def test_blocking_matches_all_pairs_components_even_with_split_buckets(
    spark, distance, bucket_size
):
    rng = random.Random(1)
    dense_cluster = {
        sum(1 << bit for bit in rng.sample(range(0, 64, 4), rng.randrange(9)))
        for _ in range(400)
    }
    random_walk = [rng.getrandbits(64)]
    for _ in range(200):
        random_walk.append(
            random_walk[-1]
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    fingerprints = sorted(
        (value + 2**63) % 2**64 - 2**63 for value in {*dense_cluster, *random_walk}
    )

    edges = find_near_duplicate_edges(
        create_dataframe(spark, "fingerprint long", zip(fingerprints)),
        distance,
        bucket_size,
    )
    expected = zip(
        fingerprints,
        reference_connected_components(fingerprints, fingerprints, distance),
    )
    assert_same_rows(
        connected_components(edges),
        [(node, root) for node, root in expected if node != root],
    )


def test_long_chain_and_star_graph_each_form_one_component(spark, large_tables):
    edges = (
        [(node, node + 1) for node in range(40)]
        + [(5000, node) for node in range(1000, 3000)]
        + [(77, 77)]
    )
    roots = connected_components(create_dataframe(spark, "a long, b long", edges))
    assert Counter(values(roots, "root")) == {0: 40, 1000: 2000}


def test_groups_edge_case_rows_and_keeps_one_per_group(spark):
    long_text = generate_prose(1, 5000)
    other_text = generate_prose(2)
    rows = [
        (9, long_text),
        (4, long_text + " more"),
        (None, long_text.upper()),
        (6, None),
        (5, " "),
        (7, other_text),
        (7, other_text),
    ]
    rows.append((None, "alone"))
    docs = with_clashing_columns(
        create_dataframe(spark, "doc_id long, text string", rows), "identity", "first"
    )
    assert_same_rows(
        near_duplicate_groups(docs).drop("fingerprint"),
        [(9, 4), (4, 4), (None, 4), (6, 5), (5, 5), (7, 7), (7, 7), (None, None)],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and values(
        deduplicated_df, "doc_id"
    ) == [None, 4, 5, 7]


def test_heavily_duplicated_text_forms_one_group(spark, large_tables):
    docs = spark.range(0, 3000, 1, 8).selectExpr(
        "id AS doc_id", "concat('text ', id * (id % 2)) AS text"
    )
    assert values(near_duplicate_groups(docs), "component_id") == [0] * 1500 + list(
        range(1, 3000, 2)
    )


def test_deduplication_shuffles_text_once(spark, large_tables):
    deduplicated_df = drop_near_duplicates(documents(spark, ["one", "two", "One"]))
    assert (
        len(re.findall(r"\) Exchange\nInput .*_row#", physical_plan(deduplicated_df)))
        == 1
    )
    assert values(deduplicated_df, "doc_id") == [0, 1]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_sample_corpus_groups_match_all_pairs_reference(spark, medium_folder):
    ids, fingerprints = zip(
        *(
            (row["doc_id"], reference_fingerprint(row["text"]))
            for row in stored_rows(medium_folder)
        )
    )
    expected = zip(
        ids,
        (f"{value:016x}" for value in fingerprints),
        reference_connected_components(ids, fingerprints),
    )
    assert_same_rows(near_duplicates(spark, medium_folder), expected)
