"""Tests that compare the Jaccard join with a brute-force all-pairs reference."""

import random
from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pytest

from mealmill.llm import jaccard_join, queries
from mealmill.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_components,
    jaccard_self_join,
)
from mealmill.llm.words import hash_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    make_numbered_documents,
    random_words,
    build_shingles,
    with_conflicting_columns,
    words_of,
)
from tests.support import records, sample_dir, read_sample_rows, values


def reference_neighbors(texts, width, threshold):
    shingle_sets = [build_shingles(text, width) for text in texts]
    min_similarity = Fraction(str(threshold))

    def is_similar(left, right):
        overlap = len(left & right)
        return overlap and overlap >= min_similarity * (
            len(left) + len(right) - overlap
        )

    return [
        [
            j
            for j, right in enumerate(shingle_sets)
            if j != i and is_similar(left, right)
        ]
        for i, left in enumerate(shingle_sets)
    ]


def reference_components(texts, width, threshold):
    neighbors = reference_neighbors(texts, width, threshold)
    roots = {}
    for root in range(len(texts)):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbors[node]
    return [
        (i, len(build_shingles(text, width)), roots[i]) for i, text in enumerate(texts)
    ]


def make_near_duplicate_texts(seed):
    """Generate clusters of incrementally edited texts. A small vocabulary puts many pairs near the threshold."""
    rng, texts = random.Random(seed), []
    vocabulary = random_words(rng, 12)
    for _ in range(12):
        cluster = [rng.choices(vocabulary, k=rng.randint(3, 90))]
        for _ in range(rng.randrange(60)):
            words = list(rng.choice(cluster))
            position = rng.choice([0, len(words), rng.randint(0, len(words))])
            words[position : position + rng.randrange(4)] = rng.choices(
                vocabulary, k=rng.randrange(4)
            )
            cluster.append(words)
        texts += map(" ".join, cluster)
    rng.shuffle(texts)
    return texts + EDGE_CASE_TEXTS * 2


@pytest.mark.parametrize(
    "width, threshold, hot_frequency", [(4, 0.85, 16_384), (5, 0.8, 20), (2, 0.9, 128)]
)
def test_components_match_reference(
    spark, as_on_cluster, monkeypatch, width, threshold, hot_frequency
):
    monkeypatch.setattr(jaccard_join, "SETS_PER_TILE", 4)
    texts = make_near_duplicate_texts(seed=width)
    components_df = jaccard_components(
        make_numbered_documents(spark, texts),
        SimilarityConfig(width, threshold, hot_frequency),
    )
    assert values(components_df, *components_df.columns) == reference_components(
        texts, width, threshold
    )


def test_self_join_finds_all_links_including_pairs_exactly_at_threshold(spark):
    texts = [*make_near_duplicate_texts(seed=1), "q r s t u v w", "q r s t u v"]
    neighbors = reference_neighbors(texts, 3, 0.8)

    members, links = map(
        records,
        jaccard_self_join(
            make_numbered_documents(spark, texts), SimilarityConfig(3, 0.8)
        ),
    )

    assert (
        values(members, "doc_id", "n_links") == list(enumerate(map(len, neighbors)))
        and neighbors[-1]
    )
    set_ids = dict(values(members, "doc_id", "set_id"))
    pairs = {
        (set_ids[i], set_ids[j])
        for i, adjacent in enumerate(neighbors)
        for j in adjacent
        if set_ids[i] < set_ids[j]
    }
    assert values(links, "set_id", "other_id") == sorted(pairs)


def test_word_hashes_match_only_for_words_equal_ignoring_ascii_case():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    for length in range(1, 70):
        texts += [
            "\t".join(("w" * i + char).ljust(length, "w") for i in range(length))
            for char in "\0@AZ[`az{Éé"
        ]

    hashes = [
        doc_hashes.tolist()
        for doc_hashes in hash_words(pa.array(["unseen", *texts])[1:]).each()
    ]

    words = [words_of(lower_ascii(text)) for text in texts]
    assert list(map(len, hashes)) == list(map(len, words))
    pairs = {
        pair
        for words_and_hashes in zip(words, hashes)
        for pair in zip(*words_and_hashes)
    }
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_long_near_duplicates_retain_all_shingles(spark):
    words = random_words(random.Random(23), 20_000)
    texts = [" ".join(words[:count]) for count in (20_000, 17_000, 9_000)]
    components_df = jaccard_components(make_numbered_documents(spark, texts))
    assert values(components_df, *components_df.columns) == [
        (0, 19_996, 0),
        (1, 16_996, 0),
        (2, 8_996, 2),
    ]


def test_sample_components_match_reference(spark):
    texts = [
        text
        for _, text in values(
            read_sample_rows("sf0.001", "documents"), "doc_id", "text"
        )
    ]
    components_df = queries.similar_documents(spark, sample_dir("sf0.001"))
    assert values(components_df, *components_df.columns) == reference_components(
        texts, 4, 0.85
    )


def test_comparison_count_is_bounded_for_near_duplicates_and_shared_passages(
    spark, monkeypatch
):
    rng = random.Random(14)
    candidate_counts = []
    original_links = jaccard_join._links
    base = random_words(rng, 300)
    passage = random_words(rng, 60)
    texts = []
    for _ in range(1000):
        edits = dict(zip(rng.sample(range(300), 2), random_words(rng, 2)))
        texts += [
            " ".join(edits.get(i, word) for i, word in enumerate(base)),
            " ".join(passage + random_words(rng, 9)),
        ]

    def links_spy(pairs, *args):
        candidate_counts.append(pairs.count())
        return original_links(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_links", links_spy)
    components_df = jaccard_components(
        make_numbered_documents(spark, texts), SimilarityConfig(hot_frequency=256)
    )

    assert values(components_df, "doc_id", "component_id") == [
        (i, i if i % 2 else 0) for i in range(2000)
    ]
    assert sum(candidate_counts) < 5 * len(texts)


def test_templated_texts_share_component_only_if_linked_directly_or_transitively(spark):
    rng, texts = random.Random(17), []
    for suffix_length, include_bare_template in (3, False), (9, False), (9, True):
        template = random_words(rng, 50)
        texts += [
            " ".join(template + random_words(rng, suffix_length)) for _ in range(5)
        ] + [" ".join(template)] * include_bare_template
    actual = values(
        jaccard_components(make_numbered_documents(spark, texts)),
        "doc_id",
        "n_shingles",
        "component_id",
    )
    assert (
        actual == reference_components(texts, 5, 0.8)
        and len({row[2] for row in actual}) == 1 + 5 + 1
    )


def test_new_links_merge_components_under_smallest_set_id(spark):
    roots_df = spark.createDataFrame(
        [(2, 1), (4, 3), (5, 3), (9, 8)], "node bigint, root bigint"
    )
    links_df = spark.createDataFrame(
        [(2, 5), (4, 6), (10, 11)], "set_id bigint, other_id bigint"
    )
    merged = values(jaccard_join._merge_components(roots_df, links_df), "node", "root")
    assert merged == [(2, 1), (3, 1), (4, 1), (5, 1), (6, 1), (9, 8), (11, 10)]


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    words = random_words(random.Random(15), 100)
    text = " ".join(words)
    near_duplicate = " ".join(words[:-1])
    reversed_text = " ".join(words[::-1])
    expected = [
        (3, near_duplicate),
        (7, reversed_text),
        (7, "another text"),
        (None, "alone"),
        (8, ""),
        (8, ""),
        (9, None),
    ]
    rows = [
        (None, text),
        (5, text.upper()),
        (7, reversed_text),
        (None, "ALONE"),
        *expected,
    ]

    deduplicated = records(
        drop_near_duplicates(with_conflicting_columns(documents(spark, rows)))
    )

    assert Counter(
        (row["doc_id"], row["text"] and row["text"].lower()) for row in deduplicated
    ) == Counter(expected)
    assert set(values(deduplicated, "key", "row", "count")) == {("extra",) * 3}


def test_empty_input_returns_no_components(spark):
    assert jaccard_components(make_numbered_documents(spark, [])).isEmpty()
