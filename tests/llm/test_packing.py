"""Tests for best-fit bin packing with conflict constraints."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

from pyspark.sql.functions import concat, lit

from mealmill.llm.jaccard_join import SimilarityConfig, find_near_duplicates
from mealmill.llm.packing import pack_best_fit, build_packed_sequences, pack_documents
from mealmill.llm.queries import packed_sequences
from mealmill.llm.tokens import broadcast_encoder, token_ids
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    random_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, records, values

ITEMS_SCHEMA = "doc_id bigint, n_tokens int, source string, cluster bigint"


def random_items(count, max_tokens, seed):
    rng = random.Random(seed)
    sources = ["hot"] * 5 + [None, *"abcdefghi"]
    return [
        (i, rng.randint(1, max_tokens), rng.choice(sources), rng.choice([0, i, i % 9]))
        for i in range(count)
    ]


def group_by_bin(placements):
    bins = defaultdict(list)
    for row in sorted(records(placements), key=lambda row: row["offset"]):
        bins[row["bin_id"]].append(row)
    return list(bins.values())


def test_assigns_each_chunk_to_best_fitting_conflict_free_bin(spark):
    items, bins = random_items(400, 100, seed=12), []
    for item in sorted(items, key=lambda item: (-item[1], item[0])):
        candidate_bins = [
            bin_items
            for bin_items in bins
            if sum(other[1] for other in bin_items) + item[1] <= 100
            and not any(
                other[3] == item[3] or (item[2] and other[2] == item[2])
                for other in bin_items
            )
        ]
        if not candidate_bins:
            bins.append([])
        max(
            candidate_bins,
            key=lambda bin_items: sum(other[1] for other in bin_items),
            default=bins[-1],
        ).append(item)

    packed = group_by_bin(
        pack_best_fit(make_df(spark, ITEMS_SCHEMA, items), capacity=100)
    )

    assert sorted([row["doc_id"] for row in bin_rows] for bin_rows in packed) == sorted(
        [i[0] for i in bin_items] for bin_items in bins
    )


def test_sharded_packing_is_dense_and_places_each_token_once_regardless_of_row_order(
    spark, as_on_cluster
):
    edge_cases = [
        (None, 30, None, None),
        (-1, None, "a", 1),
        (-2, 0, "a", 1),
        (-3, -5, "a", 1),
        (-4, 100_000, "a", 1),
    ]
    items = random_items(3000, 250, seed=13) + edge_cases + [(-5, 60, None, 7)] * 200

    def pack(rows):
        return records(
            pack_best_fit(
                with_conflicting_columns(make_df(spark, ITEMS_SCHEMA, rows)),
                capacity=100,
                pieces_per_shard=1000,
            )
        )

    placements = pack(items)
    copy_counts = Counter()
    expected = []
    for doc_id, n_tokens, _, _ in items:
        expected += [
            (doc_id, copy_counts[doc_id], start, min(100, n_tokens - start))
            for start in range(0, n_tokens or 0, 100)
        ]
        copy_counts[doc_id] += 1
    assert Counter(
        values(placements, "doc_id", "copy", "start", "n_tokens")
    ) == Counter(expected)
    for bin_rows in (bins := group_by_bin(placements)):
        *offsets, used_tokens = accumulate(
            (row["n_tokens"] for row in bin_rows), initial=0
        )
        assert offsets == [row["offset"] for row in bin_rows] and used_tokens <= 100
        for column in "source", "cluster":
            non_null_values = [
                value for value in values(bin_rows, column) if value is not None
            ]
            assert len(non_null_values) == len(set(non_null_values))
    assert sum(values(placements, "n_tokens")) > 0.97 * 100 * len(bins)
    assert_same_rows(pack(items[::-1]), placements)


def test_packed_sequences_concatenate_token_ids_and_separate_duplicates(spark):
    texts = [text and text[:500] for text in EDGE_CASE_TEXTS] + [
        "one",
        "some more words " * 9,
    ]
    docs = documents(spark, list(enumerate(texts)))
    tokenized_df = docs.select(
        "doc_id",
        concat(token_ids(broadcast_encoder(spark)), lit(bytes(4))).alias("ids"),
    )
    ids_by_doc = dict(values(tokenized_df, "doc_id", "ids"))
    placements = pack_documents(with_conflicting_columns(docs), capacity=16)

    def slice_token_ids(row):
        return ids_by_doc[row["doc_id"]][4 * row["start"] :][: 4 * row["n_tokens"]]

    sequences = records(build_packed_sequences(placements, tokenized_df))
    assert values(sequences, "ids") == sorted(
        b"".join(map(slice_token_ids, bin_rows))
        for bin_rows in group_by_bin(placements)
    )
    assert sum(map(len, values(sequences, "ids"))) == sum(map(len, ids_by_doc.values()))
    assert all(
        len({texts[doc_id] or "" for doc_id in row["doc_ids"]}) == len(row["offsets"])
        for row in sequences
    )


def test_near_duplicates_never_share_sequence_even_with_null_or_duplicate_ids(
    spark, tmp_path
):
    rng = random.Random(19)
    clusters = {"a": [1, 2, 3], "b": [None, None], "c": [1, 4], "d": [5]}
    rows = [(6, None, "e0"), (7, "", "e1")]
    for cluster, doc_ids in clusters.items():
        text = " ".join(random_words(rng, 40))
        rows += [
            (doc_id, f"{text} end{i}", f"{cluster}{i}")
            for i, doc_id in enumerate(doc_ids)
        ]
    rows.append((8, rows[3][1], "a9"))
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    placements = records(packed_sequences(spark, str(tmp_path)))

    assert values(placements, "source") == sorted(source for *_, source in rows)
    assert all(
        len({row["source"][0] for row in bin_rows}) == len(bin_rows)
        for bin_rows in group_by_bin(placements)
    )
    assert len({(row["source"][0], row["cluster"]) for row in placements}) == 5
    assert len(set(values(placements, "cluster"))) == 5


def test_token_counting_reuses_one_of_two_similarity_join_scans(spark):
    text = " ".join(random_words(random.Random(29), 40))
    rows_read = spark.sparkContext.accumulator(0)
    docs = documents(spark, [(1, text, "a"), (2, f"{text} end", "b"), (3, None, "c")])

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    placements = records(
        pack_documents(
            with_conflicting_columns(docs.mapInArrow(count_rows, docs.schema)),
            similarity=SimilarityConfig(),
        )
    )

    assert rows_read.value == 2 * 3
    baseline = records(pack_documents(docs))
    assert values(placements, "doc_id", "n_tokens", "source") == values(
        baseline, "doc_id", "n_tokens", "source"
    )
    text_hashes = dict(values(baseline, "doc_id", "cluster"))
    assert values(placements, "doc_id", "cluster") == [
        (1, text_hashes[1]),
        (2, text_hashes[1]),
        (3, text_hashes[3]),
    ]
    assert values(find_near_duplicates(docs), "text_hash", "leader_hash") == [
        (text_hashes[2], text_hashes[1])
    ]


def test_empty_input_returns_no_bins(spark):
    assert pack_best_fit(make_df(spark, ITEMS_SCHEMA, [])).isEmpty()
