"""Test the similarity and graph operators against brute-force reference implementations."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from mealmill.operators import (
    compare,
    dishes,
    graphs,
    itemsets,
    neighbors,
    set_similarity,
)
from mealmill.operators.edit_distance import find_nearest_spellings
from mealmill.operators.set_similarity import find_most_similar_sets
from tests.support import make_analysis, food, records, values

pytestmark = pytest.mark.usefixtures("as_on_cluster")


def levenshtein(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def misspell(rng, word: str, num_edits: int) -> str:
    for _ in range(num_edits):
        pos = rng.randint(0, len(word))
        word = (
            word[:pos]
            + rng.choice(["", "a", "é", "😀"])
            + word[pos + rng.randint(0, 1) :]
        )
    return word


def components(nodes, edges) -> dict:
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        merged = component_by_node[left] | component_by_node[right]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


@pytest.mark.parametrize("crowd", [0, 2, 1000])
def test_nearest_spellings_match_brute_force_for_any_bucket_threshold(spark, crowd):
    rng = random.Random(5)
    stems = ["".join(rng.choices("abé😀", k=rng.randint(0, 22))) for _ in range(50)]
    words = sorted(
        {misspell(rng, stem, num_edits) for stem in stems for num_edits in (0, 1, 2)}
    )
    texts = sorted(
        {misspell(rng, rng.choice(words), rng.randint(1, 4)) for _ in range(250)}
    )
    nearest = {
        text: min((levenshtein(text, word), word) for word in words) for text in texts
    }

    result_df = find_nearest_spellings(
        spark.createDataFrame([(text,) for text in texts], "text string"),
        spark.createDataFrame(
            [(word, word) for word in words], "word string, item string"
        ),
        crowd,
    )
    expected = [
        (text, distance, word)
        for text, (distance, word) in nearest.items()
        if distance <= 2
    ]
    assert values(result_df, "text", "distance", "item") == expected


def test_spelling_suggestions_skip_short_and_matched_dish_names(table):
    names = [
        "Lasagnia",
        " lasagnia",
        "lasagn",
        "soop",
        "lasagna",
        "something else",
        None,
    ]
    history_df = table(
        "meal_history", [make_analysis(i, name) for i, name in enumerate(names)]
    )
    foods_df = table(
        "foods", [food("lasagna"), food("Lasagna"), food("lasagnea"), food("soup")]
    )
    suggestions_df = dishes.spelling_suggestions(history_df, foods_df)
    assert values(suggestions_df, "dish", "food_name", "distance", "analyses") == [
        ("lasagnia", "Lasagna", 1, 2)
    ]


def test_dish_name_clusters(table):
    rng = random.Random(6)
    chain = ["stew " + "a" * length for length in range(40)]
    stems = ["".join(rng.choices("abé😀", k=rng.randint(4, 9))) for _ in range(40)]
    names = chain + [
        misspell(rng, rng.choice(stems), rng.randint(0, 2)) for _ in range(300)
    ]
    counts = Counter(name.strip() for name in names)
    edges = [
        pair
        for pair in combinations(counts, 2)
        if min(map(len, pair)) >= 6 and levenshtein(*pair) == 1
    ]
    expected = [
        (
            dish,
            counts[dish],
            min(cluster, key=lambda member: (-counts[member], member)),
            len(cluster),
        )
        for dish, cluster in components(counts, edges).items()
    ]
    history_df = table(
        "meal_history",
        [make_analysis(i, name) for i, name in enumerate([*names, None, " "])],
    )
    clusters_df = dishes.dish_name_clusters(history_df)
    assert values(clusters_df, *clusters_df.columns) == sorted(expected)


def test_connected_components_on_long_chain_and_star_graph(spark):
    node_ids = random.Random(7).sample(range(10_000), 900)
    chain, star = node_ids[:600], node_ids[600:]
    edges = [*zip(chain, chain[1:]), *((star[0], node) for node in star)]
    expected = [
        (node, min(component))
        for component in (chain, star)
        for node in component
        if node != min(component)
    ]
    roots_df = graphs.connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    assert values(roots_df, "node", "root") == sorted(expected)


@pytest.mark.parametrize("has_unbeaten", [True, False])
def test_dish_ranking_matches_reference_pagerank(spark, has_unbeaten):
    rng = random.Random(8)
    names = [f"dish {i}" for i in range(12)]
    votes = [tuple(rng.sample(names, 2)) for _ in range(40)] + list(
        zip(names, names[1:] + names[:1])
    )
    votes += [
        (name, f"unbeaten {i % 2}") for i, name in enumerate(names[:5]) if has_unbeaten
    ]
    losses = Counter(loser for loser, _ in votes)
    wins = Counter(winner for _, winner in votes)
    scores = dict.fromkeys(losses | wins, 1 / len(losses | wins))
    for _ in range(7):
        contribs = dict.fromkeys(
            scores,
            sum(score for dish, score in scores.items() if not losses[dish])
            / len(scores),
        )
        for loser, winner in votes:
            contribs[winner] += scores[loser] / losses[loser]
        scores = {
            dish: 0.15 / len(scores) + 0.85 * contrib
            for dish, contrib in contribs.items()
        }

    rows = [
        rng.choice([(winner, loser, "first"), (loser.upper(), f" {winner}", "second")])
        for loser, winner in votes
    ]
    rows += [
        ("x", "y", "equal"),
        ("x", "y", None),
        ("x", "X ", "first"),
        ("x", " ", "first"),
    ]
    verdicts_df = spark.createDataFrame(
        rows, "name_1 string, name_2 string, verdict string"
    )
    ranking_df = compare.rank_dishes_by_verdicts(verdicts_df, iterations=7)
    assert values(ranking_df, *ranking_df.columns) == [
        (dish, wins[dish], losses[dish], pytest.approx(scores[dish], rel=1e-12))
        for dish in sorted(scores)
    ]


@pytest.mark.parametrize("short", [4, 10])
def test_most_similar_sets_are_exact_for_short_and_long_sets(spark, short):
    rng = random.Random(9)
    vocab = [f"item {i}" for i in range(40)]
    bases = [rng.sample(vocab, size) for size in (3, 4, 5, 7, 9, 10, 11, 12, 16, 30)]
    sets = [
        {*rng.choice(bases)[rng.randint(0, 2) :], *rng.sample(vocab, rng.randint(0, 3))}
        for _ in range(120)
    ]
    sets += [set(bases[2])] * 30 + [{*bases[-1], f"own {i}"} for i in range(30)]
    df = spark.createDataFrame(
        [(i, list(items)) for i, items in enumerate(sets)],
        "name int, items array<string>",
    )

    actual = values(
        find_most_similar_sets(df, 5, 0.6, short), "name", "other_name", "similarity"
    )

    assert len(set(actual)) == len(actual)
    for set_id, items in enumerate(sets):
        expected = {
            i: len(items & other) / len(items | other)
            for i, other in enumerate(sets)
            if i != set_id
        }
        matches = [
            (other_id, similarity) for i, other_id, similarity in actual if i == set_id
        ]
        assert all(expected[other_id] == similarity for other_id, similarity in matches)
        assert (
            sorted(similarity for _, similarity in matches)
            == sorted(s for s in expected.values() if s >= 0.6)[-5:]
        )


def test_long_similar_sets_have_high_recall_and_linear_candidate_growth(
    spark, monkeypatch
):
    rng = random.Random(16)
    candidate_counts = []
    find_candidates = set_similarity._candidates

    def candidates_spy(*args):
        candidate_counts.append((candidates_df := find_candidates(*args)).count())
        return candidates_df

    monkeypatch.setattr(set_similarity, "_candidates", candidates_spy)
    for num_sets in 1000, 2000:
        sets = [set(rng.sample(range(22), 14)) for _ in range(num_sets)]
        df = spark.createDataFrame(
            list(enumerate(map(list, sets))), "name int, items array<int>"
        )
        actual = Counter(
            values(find_most_similar_sets(df, 5, 0.6), "name", "similarity")
        )

    expected = Counter()
    for i, items in enumerate(sets):
        expected.update(
            (i, sim)
            for sim in sorted(
                len(items & other) / len(items | other) for other in sets
            )[-6:-1]
        )
    assert (actual & expected).total() >= 0.9 * expected.total()
    assert candidate_counts[1] < 2.5 * candidate_counts[0]


def assert_all_nearest_sets_are_found(spark, sets):
    df = spark.createDataFrame(
        list(enumerate(map(list, sets))), "name int, items array<int>"
    )
    actual = values(
        find_most_similar_sets(df, 5, 0.6), "name", "other_name", "similarity"
    )

    vocab = set().union(*sets)
    sizes = np.array(list(map(len, sets)))
    expected = Counter()
    membership = np.array(
        [[item in items for item in vocab] for items in sets], np.float32
    )
    for start in range(0, len(sets), 1000):
        for set_id, intersection_sizes in enumerate(
            membership[start : start + 1000] @ membership.T, start
        ):
            scores = intersection_sizes / (sizes + sizes[set_id] - intersection_sizes)
            scores[set_id] = 0
            expected.update(
                (set_id, score)
                for score in np.sort(scores[scores >= 0.6])[-5:].tolist()
            )
    hits = Counter((set_id, similarity) for set_id, _, similarity in actual) & expected
    assert (hits.total(), len(set(actual)), len(actual)) == (expected.total(),) * 3
    assert all(
        a != b and score == len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b, score in actual
    )


def test_most_similar_sets_have_full_recall_on_many_loosely_similar_sets(spark):
    rng = random.Random(17)
    assert_all_nearest_sets_are_found(
        spark, [set(rng.sample(range(56), 30)) for _ in range(20_000)]
    )


@pytest.mark.parametrize("crowd, kinds_per_tile", [(0, 2), (12, 20)])
def test_similarities_are_independent_of_bucket_threshold_and_tile_size(
    spark, monkeypatch, crowd, kinds_per_tile
):
    monkeypatch.setattr(set_similarity, "CROWD", crowd)
    monkeypatch.setattr(set_similarity, "KINDS_PER_TILE", kinds_per_tile)
    monkeypatch.setattr(set_similarity, "_ITEMS_PER_PRODUCT", 7)
    rng = random.Random(18)
    sets = [set(rng.sample(range(20), rng.randint(7, 16))) for _ in range(70)]
    sets += [sets[0]] * 8 + [{*range(13), 100 + i} for i in range(8)]
    assert_all_nearest_sets_are_found(spark, sets)


def test_similar_dishes_uses_first_entry_with_at_least_three_distinct_ingredients(
    table,
):
    recipes = [
        ("a", [*"xXy"]),
        ("A ", [*"xyz"]),
        ("a", [*"pqr"]),
        ("b", [*"Zyxw", None]),
    ]
    history_df = table(
        "meal_history",
        [
            make_analysis(i, name, ingredients=items)
            for i, (name, items) in enumerate(recipes)
        ],
    )
    similar_df = dishes.similar_dishes(history_df)
    assert values(similar_df, *similar_df.columns) == [
        ("a", "b", 0.75),
        ("b", "a", 0.75),
    ]


def scattered_points():
    rng = random.Random(10)
    points = [
        tuple(rng.gauss(10, stddev) for _ in range(3))
        for stddev in (0.001, 1, 50)
        for _ in range(100)
    ]
    return [
        *points,
        *[(0.0, -0.0, 1.0)] * 150,
        (-0.0, 0.0, 1.0),
        (5.0, 5.0, 5.0),
        (5.0, 5.0, 5.0),
        (1e12, -3.0, 0.0),
    ]


@pytest.mark.parametrize(
    "points",
    [scattered_points(), [(1.0, 2.0, 3.0)] * 3, [(0.0, 0.0, 0.0), (9.0, 9.0, 9.0)]],
    ids=["many", "equal", "two"],
)
def test_nearest_foods_match_brute_force(table, points):
    foods_df = table(
        "foods", [food(str(i), 1.0, *point) for i, point in enumerate(points)]
    )
    actual = values(
        neighbors.find_nearest_foods(foods_df),
        "food_name",
        "rank_no",
        "neighbor_name",
        "distance",
    )
    for i, point in enumerate(points):
        expected = {
            str(j): math.dist(point, points[j]) for j in range(len(points)) if j != i
        }
        neighbor_distances = {
            name: distance
            for food_name, _, name, distance in actual
            if food_name == str(i)
        }
        assert list(neighbor_distances.values()) == pytest.approx(
            sorted(expected.values())[:5]
        )
        assert neighbor_distances == pytest.approx(
            {name: expected[name] for name in neighbor_distances}
        )


def test_outlier_neighbor_search_is_distributed_across_join_keys(table, monkeypatch):
    rng = random.Random(17)
    join_sides = []
    grid_sides = neighbors._grid_sides
    monkeypatch.setattr(
        neighbors,
        "_grid_sides",
        lambda df: join_sides.extend(grid_sides(df)) or join_sides,
    )
    rows = [
        food(str(i), 1.0, rng.random(), rng.random(), rng.random()) for i in range(3000)
    ]
    neighbors.find_nearest_foods(table("foods", [*rows, food("outlier", protein=1e6)]))
    assert (
        max(values(join_sides[1].groupBy("cell", "part").count(), "count"))
        < 2 * neighbors.POINTS_PER_PART
    )


def test_frequent_ingredient_sets(table):
    rng = random.Random(11)
    baskets = [
        set(rng.choices("abcdefghijkl", range(12, 0, -1), k=rng.randint(1, 8)))
        for _ in range(300)
    ]
    counts = Counter(
        items
        for basket in baskets
        for n in range(1, 5)
        for items in combinations(sorted(basket), n)
    )
    ingredient_lists = [
        [*basket, None, " ", f" {min(basket).upper()}"] for basket in baskets
    ] + [None, [], [""]]
    history_df = table(
        "meal_history",
        [
            make_analysis(i, ingredients=items)
            for i, items in enumerate(ingredient_lists)
        ],
    )

    actual = records(itemsets.frequent_ingredient_sets(history_df, one_in=30))

    assert values(actual, "ingredients", "meals") == sorted(
        (list(items), meal_count)
        for items, meal_count in counts.items()
        if len(items) > 1 and meal_count >= 10
    )
    for row in actual:
        expected_support = math.prod(
            counts[(item,)] / 300 for item in row["ingredients"]
        )
        assert row["lift"] == pytest.approx(row["meals"] / 300 / expected_support)
