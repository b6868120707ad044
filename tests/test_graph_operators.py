"""Test reachability, components, usage counts and similarity against brute force on every code path."""

import random
from fractions import Fraction
from itertools import accumulate, combinations

import pytest
from pyspark.sql.functions import col

from bomcast.operators import groups, paths, shuffles, similarity
from bomcast.operators.groups import (
    find_connected_components,
    find_strongly_connected_components,
)
from bomcast.operators.ranking import with_running_totals
from bomcast.operators.similarity import (
    build_material_sets,
    find_nearest_products,
    find_similar_products,
)
from tests.compare import assert_rows_equal
from tests.graphs import shortest_distances, label_components, random_edges
from tests.tables import make_df

EDGE_SCHEMA = "source string, target string"


@pytest.fixture(params=["small graph", "as if large"])
def any_size(request, monkeypatch):
    """Run a test with the defaults, then with the large-graph code paths and few pivots."""
    if request.param == "as if large":
        monkeypatch.setattr(shuffles, "BROADCAST_BYTES", -1)
        monkeypatch.setattr(paths, "MOST_GROWTH", 4)
        monkeypatch.setattr(groups, "PIVOT_CLASSES", 1)


def test_strongly_connected_components_match_mutual_reachability(spark, any_size):
    ring = [(f"ring-{i}", f"ring-{(i + 1) % 20}") for i in range(20)]
    bridged_cycle = [
        ("ring-3", "bridge"),
        ("bridge", "x"),
        ("x", "y"),
        ("y", "x"),
        ("y", "tail"),
    ]
    edges = random_edges(seed=2, nodes=40, back_links=3) + ring + bridged_cycle
    reachable = shortest_distances(edges)
    components = [
        {other for other in reachable[node] if node in reachable[other]}
        for node in reachable
    ]
    expected = label_components(
        [component for component in components if len(component) > 1]
    )
    assert_rows_equal(
        find_strongly_connected_components(make_df(spark, edges, EDGE_SCHEMA)), expected
    )


def test_chained_cycles_converge_quickly_regardless_of_id_order(spark, monkeypatch):
    iterations = []
    original_with_pivots = groups._with_pivots

    def spy_with_pivots(edges, salt):
        iterations.append(salt)
        return original_with_pivots(edges, salt)

    monkeypatch.setattr(groups, "_with_pivots", spy_with_pivots)
    edges, cycles = [], []
    for chain in (
        [f"up-{n:03}" for n in range(200)],
        [f"down-{n:03}" for n in range(200, 0, -1)],
    ):
        cycles += [(node, f"{node}-twin") for node in chain]
        edges += zip(chain, chain[1:])
    edges += cycles + [pair[::-1] for pair in cycles]
    assert_rows_equal(
        find_strongly_connected_components(make_df(spark, edges, EDGE_SCHEMA)),
        label_components(list(map(set, cycles))),
    )
    assert len(iterations) <= 5


def test_connected_components_treat_edges_as_undirected(spark):
    rng = random.Random(3)
    nodes = [str(number) for number in range(300)]
    edges = [tuple(rng.sample(nodes[:200], 2)) for _ in range(110)]
    edges += zip(nodes[200:], nodes[201:])
    reachable = shortest_distances(
        edges + [edge[::-1] for edge in edges] + [(node, node) for node in nodes]
    )
    actual = find_connected_components(
        make_df(spark, [*zip(nodes)], "node string"), make_df(spark, edges, EDGE_SCHEMA)
    )
    assert_rows_equal(
        actual, label_components([set(component) for component in reachable.values()])
    )


def make_similar_sets():
    """Build families of sets that differ by a few materials, with one material shared by all."""
    rng = random.Random(5)
    sets = []
    for family in range(20):
        base = rng.sample(range(80), rng.choice([1, 2, 4, 9, 30]))
        for _ in range(10):
            sampled = {str(material) for material in base if rng.random() < 0.9}
            extras = {
                f"extra-{family}-{rng.randrange(6)}" for _ in range(rng.randint(0, 2))
            }
            sets.append({"box", *sampled, *extras})
    return sets


def make_explosion_df(spark, sets):
    rows = [
        (str(product), material)
        for product, materials in enumerate(sets)
        for material in materials
    ]
    return make_df(spark, rows, "product_id string, material_id string")


def jaccard(left, right):
    return Fraction(len(left & right), len(left | right))


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5)])
def test_similar_products_match_all_pairs_comparison(spark, monkeypatch, threshold):
    monkeypatch.setattr(similarity, "COMMON_SETS", 5)
    sets = make_similar_sets()
    expected = [
        (a, b, len(left & right), float(jaccard(left, right)))
        for (a, left), (b, right) in combinations(enumerate(sets), 2)
        if jaccard(left, right) >= threshold
    ]
    assert_rows_equal(
        find_similar_products(make_explosion_df(spark, sets), threshold), expected
    )


def test_group_larger_than_block_size_yields_each_pair_once(spark):
    pairs = find_similar_products(
        make_explosion_df(spark, [{"box"}] * 700), Fraction(4, 5)
    )
    counts = pairs.selectExpr(
        "count(*)", "count(DISTINCT product_a, product_b)"
    ).first()
    assert counts == (700 * 699 // 2,) * 2


def find_two_nearest(spark, sets):
    """Return the two nearest neighbors of every fourth product among the remaining products."""
    products, members = build_material_sets(make_explosion_df(spark, sets))
    queries, candidates = (
        products.filter(f"product_id % 4 {condition}") for condition in ("= 0", "> 0")
    )
    nearest = find_nearest_products(queries, candidates, members, Fraction(1, 2), 2)
    query_sets = queries.selectExpr("product_id AS asker", "set_id")
    return query_sets.join(nearest, "set_id").select(
        "asker", "place", "product_id", "similarity"
    )


@pytest.mark.parametrize("common_sets", [1000, 5])
def test_nearest_products_match_brute_force_ranking(spark, monkeypatch, common_sets):
    monkeypatch.setattr(similarity, "COMMON_SETS", common_sets)
    sets, expected = make_similar_sets(), []
    for query_id in range(0, len(sets), 4):
        ranked = sorted(
            (-jaccard(sets[query_id], materials), i)
            for i, materials in enumerate(sets)
            if i % 4
        )
        for rank, (negated_score, neighbor_id) in enumerate(ranked[:2], 1):
            if -negated_score >= 0.5:
                expected.append((query_id, rank, neighbor_id, float(-negated_score)))
    assert_rows_equal(find_two_nearest(spark, sets), expected)


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate pairs in each call to ``similarity._compare``."""
    counts, original_compare = [], similarity._compare

    def spy_compare(candidates, *args):
        counts.append(candidates.count())
        return original_compare(candidates, *args)

    monkeypatch.setattr(similarity, "_compare", spy_compare)
    return counts


def test_shared_subassembly_does_not_trigger_all_pairs_comparison(spark, compared):
    nearest = find_two_nearest(
        spark, [{*"abcdef", f"own-{product}"} for product in range(2000)]
    )
    assert_rows_equal(
        nearest,
        [
            (query_id, rank, rank, 0.75)
            for query_id in range(0, 2000, 4)
            for rank in (1, 2)
        ],
    )
    assert compared == [2 * 500]


def test_shared_material_pool_yields_few_candidate_pairs(spark, compared):
    rng = random.Random(6)
    explosion = make_explosion_df(
        spark, [map(str, rng.sample(range(500), 10)) for _ in range(16_000)]
    )
    find_similar_products(explosion, Fraction(4, 5))
    products, members = build_material_sets(explosion)
    new, established = (
        products.filter(f"product_id % 10 {condition}") for condition in ("= 0", "> 0")
    )
    find_nearest_products(new, established, members, Fraction(1, 2), 5)
    assert compared[0] < 250_000 and compared[1] < 120_000


def test_running_totals_continue_across_range_partitions(spark, separate_partitions):
    rows = [(i % 3 == 0, i, i % 7) for i in range(500)]
    expected = []
    for side in (False, True):
        group_rows = [row for row in rows if row[0] == side]
        running_totals = list(accumulate(amount for *_, amount in group_rows))
        expected += [
            (*row, subtotal, running_totals[-1])
            for row, subtotal in zip(group_rows, running_totals)
        ]
    df = make_df(spark, rows, "side boolean, place int, amount int")
    assert_rows_equal(
        with_running_totals(df, [col("place")], ["amount"], by=["side"]), expected
    )
