"""Test BOM explosion rules and worst-case graph shapes."""

import pytest

from bomcast.operators import paths, shuffles
from bomcast.operators.recipes import explode_roots
from bomcast.sources import schemas
from bomcast.sources.scratch import checkpoint_observing
from tests.compare import assert_rows_equal
from tests.graphs import shortest_distances, reference_explosion, random_edges
from tests.tables import make_df

# Each case uses its own ID range, starting with its root.
CASES = {
    "no lines": (10, [], [("10", 1.0)]),
    "only a self-loop": (20, [("20", "20", 9.0)], [("20", 1.0)]),
    "self-loop beside a child": (
        30,
        [("30", "30", None), ("30", "31", 2.0)],
        [("31", 2.0)],
    ),
    "diamond": (
        40,
        [("40", "41", 2.0), ("40", "42", 3.0), ("41", "43", 5.0), ("42", "43", 7.0)],
        [("43", 31.0)],
    ),
    "repeated line": (50, [("50", "51", 2.0), ("50", "51", 3.0)], [("51", 5.0)]),
    "mixed depth": (
        60,
        [("60", "61", 2.0), ("60", "62", 4.0), ("61", "62", 3.0)],
        [("62", 10.0)],
    ),
    "zero and negative": (
        70,
        [("70", "71", 0.0), ("70", "72", -1.0)],
        [("71", 0.0), ("72", -1.0)],
    ),
    "ids as exact text": (80, [("80", "081", 2.0), ("81", "82", 3.0)], [("081", 2.0)]),
    "null parent": (90, [(None, "90", 1.0)], [("90", 1.0)]),
    "cycle below": (
        100,
        [
            ("100", "103", 1.0),
            ("100", "101", 0.0),
            ("101", "102", 1.0),
            ("102", "101", 1.0),
        ],
        [],
    ),
    "null child": (110, [("110", "111", 1.0), ("111", None, 1.0)], []),
    "null quantity": (120, [("120", "121", None), ("120", "121", 1.0)], []),
    "cycle above": (
        130,
        [("131", "132", 1.0), ("132", "131", 1.0), ("131", "130", 1.0)],
        [("130", 1.0)],
    ),
}


def explode(spark, roots, edges):
    roots = make_df(spark, [(int(root),) for root in roots], schemas.ROOTS)
    return explode_roots(roots, make_df(spark, edges, schemas.EDGES)).collect()


@pytest.fixture(scope="module")
def all_cases(spark):
    roots, edges, _ = zip(*CASES.values())
    return explode(spark, roots, [edge for case_edges in edges for edge in case_edges])


@pytest.fixture
def state_sizes(monkeypatch):
    """Record the number of rows checkpointed in each iteration of the path aggregation."""
    sizes = []

    def checkpoint_spy(state, **metrics):
        checkpointed_df, observed = checkpoint_observing(state, **metrics)
        sizes.append(observed["rows"])
        return checkpointed_df, observed

    monkeypatch.setattr(paths, "checkpoint_observing", checkpoint_spy)
    return sizes


@pytest.mark.parametrize("case", CASES)
def test_explosion_rule(all_cases, case):
    root, _, expected = CASES[case]
    assert_rows_equal(
        [row[1:] for row in all_cases if row.product_id == str(root)], expected
    )


def test_long_chain_converges_in_logarithmic_iterations(spark, state_sizes):
    edges = [
        (str(level), str(level + 1), 2.0 if level == 7 else 1.0)
        for level in range(1000)
    ]
    assert_rows_equal(
        explode(spark, [0, 8], edges), [("0", "1000", 2.0), ("8", "1000", 1.0)]
    )
    assert len(state_sizes) <= 11


def test_aggregates_paths_without_enumerating_them(spark, state_sizes):
    ladder_edges = [
        (2 * level + a, 2 * level + b)
        for level in range(50)
        for a in (0, 1)
        for b in (2, 3)
    ]
    rows = explode(
        spark, [0], [(str(parent), str(child), 1.0) for parent, child in ladder_edges]
    )
    assert_rows_equal(rows, [("0", "100", 2.0**49), ("0", "101", 2.0**49)], tolerance=0)
    assert max(state_sizes) <= 300


@pytest.mark.parametrize("parts, leading_back", [(1000, 0), (60, 60)])
def test_large_cyclic_bom_is_not_copied_to_parents(
    spark, state_sizes, parts, leading_back
):
    edges = [(str(parent), "hub", 1.0) for parent in range(1000)]
    edges += [("hub", f"part-{part}", 1.0) for part in range(parts)]
    edges += [(f"part-{part}", "hub", 1.0) for part in range(leading_back)]
    edges += [("hub", "draft", 1.0), ("draft", "hub", 1.0)]
    edges += [(str(level), str(level + 1), 1.0) for level in range(2000, 2008)]
    assert_rows_equal(
        explode(spark, [*range(1000), 2000], edges), [("2000", "2008", 1.0)]
    )
    assert max(state_sizes) < 3 * len(edges)


@pytest.mark.parametrize(
    "used, nested_parts", [(False, False), (True, False), (True, True)]
)
def test_shared_subassembly_keeps_state_linear_in_edge_count(
    spark, stored_sizes, used, nested_parts
):
    edges = [(f"user-{parent}", "kit", 1.0) for parent in range(1500)] + [
        ("1", "glue", 1.0)
    ]
    edges += [("kit", f"part-{part}", 2.0) for part in range(1500)]
    edges += [("1", f"user-{parent}", 1.0) for parent in range(1500 * used)]
    edges += [
        (f"part-{part}", f"part-{part}-raw", 1.0) for part in range(1500 * nested_parts)
    ]
    expected_parts = [
        ("1", f"part-{part}{'-raw' * nested_parts}", 3000.0)
        for part in range(1500 * used)
    ]
    assert_rows_equal(explode(spark, [1], edges), [("1", "glue", 1.0), *expected_parts])
    assert max(stored_sizes) <= 2 * len(edges)


@pytest.mark.parametrize("growth, broadcast_bytes", [(200, 2**20), (3, -1)])
def test_random_graph_matches_recursive_reference(
    spark, monkeypatch, growth, broadcast_bytes
):
    monkeypatch.setattr(paths, "MOST_GROWTH", growth)
    monkeypatch.setattr(shuffles, "BROADCAST_BYTES", broadcast_bytes)
    pairs = random_edges(seed=growth, nodes=60, back_links=2)
    edges = [(*pair, [1.0, 0.5, 2.0][i % 3]) for i, pair in enumerate(pairs)]
    assert_rows_equal(
        explode(spark, shortest_distances(pairs), edges), reference_explosion(edges)
    )
