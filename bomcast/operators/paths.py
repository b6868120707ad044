"""Aggregate over all paths of a directed graph without enumerating them.

The graph is an edge list of steps. Each step starts at an ``owner`` node and either continues to
the node ``next`` or terminates. The fold state has two kinds of rows per owner, each of which
aggregates many paths:

* a link has a non-null ``next`` and represents the partial paths that continue from that node;
* the total has a null ``next`` and represents all complete paths so far. It is open while the
  owner has links.

Each pass replaces every link with the rows of its ``next`` and merges rows with the same endpoints
(pointer jumping). This doubles the path length covered, so a graph of depth ``d`` takes about
``log2(d)`` passes and needs no depth limit. An owner that reaches a cycle always retains a link
and is marked as blocked.

The state does not track where paths end, as that would materialize the transitive closure. For the
requested owners, endpoints are reconstructed afterwards from each pass's links, longest first.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from bomcast.operators.shuffles import broadcast_if_small, row_size_sql
from bomcast.sources.scratch import Metrics, checkpoint_observing, compute_metrics

# An owner has high fan-out if copying its links along every link would grow the state by more than
# this factor. Links to it are deferred, to avoid copying a large shared recipe into all its parents.
MOST_GROWTH = 10

# Base schema of the fold state. Each measure adds one column.
FOLD_STATE_SCHEMA = "owner string, next string, height int, links bigint"

_IS_LINK = "next IS NOT NULL"
_IS_TOTAL = "next IS NULL"
# Only total rows count ``links``. Links are counted before merging, so this is an upper bound.
_IS_OPEN = "links > 0"


@dataclass(frozen=True)
class Measure:
    """A step column and the SQL that aggregates it over paths.

    ``chain`` computes the value for a ``head`` path followed by a ``tail``, and must be null if the
    tail's value is null. ``merge`` names the aggregate function that combines parallel paths.
    ``empty`` is the identity value for a zero-length path, used only by ``paths_from``.
    """

    name: str
    chain: str
    merge: str
    empty: str = "NULL"


# Maximum path length in steps. For an open total, this is a lower bound.
_HEIGHT = Measure("height", "try_add(head.height, tail.height)", "max")


def _join_paths(
    heads: DataFrame, tails: DataFrame, measures: Sequence[Measure]
) -> DataFrame:
    joined = heads.alias("head").join(
        tails.alias("tail"), expr("head.next = tail.owner")
    )
    chain_exprs = [f"{measure.chain} AS {measure.name}" for measure in measures]
    return joined.selectExpr("head.owner", "tail.next", *chain_exprs)


def _merge_paths(
    paths: DataFrame, measures: Sequence[Measure], *extra_exprs: str
) -> DataFrame:
    merge_exprs = [
        f"{measure.merge}({measure.name}) AS {measure.name}" for measure in measures
    ]
    return paths.groupBy("owner", "next").agg(*map(expr, [*merge_exprs, *extra_exprs]))


def extend_paths(
    paths: DataFrame, steps: DataFrame, measures: Sequence[Measure]
) -> DataFrame:
    """Extend each path by every outgoing step and merge paths with the same endpoints."""
    return _merge_paths(_join_paths(paths, steps, measures), measures)


class PathFold:
    """An iterative path aggregation, run by ``fold_paths`` or pass by pass to persist each state.

    Every ``next`` must also appear as an ``owner``. A self-loop marks its owner as invalid.
    """

    def __init__(self, measures: Sequence[Measure] = ()) -> None:
        self.finished = False
        self.measures = measures
        self._passes: list[tuple[DataFrame, Metrics]] = []

    def first_pass(self, steps: DataFrame) -> DataFrame:
        """Build the state for single-step paths from ``owner``, ``next`` and the measures."""
        return self._state_of(steps.withColumn("height", lit(1)))

    def next_pass(self) -> DataFrame:
        """Build the next state by following the links in the last recorded state."""
        state, metrics = self._passes[-1]
        links = state.filter(_IS_LINK)
        carried_over = state.filter(_IS_TOTAL)
        if (high_fan_out := _find_high_fan_out_owners(state, metrics)) is not None:
            deferred_links = links.join(high_fan_out, "next")
            height_bounds = deferred_links.selectExpr(
                "owner", "try_add(height, below) AS height"
            )
            carried_over = carried_over.unionByName(deferred_links.drop("below"))
            carried_over = carried_over.unionByName(
                height_bounds, allowMissingColumns=True
            )
            links = links.join(high_fan_out, "next", "left_anti")
        links = broadcast_if_small(links, metrics["links"] * metrics["widest_row"])
        extended_paths = _join_paths(links, state, [_HEIGHT, *self.measures])
        return self._state_of(extended_paths.unionByName(carried_over.drop("links")))

    def record(self, state: DataFrame) -> None:
        """Compute and checkpoint the state after a pass."""
        self._take_in(*checkpoint_observing(state, **_progress_metrics(state)))

    def record_stored(self, state: DataFrame) -> None:
        """Record the next state from a table the caller persisted in this or an earlier run."""
        self._take_in(state, compute_metrics(state, **_progress_metrics(state)))

    def totals(self) -> DataFrame:
        """Return the ``height`` and measures over all paths per ``owner``; null if ``blocked``."""
        state, _ = self._passes[-1]
        names = [measure.name for measure in (_HEIGHT, *self.measures)]
        measure_exprs = [f"if({_IS_OPEN}, NULL, {name}) AS {name}" for name in names]
        return state.filter(_IS_TOTAL).selectExpr(
            "owner", f"{_IS_OPEN} AS blocked", *measure_exprs
        )

    def mark_blocked(self, rows: DataFrame, join_key: str) -> DataFrame:
        """Add a ``blocked`` flag for the owner in ``join_key``; null if there is no such owner."""
        _, metrics = self._passes[-1]
        owners = self.totals().selectExpr(f"owner AS {join_key}", "blocked")
        owners = broadcast_if_small(owners, metrics["rows"] * metrics["widest_row"])
        return rows.join(owners, join_key, "left")

    def paths_from(self, start_nodes: DataFrame) -> DataFrame:
        """Return the measures from each start ``owner`` to itself and each reachable ``next``.

        ``start_nodes`` is a single column of unblocked owners. The cost scales with the reachable
        subgraph, regardless of the size of the rest of the graph.
        """
        identity_exprs = [
            f"{measure.empty} AS {measure.name}" for measure in self.measures
        ]
        paths = (
            start_nodes.toDF("owner")
            .selectExpr("owner", "owner AS next", *identity_exprs)
            .distinct()
        )
        # A total row acts as a zero-length step, which lets a path skip a pass.
        measure_exprs = [
            f"if({_IS_TOTAL}, {m.empty}, {m.name}) AS {m.name}" for m in self.measures
        ]
        for state, metrics in reversed(self._passes[:-1]):
            if (high_fan_out := _find_high_fan_out_owners(state, metrics)) is not None:
                state = state.join(high_fan_out, "next", "left_anti")
            steps = state.selectExpr(
                "owner", *measure_exprs, "coalesce(next, owner) AS next"
            )
            steps = broadcast_if_small(steps, metrics["rows"] * metrics["widest_row"])
            paths = extend_paths(paths, steps, self.measures)
        return paths

    def _state_of(self, paths: DataFrame) -> DataFrame:
        """Merge paths into a fold state, counting each owner's links in its total row."""
        exploded = paths.selectExpr(
            "*", f"explode(sequence(0, int({_IS_LINK}))) AS counted"
        )
        state_rows = exploded.selectExpr(
            "owner",
            "if(counted = 1, NULL, next) AS next",
            "try_add(height, counted) AS height",
            "counted",
            *[f"if(counted = 1, NULL, {m.name}) AS {m.name}" for m in self.measures],
        )
        return _merge_paths(
            state_rows, [_HEIGHT, *self.measures], "sum(counted) AS links"
        )

    def _take_in(self, state: DataFrame, metrics: Metrics) -> None:
        """Append a pass and mark the fold as finished if all remaining open owners are blocked.

        The lowest unblocked open owner has only complete descendants. Each pass therefore completes
        at least one owner, whose height exceeds the previous maximum complete height by at most one.
        """
        prev_open_count = self._passes[-1][1]["open"] if self._passes else 0
        self.finished = (
            metrics["open"] in (0, prev_open_count)
            or metrics["lowest_open"] > metrics["tallest_complete"] + 1
        )
        self._passes.append((state, metrics))


def fold_paths(steps: DataFrame, measures: Sequence[Measure] = ()) -> PathFold:
    """Run a path fold over ``steps`` until it converges."""
    fold = PathFold(measures)
    fold.record(fold.first_pass(steps))
    while not fold.finished:
        fold.record(fold.next_pass())
    return fold


def fan_out_limit(metrics: Metrics) -> float:
    """Return the link count above which an owner has high fan-out, given the state's metrics."""
    return MOST_GROWTH * metrics["rows"] / metrics["links"]


def _find_high_fan_out_owners(state: DataFrame, metrics: Metrics) -> DataFrame | None:
    """Return high fan-out owners as ``next`` with their height as ``below``; None if there are none."""
    max_links = fan_out_limit(metrics)
    if metrics["most_links"] <= max_links:
        return None
    high_fan_out = state.filter(f"links > {max_links}").selectExpr(
        "owner AS next", "height AS below"
    )
    return broadcast_if_small(high_fan_out, metrics["open"] * metrics["widest_row"])


def _progress_metrics(state: DataFrame) -> dict[str, str]:
    return {
        "rows": "count(*)",
        "links": "count(next)",
        "open": f"count(if({_IS_OPEN}, 1, NULL))",
        "most_links": "max(links)",
        "lowest_open": f"min(if({_IS_OPEN}, height, NULL))",
        "tallest_complete": f"max(if({_IS_TOTAL} AND NOT {_IS_OPEN}, height, 0))",
        "widest_row": f"coalesce(max({row_size_sql(state)}), 0)",
    }
