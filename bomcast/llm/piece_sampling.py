"""Sample distinct SentencePiece segmentations for subword regularization.

Adding Gumbel noise to every segmentation's log-probability and taking the top k yields k samples
without replacement. An A* search finds them without enumerating the rest (Maddison et al., 2014;
Kool et al., 2019). Its priority queue holds sets of segmentations, ranked by their maximum
perturbed score. That maximum is sampled directly from the set's total probability, which the
lattice gives exactly, so the heuristic is exact and every pop yields the next sample.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from bomcast.llm.batches import to_list_array, map_chunks, splitmix64, sanitize_text
from bomcast.llm.piece_lattice import WORD_END, Lattice, PieceModel

_SAMPLES_SCHEMA = (
    "doc_id long, n_samples int, round_trip boolean, samples array<struct<"
    "ids: array<int>, log_probability: double, perturbed: double, log_inclusion: double>>"
)


@dataclass(order=True)
class _Branch:
    """Segmentations that extend ``prefix`` from ``node``, excluding the edges in ``barred``."""

    cost: float
    prefix: np.ndarray = field(compare=False)
    node: int = field(compare=False)
    barred: tuple[int, ...] = field(compare=False)


class _SegmentationSearch:
    """A* search over one text. A branch's cost is its negated maximum perturbed score."""

    def __init__(self, lattice: Lattice, row: int, seed: int, wanted: int) -> None:
        self.lattice = lattice
        self.row = row
        self.wanted = wanted
        self.random = np.random.default_rng(seed)
        self.paths: list[np.ndarray] = []
        self.scores: list[tuple[float, float]] = []
        root = _Branch(
            -self.random.gumbel(), np.zeros(0, np.int64), lattice.start_node(row), ()
        )
        self.agenda = [root]
        if root.node == WORD_END:
            self.agenda = []
            self.paths = [root.prefix]
            self.scores = [(0.0, -root.cost)]

    def pop(self) -> tuple[int, int]:
        """Pop the best branch and sample one edge. Return the bytes consumed and the next node."""
        lattice = self.lattice
        self.branch = branch = heapq.heappop(self.agenda)
        out_edges = range(*lattice.first[branch.node : branch.node + 2])
        self.others = [edge for edge in out_edges if edge not in branch.barred]
        self.edge = max(
            self.others, key=lambda edge: self.random.gumbel(lattice.log_chance[edge])
        )
        self.others.remove(self.edge)
        consumed = lattice.length[branch.prefix].sum() + lattice.length[self.edge]
        return consumed, lattice.target[self.edge]

    def emit(self, completion: np.ndarray) -> None:
        """Record the branch's best path and partition the rest by where they first diverge."""
        lattice = self.lattice
        branch = self.branch
        depth = len(self.branch.prefix)
        path = np.concatenate((branch.prefix, [self.edge], completion))
        log_probs = lattice.log_chance[path]
        cum_log_probs = log_probs.cumsum()
        self.paths.append(path)
        self.scores.append((cum_log_probs[-1], -branch.cost))

        if self.others:
            log_mass = np.logaddexp.reduce(lattice.log_chance[self.others])
            gumbel = self.random.gumbel(
                cum_log_probs[depth] - log_probs[depth] + log_mass
            )
            self._push(gumbel, branch.prefix, branch.node, (*branch.barred, self.edge))
        branch_points = depth + 1 + np.flatnonzero(log_probs[depth + 1 :] < 0)
        gumbels = cum_log_probs[branch_points] + np.log(
            np.expm1(-log_probs[branch_points])
            / self.random.standard_exponential(len(branch_points))
        )
        # The queue only needs one branch per remaining sample, plus one for the threshold.
        top_k = min(self.wanted + 1 - len(self.paths), len(branch_points))
        for idx in np.argpartition(-gumbels, top_k - 1)[:top_k]:
            edge = path[branch_points[idx]]
            self._push(
                gumbels[idx], path[: branch_points[idx]], lattice.source(edge), (edge,)
            )

    def _push(
        self, gumbel: float, prefix: np.ndarray, node: int, excluded: tuple[int, ...]
    ) -> None:
        """Enqueue a child of the popped branch, truncating its Gumbel value to the parent's."""
        cost = np.logaddexp(self.branch.cost, -gumbel)
        heapq.heappush(self.agenda, _Branch(cost, prefix, node, excluded))

    def log_inclusion(self, log_probability: float) -> float:
        """Return the log-probability that a perturbed path outscores the best unsampled path."""
        margin = log_probability + self.agenda[0].cost if self.agenda else math.inf
        return (
            margin
            if margin < -40
            else math.log(-math.expm1(-math.exp(min(margin, 40))))
        )


def _sample_chunk(
    model: PieceModel,
    wanted: int,
    alpha: float,
    ids: pa.Array,
    keys: pa.Array,
    texts: pa.Array,
) -> list:
    lattice = Lattice(model, texts.cast(pa.binary()).to_pylist(), alpha)
    seeds = keys.to_numpy().view(np.uint64)
    searches = [
        _SegmentationSearch(lattice, row, seed, wanted)
        for row, seed in enumerate(seeds.tolist())
    ]
    for _ in range(wanted):
        active_searches = [search for search in searches if search.agenda]
        consumed = np.diff(lattice.text_start)
        nodes = np.full(len(ids), WORD_END)
        for search in active_searches:
            consumed[search.row], nodes[search.row] = search.pop()
        seeds = splitmix64(~seeds)
        completions = lattice.complete(consumed, nodes, seeds)
        for search in active_searches:
            search.emit(completions[search.row])

    paths = [lattice.piece[path] for search in searches for path in search.paths]
    id_lists = to_list_array(np.concatenate(paths), np.array(list(map(len, paths))))
    scores = [
        (*pair, search.log_inclusion(pair[0]))
        for search in searches
        for pair in search.scores
    ]
    field_names = ["ids", "log_probability", "perturbed", "log_inclusion"]
    samples = pa.StructArray.from_arrays(
        [id_lists, *map(pa.array, zip(*scores))], field_names
    )
    counts = np.array([len(search.paths) for search in searches], np.int32)
    decoded = iter(model.decode(id_lists))
    round_trip = [
        [next(decoded) for _ in range(count)] == [text] * count
        for text, count in zip(texts.to_pylist(), counts.tolist())
    ]
    return [ids, counts, round_trip, to_list_array(samples, counts)]


def sample_segmentations(
    documents: DataFrame,
    model: PieceModel,
    samples: int = 2,
    alpha: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Return doc_id, n_samples, round_trip and samples for each input row, without a shuffle.

    The ``samples`` column holds the requested number of distinct segmentations of the full text (or
    all of them if there are fewer), sorted by ``perturbed`` descending. Each also has ``ids``,
    ``log_probability`` and ``log_inclusion``, its log inclusion probability. Weighting by
    probability / inclusion probability gives unbiased estimates. ``round_trip`` is true if every
    sample decodes back to the text. A smaller ``alpha`` flattens the distribution.

    The noise depends only on ``seed`` and ``doc_id``, so samples are deterministic across task
    retries, repartitioning and duplicate rows. A null id is treated like any other id. A null or
    empty text has a single segmentation with no ids.
    """
    if samples < 1 or not 0 <= alpha <= 1:
        raise ValueError("samples must be at least 1, and alpha between 0 and 1")
    doc_id = col("doc_id").cast("long")
    keyed = documents.select(
        doc_id, xxhash64(lit(seed), doc_id).alias("key"), sanitize_text()
    )
    return map_chunks(
        keyed, partial(_sample_chunk, model, samples, alpha), _SAMPLES_SCHEMA
    )


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode rows of doc_id and ``ids`` into doc_id and text.

    A null list decodes to an empty string. Control, null and unknown ids are skipped, and invalid
    UTF-8 bytes are replaced with U+FFFD.
    """
    rows = encoded.selectExpr("bigint(doc_id)", "cast(ids AS array<bigint>)")
    schema = "doc_id long, text string"
    return map_chunks(rows, lambda ids, id_lists: [ids, model.decode(id_lists)], schema)
