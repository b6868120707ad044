"""A k-nearest-neighbor toxicity classifier that returns the nearest examples as evidence.

Neighbors are ranked by exact cosine similarity of TF-IDF vectors in a block-max inverted index.
Votes are weighted by inverse distance, and Platt scaling converts the toxic share of the votes
into a probability. The scaling is fitted on leave-one-out votes.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from bomcast.llm.batches import (
    select_id_and_text,
    to_list_array,
    map_chunks,
    lengths_to_offsets,
)
from bomcast.llm.block_max import BlockMaxIndex
from bomcast.llm.decisions import (
    select_keyed_texts,
    materialize_lookup,
    drop_rejected_documents,
)
from bomcast.llm.term_vectors import TermSpace, select_discriminative_terms
from bomcast.sources.scratch import store, store_with_metrics

THRESHOLD = 0.5

# Added to every distance, so that an exact match gets a large but finite weight.
_MIN_DISTANCE = 0.05
_MAX_EVIDENCE_ITEMS = 3
_SCORE_SCHEMA = (
    "doc_id long, score double, terms array<string>,"
    "evidence array<struct<example_id: long, cosine: double, toxic_share: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN model with one entry per distinct vector, holding its lowest id and label counts."""

    space: TermSpace
    index: BlockMaxIndex
    example_ids: np.ndarray
    total: np.ndarray
    toxic: np.ndarray
    neighbors: int
    slope: float = 0.0
    offset: float = -np.inf

    def vote(self, total: np.ndarray, toxic: np.ndarray, cosines: np.ndarray) -> float:
        """Return the weighted toxic share of the top k examples. Duplicates share their slots."""
        slots = np.diff(np.minimum(total.cumsum(), self.neighbors), prepend=0)
        weights = slots / (1 - cosines + _MIN_DISTANCE)
        return (
            float(weights @ (toxic / total.clip(1)) / weights.sum())
            if slots.any()
            else 0.0
        )

    def held_out_votes(
        self, ids: pa.Array, term_ids: pa.Array, weights: pa.Array
    ) -> list:
        """Return the label, example count and leave-one-out vote for each entry and label."""
        results = []
        for example_id, entry_term_ids, entry_weights in zip(
            ids.to_pylist(), term_ids, weights
        ):
            vector = entry_term_ids.values.to_numpy(), entry_weights.values.to_numpy()
            neighbor_idx, cosines = self.index.nearest(*vector, self.neighbors + 1)
            is_self = self.example_ids[neighbor_idx] == example_id
            total = self.total[neighbor_idx]
            toxic = self.toxic[neighbor_idx]
            for label, count in enumerate((is_self @ (total - toxic), is_self @ toxic)):
                if count:
                    vote = self.vote(total - is_self, toxic - label * is_self, cosines)
                    results.append((label, count, vote))
        return [[row[column] for row in results] for column in range(3)]

    def _judge(
        self, term_ids: np.ndarray, weights: np.ndarray
    ) -> tuple[float, list[str], list[tuple]]:
        neighbor_idx, cosines = self.index.nearest(term_ids, weights, self.neighbors)
        total = self.total[neighbor_idx]
        toxic = self.toxic[neighbor_idx]
        score = _logistic(self.slope * self.vote(total, toxic, cosines) + self.offset)
        evidence = zip(
            self.example_ids[neighbor_idx[:_MAX_EVIDENCE_ITEMS]],
            cosines.clip(max=1),
            toxic / total,
        )
        return (
            score,
            [
                self.space.terms[term_id]
                for term_id in term_ids[:-1][:_MAX_EVIDENCE_ITEMS]
            ],
            list(evidence),
        )

    def judge(self, ids: pa.Array, texts: pa.Array) -> list:
        """Score a chunk for ``score_toxicity``, querying the index once per distinct vector."""
        lengths, term_ids, weights = self.space.vectors(texts)
        offsets = lengths_to_offsets(lengths).tolist()
        cache = {}
        results = []
        for row_slice in map(slice, offsets, offsets[1:]):
            key = term_ids[row_slice].tobytes(), weights[row_slice].tobytes()
            if key not in cache:
                cache[key] = self._judge(term_ids[row_slice], weights[row_slice])
            results.append(cache[key])
        return [ids, *map(list, zip(*results))]


def _logistic(values: np.ndarray | float) -> np.ndarray | float:
    return np.exp(-np.logaddexp(0, -values))


def _fit_platt_scaling(
    labels: np.ndarray, counts: np.ndarray, votes: np.ndarray
) -> tuple[float, float]:
    """Fit slope and offset by Newton's method, weakly regularized towards a majority vote."""
    design = np.column_stack((votes, np.ones(len(votes))))
    prior = np.array([8.0, -4.0])
    coefficients = np.zeros(2)
    for _ in range(50):
        probability = _logistic(design @ coefficients)
        gradient = design.T @ (counts * (probability - labels)) + coefficients - prior
        hessian = design.T * (
            counts * probability * (1 - probability)
        ) @ design + np.eye(2)
        coefficients -= np.linalg.solve(hessian, gradient)
    return max(coefficients[0], 0.0), coefficients[1]


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    neighbors: int = 9,
    max_examples: int = 20_000,
) -> ToxicityModel:
    """Fit a model on the documents listed in ``labels``, which has doc_id and ``toxic`` (0 or 1).

    Terms are selected from all labelled rows and weighted over all documents. The index holds at
    most ``max_examples`` distinct vectors, sampled by hash in proportion to their row counts.
    Each discriminative term is one dimension. Null labels and ids are ignored. An id with both
    labels is toxic, and duplicate texts count once per label. With no examples, every score is 0.
    """
    doc_labels = labels.filter("toxic IS NOT NULL").groupBy(
        col("doc_id").cast("long").alias("doc_id")
    )
    doc_labels = materialize_lookup(
        doc_labels.agg(expr("max(int(boolean(toxic))) AS toxic"))
    )
    labelled, metrics = store_with_metrics(
        select_id_and_text(documents)
        .join(doc_labels, "doc_id")
        .groupBy("toxic", "text")
        .agg(F.min("doc_id").alias("doc_id")),
        base_rate="coalesce(avg(toxic), 0D)",
    )
    space = TermSpace.over(
        documents, select_discriminative_terms(labelled, metrics["base_rate"])
    )

    def vectorize(ids: pa.Array, toxic: pa.Array, texts: pa.Array) -> list:
        lengths, term_ids, weights = space.vectors(texts)
        return [
            ids,
            toxic,
            to_list_array(term_ids, lengths),
            to_list_array(weights, lengths),
        ]

    schema = "doc_id long, toxic int, axes array<long>, weights array<double>"
    entries = store(
        map_chunks(labelled.select("doc_id", "toxic", "text"), vectorize, schema)
        .groupBy("axes", "weights")
        .agg(
            *map(
                expr, ["min(doc_id) AS id", "count(*) AS total", "sum(toxic) AS toxic"]
            )
        )
        .orderBy(expr("(pmod(xxhash64(id), 1000003) + 1) / total"), "axes", "weights")
        .limit(max_examples)
    )
    model = _build_indexed_model(space, entries.toArrow(), neighbors)
    if not len(model.total):
        return model
    repartitioned = entries.select("id", "axes", "weights").repartition(
        len(model.total) // 1000 + 1
    )
    votes = map_chunks(
        repartitioned, model.held_out_votes, "label int, n long, vote double"
    ).collect()
    slope, offset = _fit_platt_scaling(*np.array(sorted(votes)).T)
    return replace(model, slope=slope, offset=offset)


def _build_indexed_model(
    space: TermSpace, entries: pa.Table, neighbors: int
) -> ToxicityModel:
    """Index entries sorted by term ids, so similar vectors share a block and bounds stay tight."""
    vectors = list(zip(entries["axes"].to_pylist(), entries["weights"].to_pylist()))
    order = sorted(range(len(vectors)), key=vectors.__getitem__)
    entries = entries.take(pa.array(order, pa.int64()))
    term_ids, weights = (entries[name].combine_chunks() for name in ("axes", "weights"))
    postings = (term_ids.value_parent_indices(), term_ids.flatten(), weights.flatten())
    index = BlockMaxIndex(*(column.to_numpy() for column in postings), len(space.idf))
    entry_columns = (entries[name].to_numpy() for name in ("id", "total", "toxic"))
    return ToxicityModel(space, index, *entry_columns, neighbors)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return doc_id, score, predicted, terms and evidence for each input row, without a shuffle.

    ``score`` is the probability of label 1 and depends only on the text; ``predicted`` is 1 for
    scores of at least 0.5. ``terms`` holds the three most discriminative terms and ``evidence`` the
    three nearest examples. Null or empty text scores like any text with no discriminative terms.
    """
    scores = map_chunks(select_id_and_text(documents), model.judge, _SCORE_SCHEMA)
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", "score", predicted, "terms", "evidence")


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Drop the documents that ``score_toxicity`` classifies as toxic, preserving all columns."""

    def find_toxic_keys(ids: pa.Array, hashes: pa.Array, texts: pa.Array) -> list:
        is_toxic = np.array(model.judge(ids, texts)[1]) >= THRESHOLD
        return [ids.filter(is_toxic), hashes.filter(is_toxic)]

    toxic_keys = map_chunks(
        select_keyed_texts(documents), find_toxic_keys, "doc_id long, text_hash long"
    )
    return drop_rejected_documents(documents, toxic_keys)
