"""Toxicity scoring with a k-nearest-neighbour classifier using exact TF-IDF cosine similarity."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, struct, xxhash64

from reviewdock.llm.batches import select_id_and_binary_text
from reviewdock.llm.block_max import BlockMaxIndex, SparseVector
from reviewdock.llm.telling_terms import count_terms, select_terms
from reviewdock.storage import materialise

_EVIDENCE_TYPE = pa.list_(
    pa.struct(
        {
            "example_id": pa.int64(),
            "similarity": pa.float64(),
            "toxic_share": pa.float64(),
        }
    )
)
_SCORED_SCHEMA = (
    "doc_id BIGINT, text_key BIGINT, score DOUBLE, vote DOUBLE, "
    "evidence ARRAY<STRUCT<example_id BIGINT, similarity DOUBLE, toxic_share DOUBLE>>"
)
# Added to each cosine distance so that an exact match does not get an infinite weight.
_SMOOTHING = 0.1


@dataclass(frozen=True)
class ToxicitySettings:
    """Settings for the toxicity classifier.

    Training uses up to `max_examples` labelled rows, sampled by id hash. `max_examples` and
    `max_terms` bound the size of the index, the only data collected and sent to the executors.
    `neighbours` is the k in k-NN, and `evidence` is the maximum number of neighbours reported.
    """

    max_examples: int = 20_000
    max_terms: int = 1000
    neighbours: int = 7
    evidence: int = 3


def score_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> DataFrame:
    """Score the full text of each document, training on the `toxic` column of `labels`.

    Returns `doc_id` and:

    - `vote`: the toxic fraction of the nearest neighbours, weighted by inverse distance;
    - `score`: the probability of toxicity for that vote, calibrated on leave-one-out votes;
    - `predicted`: 1 if the score is at least 0.5, else 0;
    - `evidence`: the nearest neighbours. Examples with identical vectors are merged into one
      entry with their smallest id and toxic fraction.

    Document frequencies are computed over all of `docs`, and identical texts get identical scores.
    A text that is null or has no words gets no neighbours and a vote of 0. Null labels are ignored,
    and conflicting labels resolve to toxic. If there are no toxic examples, every score is 0.
    """
    return _compute_scores(docs, labels, settings).drop("text_key")


def drop_toxic(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> DataFrame:
    """Drop the rows that `score_toxicity` predicts to be toxic, preserving all columns."""
    key = struct(col("doc_id").cast("long").alias("doc_id"), "text_key").alias(
        "row_key"
    )
    toxic = materialise(
        _compute_scores(docs, labels, settings).filter("predicted = 1").select(key)
    )
    rows = docs.select(
        "doc_id", xxhash64("text").alias("text_key"), struct("*").alias("doc")
    )
    return (
        rows.select(key, "doc")
        .join(toxic.distinct(), "row_key", "left_anti")
        .select("doc.*")
    )


def _compute_scores(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    texts = select_id_and_binary_text(docs)
    examples = materialise(
        _sample_training_examples(texts, labels, settings.max_examples)
    )
    vocabulary = select_terms(examples, settings.max_terms)
    vectors = materialise(
        count_terms(texts.withColumn("text_key", xxhash64("text")), vocabulary)
    )
    # Reapplying the limit below only matters when one id maps to multiple texts.
    training = count_terms(examples, vocabulary).orderBy("doc_id", "terms", "counts")
    idf = _compute_idf(vectors, len(vocabulary) + 1)
    classifier = _KnnClassifier(
        training.limit(settings.max_examples).toArrow(), idf, settings
    )
    return vectors.mapInArrow(classifier.score_batches, _SCORED_SCHEMA).select(
        "doc_id",
        "text_key",
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "vote",
        "evidence",
    )


def _sample_training_examples(
    texts: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Sample up to `limit` labelled ids; return `text`, `doc_id` and `toxic` per distinct text."""
    sampled_labels = (
        labels.select(
            "doc_id", (col("toxic").cast("int") > 0).cast("int").alias("toxic")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    return (
        texts.join(broadcast(materialise(sampled_labels)), "doc_id")
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
    )


def _compute_idf(vectors: DataFrame, n_terms: int) -> np.ndarray:
    doc_frequencies = np.zeros(n_terms)
    for term, count in (
        vectors.select(explode("terms")).groupBy("col").count().collect()
    ):
        doc_frequencies[term] = count
    return 1 + np.log((1 + vectors.count()) / (1 + doc_frequencies))


class _KnnClassifier:
    """A k-NN classifier. Examples with identical vectors share one count-weighted index entry."""

    def __init__(
        self, examples: pa.Table, idf: np.ndarray, settings: ToxicitySettings
    ) -> None:
        self._idf, self._settings = idf, settings
        vectors = list(self._vectors(examples))
        rows_by_key = defaultdict(list)
        for row, vector in enumerate(vectors):
            if len(vector[0]):
                rows_by_key[_vector_key(vector)].append(row)
        ids = examples["doc_id"].to_numpy()
        labels = examples["toxic"].to_numpy()
        groups = sorted(
            rows_by_key.values(), key=lambda rows: _top_terms_sort_key(vectors[rows[0]])
        )
        unique_vectors = [vectors[rows[0]] for rows in groups]

        self._ids = np.array([ids[rows].min() for rows in groups], np.int64)
        self._sizes = np.array([len(rows) for rows in groups], np.int64)
        self._toxic = np.array([labels[rows].sum() for rows in groups], np.int64)
        self._index = BlockMaxIndex(unique_vectors, len(idf))
        self._curve = (
            _fit_sigmoid(*self._left_out_votes(unique_vectors))
            if self._toxic.any()
            else None
        )

    def score_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            score_cache: dict[bytes, tuple] = {}
            results = []
            for vector in self._vectors(batch):
                cache_key = _vector_key(vector)
                if cache_key not in score_cache:
                    score_cache[cache_key] = self._score(vector)
                results.append(score_cache[cache_key])
            scores, votes, evidence = zip(*results)
            yield (
                batch.select(["doc_id", "text_key"])
                .append_column("score", pa.array(scores, pa.float64()))
                .append_column("vote", pa.array(votes, pa.float64()))
                .append_column("evidence", pa.array(evidence, _EVIDENCE_TYPE))
            )

    def _vectors(self, rows: pa.Table | pa.RecordBatch) -> Iterator[SparseVector]:
        """Yield L2-normalised TF-IDF vectors with sublinear (log) term frequency scaling."""
        for term_list, counts in zip(rows["terms"], rows["counts"]):
            terms = term_list.values.to_numpy()
            weights = (1 + np.log(counts.values.to_numpy())) * self._idf[terms]
            yield terms, weights / np.sqrt(weights @ weights)

    def _score(self, vector: SparseVector) -> tuple[float, float, list[tuple]]:
        nearest, cosines = self._index.search(vector, self._settings.neighbours)
        sizes = self._sizes[nearest]
        n_toxic = self._toxic[nearest]
        vote, n_entries_used = self._vote(cosines, sizes, n_toxic)
        score = 0.0 if self._curve is None else _sigmoid(self._curve @ (vote, 1))
        evidence = zip(
            self._ids[nearest].tolist(), cosines.tolist(), (n_toxic / sizes).tolist()
        )
        return (
            score,
            vote,
            list(evidence)[: min(n_entries_used, self._settings.evidence)],
        )

    def _vote(
        self, cosines: np.ndarray, sizes: np.ndarray, n_toxic: np.ndarray
    ) -> tuple[float, int]:
        """Return the weighted vote of the k nearest examples and the number of entries used."""
        counts = np.diff(
            np.minimum(np.cumsum(sizes), self._settings.neighbours), prepend=0
        )
        weights = counts / (1 - cosines + _SMOOTHING)
        if not counts.any():
            return 0.0, 0
        return weights @ (
            n_toxic / np.maximum(sizes, 1)
        ) / weights.sum(), np.count_nonzero(counts)

    def _left_out_votes(self, vectors: list[SparseVector]) -> np.ndarray:
        """Compute leave-one-out votes. Returns three rows: votes, labels and example counts."""
        results = []
        for entry, vector in enumerate(vectors):
            nearest, cosines = self._index.search(vector, self._settings.neighbours + 1)
            is_self = nearest == entry
            n_toxic = self._toxic[entry]
            for label, count in enumerate([self._sizes[entry] - n_toxic, n_toxic]):
                if count:
                    loo_counts = (
                        self._sizes[nearest] - is_self,
                        self._toxic[nearest] - is_self * label,
                    )
                    results.append((self._vote(cosines, *loo_counts)[0], label, count))
        return np.array(results, float).T


def _vector_key(vector: SparseVector) -> bytes:
    return vector[0].tobytes() + vector[1].tobytes()


def _top_terms_sort_key(vector: SparseVector) -> tuple[list[int], list[float]]:
    """Return a sort key that groups vectors by their highest-weighted terms."""
    terms, weights = vector
    order = np.argsort(-weights, kind="stable")
    return terms[order].tolist(), weights[order].tolist()


def _sigmoid(value: np.ndarray | float) -> np.ndarray | float:
    return (1 + np.tanh(value / 2)) / 2


def _fit_sigmoid(
    votes: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit the Platt scaling slope and intercept using Newton's method with a bounded step size."""
    n_toxic = counts @ labels
    n_clean = counts @ (1 - labels)
    targets = np.where(labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    features = np.column_stack([votes, np.ones(len(votes))])
    coefficients = np.zeros(2)
    for _ in range(100):
        scores = _sigmoid(features @ coefficients)
        gradient = features.T @ (counts * (scores - targets))
        hessian = (
            features.T * (counts * scores * (1 - scores))
        ) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1, np.abs(step).max())
    return coefficients
