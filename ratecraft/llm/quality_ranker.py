"""Score document quality with a Bradley-Terry ranking model.

A document's *strength* is a weighted sum of its text features, and the probability that one
document is preferred to another is the logistic function of their strength difference. Weights are
fitted to preference pairs by minimizing logistic loss. Only differences are learned, so the
classification threshold is chosen afterwards, as a quantile of the strengths of the whole corpus.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    lit,
)

from ratecraft.llm.arrays import (
    distinct,
    map_texts,
    text_bytes,
    to_lists,
    to_matrix,
    hash_windows,
    hash_words,
)
from ratecraft.llm.frames import SAMPLE_ORDER, bounded_sample

# The relative frequency of each character class in a text is a feature.
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".,;:",
    "!?",
    "#*$%&|<>",
    "()[]{}=_/\\@+~^`",
)
NUM_SHAPE_FEATURES = 5
WORD_BUCKET_BITS = 8
# Scale down word frequencies so they are regularized more strongly than the other features.
WORD_SCALE = 0.25
NUM_FEATURES = len(CHARACTER_CLASSES) + NUM_SHAPE_FEATURES + 2**WORD_BUCKET_BITS
MAX_NEWTON_STEPS = 50
BINS_PER_UNIT = 256


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a row of features in [0, 1] for each full text, or all zeros for an empty text."""
    data, byte_offsets = text_bytes(texts)
    word_hashes, word_offsets = hash_words(texts)
    trigrams = hash_windows(word_hashes, 3)
    buckets = (word_hashes >> (64 - WORD_BUCKET_BITS)).view(np.int64)
    byte_freqs = np.zeros((len(texts), 256))
    shape_features = np.zeros((len(texts), NUM_SHAPE_FEATURES))
    word_freqs = np.zeros((len(texts), 2**WORD_BUCKET_BITS))
    for row in np.flatnonzero(np.diff(word_offsets)):
        start, end = word_offsets[row : row + 2].tolist()
        doc_words = word_hashes[start:end]
        doc_trigrams = trigrams[start : max(start, end - 2)]
        doc_bytes = data[byte_offsets[row] : byte_offsets[row + 1]]
        byte_freqs[row] = np.bincount(doc_bytes, minlength=256) / len(doc_bytes)
        word_freqs[row] = np.bincount(
            buckets[start:end], minlength=2**WORD_BUCKET_BITS
        ) / len(doc_words)
        shape_features[row] = (
            1 / math.sqrt(len(doc_words)),
            len(doc_words) / len(doc_bytes),
            1 - len(distinct(doc_words)) / len(doc_words),
            (len(doc_trigrams) - len(distinct(doc_trigrams))) / len(doc_words),
            np.count_nonzero(doc_words[1:] == doc_words[:-1]) / len(doc_words),
        )
    class_freqs = [
        byte_freqs[:, list(chars.encode())].sum(axis=1) for chars in CHARACTER_CLASSES
    ]
    return np.hstack(
        [np.sqrt(class_freqs).T, shape_features, WORD_SCALE * np.sqrt(word_freqs)]
    )


def pairs_from_labels(
    labels: DataFrame, max_labels: int = 4000, pairs_per_doc: int = 4
) -> DataFrame:
    """Build ``winner_id``/``loser_id`` pairs that prefer ``quality`` 1 over 0.

    Samples at most ``max_labels`` documents, half from each class where available. Each document in
    the majority class is paired ``pairs_per_doc`` times. Other label values are ignored.
    """
    labels = (
        labels.select("doc_id", "quality").filter(col("quality").isin(0, 1)).dropna()
    )
    sample = bounded_sample(labels, ["doc_id"], max_labels, balance="quality")
    sample = sample.orderBy(SAMPLE_ORDER, "quality").limit(max_labels).toArrow()
    doc_ids = sample["doc_id"].to_numpy()
    is_positive = sample["quality"].to_numpy() == 1
    ids_by_class = doc_ids[is_positive], doc_ids[~is_positive]
    num_pairs = (
        pairs_per_doc * max(map(len, ids_by_class))
        if all(map(len, ids_by_class))
        else 0
    )
    rng = np.random.default_rng(0)
    pair_ids = [rng.permutation(np.resize(ids, num_pairs)) for ids in ids_by_class]
    return labels.sparkSession.createDataFrame(
        pa.table(pair_ids, ["winner_id", "loser_id"])
    )


def fit_ranker(
    docs: DataFrame, pairs: DataFrame, max_pairs: int = 8000, ridge: float = 1e-4
) -> np.ndarray:
    """Fit feature weights on at most ``max_pairs`` pairs of ``winner_id`` and ``loser_id``.

    Pairs with an id missing from ``docs`` are ignored. If no pairs remain, all weights are 0.
    """
    id_columns = ["winner_id", "loser_id"]
    sample_df = bounded_sample(pairs.select(id_columns).dropna(), id_columns, max_pairs)
    sample_df = sample_df.orderBy(SAMPLE_ORDER).limit(max_pairs).select(id_columns)
    sampled_ids_df = broadcast(
        sample_df.select(explode(array(*id_columns)).alias("doc_id"))
    )
    texts_df = docs.select("doc_id", "text").join(sampled_ids_df, "doc_id", "left_semi")
    features = map_texts(
        lambda texts: to_lists(extract_text_features(texts)), "text", "array<double>"
    )
    doc_features = texts_df.select("doc_id", features.alias("features"))
    doc_features = doc_features.groupBy("doc_id").agg(F.max("features")).toArrow()

    row_by_id = {doc_id: row for row, doc_id in enumerate(doc_features[0].to_pylist())}
    row_pairs = [
        (row_by_id[a], row_by_id[b])
        for a, b in sample_df.collect()
        if a in row_by_id and b in row_by_id
    ]
    if not row_pairs:
        return np.zeros(NUM_FEATURES)
    matrix, (winners, losers) = (
        to_matrix(doc_features[1], NUM_FEATURES),
        np.array(row_pairs).T,
    )
    return _minimize_logistic_loss(matrix[winners] - matrix[losers], ridge)


def with_strength(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add or replace ``strength``, computed from ``text`` alone. Text with no words gets 0."""

    def compute_strengths(texts: pa.Array) -> pa.Array:
        return pa.array((extract_text_features(texts) * weights).sum(axis=1))

    return docs.withColumn("strength", map_texts(compute_strengths, "text", "double"))


@dataclass(frozen=True)
class StrengthDistribution:
    """A fine-grained histogram of all document strengths, with good and bad label counts per bin.

    Features are bounded, so the number of bins depends on the weights and not on the corpus.
    """

    bins: np.ndarray
    docs: np.ndarray
    good: np.ndarray
    bad: np.ndarray

    @classmethod
    def of(
        cls, ranked_df: DataFrame, labels: DataFrame | None = None
    ) -> "StrengthDistribution":
        """Build the histogram from all rows of ``ranked_df``. Conflicting labels count as bad."""
        ranked_df = ranked_df.select(
            "doc_id", floor(col("strength") * BINS_PER_UNIT).alias("bin")
        )
        if labels is None:
            ranked_df = ranked_df.withColumn("quality", lit(None))
        else:
            labels = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
            ranked_df = ranked_df.join(labels, "doc_id", "left")
        counts = (
            count("*"),
            count_if(col("quality") == 1),
            count_if(col("quality") == 0),
        )
        histogram = ranked_df.groupBy("bin").agg(*counts).toArrow().sort_by("bin")
        return cls(*(column.to_numpy() for column in histogram.columns))

    def threshold(self, quantile: float) -> float:
        """Return the approximate strength threshold at ``quantile``. Ties are never split."""
        if not len(self.bins):
            return 0.0
        split_index = np.abs(
            _prefix_sums(self.docs) - quantile * self.docs.sum()
        ).argmin()
        edges = np.r_[
            self.bins[0] - BINS_PER_UNIT, self.bins, self.bins[-1] + BINS_PER_UNIT
        ]
        return (
            float(edges[split_index] + 1 + edges[split_index + 1]) / 2 / BINS_PER_UNIT
        )

    def best_quantile(self) -> float:
        """Return the quantile with the fewest misclassifications, breaking ties by widest bin gap."""
        if not len(self.bins):
            return 0.0
        errors = _prefix_sums(self.good) + self.bad.sum() - _prefix_sums(self.bad)
        gaps = np.r_[np.inf, np.diff(self.bins), 0]
        return float(
            _prefix_sums(self.docs)[np.lexsort((-gaps, errors))[0]] / self.docs.sum()
        )


def classify(
    ranked_df: DataFrame, threshold: float, score_cutoff: float = 0.3
) -> DataFrame:
    """Add or replace ``score`` and ``predicted``. The score increases from 0 to 1 with ``strength``
    and equals ``score_cutoff`` at ``threshold``. ``predicted`` is 1 at or above the cutoff, else 0.
    """
    log_odds = col("strength") - threshold + math.log(score_cutoff / (1 - score_cutoff))
    scored_df = ranked_df.withColumn("score", 1 / (1 + exp(-log_odds)))
    return scored_df.withColumn("predicted", (col("score") >= score_cutoff).cast("int"))


def _prefix_sums(counts: np.ndarray) -> np.ndarray:
    return np.append(0, counts.cumsum())


def _minimize_logistic_loss(feature_diffs: np.ndarray, ridge: float) -> np.ndarray:
    """Minimize the mean of log(1 + exp(-margin)) plus a ridge penalty using Newton's method."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -feature_diffs @ weights).mean()
            + ridge / 2 * weights @ weights
        )

    weights = np.zeros(feature_diffs.shape[1])
    for _ in range(MAX_NEWTON_STEPS):
        error_probs = np.exp(-np.logaddexp(0, feature_diffs @ weights))
        gradient = ridge * weights - feature_diffs.T @ error_probs / len(error_probs)
        hessian = (
            (feature_diffs.T * (error_probs * (1 - error_probs)))
            @ feature_diffs
            / len(error_probs)
        )
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights
