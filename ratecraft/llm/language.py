"""Language identification by kernel ridge regression on a string kernel.

The blended-spectrum presence kernel counts the distinct character n-grams, of one to four
characters, that two texts have in common; it is normalised so that self-similarity is 1. A
one-vs-rest regression is fitted per language. The Nyström method restricts each to a sum of
kernels with a few landmark texts, so fitting solves one small linear system.

Scoring needs ``K @ coefficients`` for the kernel ``K = presence @ landmarks.T``. The last two
factors are multiplied once, which leaves one sparse matrix product per batch of whole texts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct

from ratecraft.llm.arrays import distinct, map_texts, to_lists, to_matrix
from ratecraft.llm.frames import (
    SAMPLE_ORDER,
    bounded_sample,
    broadcast_model,
    unique_column_name,
)
from ratecraft.sources.scratch import materialize, release

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
MAX_NGRAM_LENGTH = 4
# N-grams are hashed to this many bits; the rest of a 32-bit key is the text's index in its slice.
NGRAM_HASH_BITS = 18
NGRAM_BUCKETS = 2**NGRAM_HASH_BITS
LANGUAGES_PER_PRODUCT = 8
GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)
ASCII_NON_LETTERS_TO_SPACE = bytes(
    code if code > 0x7F or chr(code).isalpha() else 0x20 for code in range(256)
)


class NgramPresenceMatrix:
    """A sparse text-by-n-gram presence matrix with L2-normalised rows."""

    def __init__(self, texts: pa.Array) -> None:
        padded = [f" {text.lower()} " for text in texts.to_pylist()]
        joined = "".join(padded).encode().translate(ASCII_NON_LETTERS_TO_SPACE).decode()
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        lengths = np.array([len(text) for text in padded])
        row_keys = np.arange(len(padded) + 1, dtype=np.uint32) << NGRAM_HASH_BITS
        row_bits = np.repeat(row_keys[:-1], lengths)
        last_positions = np.cumsum(lengths) - 1

        keys = np.empty((MAX_NGRAM_LENGTH, len(code_points)), np.uint32)
        suffix_hashes = np.zeros_like(code_points)
        for ngram_keys in keys:
            hashes = (suffix_hashes + code_points) * GOLDEN_RATIO_32
            np.bitwise_or(hashes >> (32 - NGRAM_HASH_BITS), row_bits, out=ngram_keys)
            # An n-gram that would cross the end of its text repeats a shorter one instead.
            suffix_hashes[:-1] = hashes[1:] ^ (hashes[1:] >> 15)
            suffix_hashes[last_positions] = 0
        keys = distinct(keys.ravel())
        self.offsets = np.searchsorted(keys, row_keys)
        self.grams = (keys & (NGRAM_BUCKETS - 1)).view(np.int32)
        self.norms = np.sqrt(np.diff(self.offsets))

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by the transpose of ``weights``, a matrix with one column per n-gram."""
        blocks = np.array_split(weights, -(-len(weights) // LANGUAGES_PER_PRODUCT))
        starts = self.offsets[:-1]
        sums = [
            np.add.reduceat(block.take(self.grams, axis=1), starts, axis=1)
            for block in blocks
        ]
        return (np.vstack(sums) / self.norms).T

    def rows(self) -> pa.Array:
        """Return the hashed n-grams of each text."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.grams)


class Landmarks:
    """A bitmap of the landmark texts' n-grams, with one bit per n-gram and landmark."""

    def __init__(self, ngrams: list[np.ndarray]) -> None:
        self.norms = np.sqrt([len(row) for row in ngrams])
        self.bits = np.zeros((NGRAM_BUCKETS, -(-len(ngrams) // 8)), np.uint8)
        for index, row in enumerate(ngrams):
            self.bits[row, index // 8] |= 0x80 >> index % 8

    def kernel(self, ngrams: list[np.ndarray]) -> np.ndarray:
        """Compute the kernel between each text, given as its n-grams, and every landmark."""
        overlaps = [
            np.unpackbits(self.bits.take(row, axis=0), axis=1).sum(
                axis=0, dtype=np.uint32
            )
            / np.sqrt(len(row))
            for row in ngrams
        ]
        return np.array(overlaps)[:, : len(self.norms)] / self.norms


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier with one row of n-gram weights per language."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Predict each text's language, scored by its share of all positive regression outputs."""
        outputs = NgramPresenceMatrix(texts).times(self.weights)
        clipped = np.maximum(outputs, 0)
        score = clipped.max(axis=1) / np.maximum(
            clipped.sum(axis=1), np.finfo(float).tiny
        )
        language = pa.array(self.languages).take(outputs.argmax(axis=1))
        has_letter = pc.match_substring_regex(texts, LETTER_PATTERN)
        fields = pc.if_else(has_letter, language, UNDETERMINED), pc.if_else(
            has_letter, score, 0.0
        )
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])


def fit_language_model(
    docs: DataFrame,
    max_examples: int = 4096,
    landmarks: int = 256,
    ridge: float = 0.05,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a model that predicts ``lang`` from ``text``, on at most ``max_examples`` documents.

    The sample is chosen by ``doc_id`` and stratified evenly over the ``max_languages`` most common
    languages, which bounds the model size even with many spurious labels. Rows with a null language
    or no letters are ignored; if no rows remain, the model predicts ``und`` for every text.
    """
    labelled = docs.select("doc_id", "lang", "text").filter(col("lang").isNotNull())
    sample = bounded_sample(labelled, ["doc_id"], max_examples, "lang", max_languages)
    sample = materialize(sample.filter(col("text").rlike(LETTER_PATTERN)))
    ngrams_col = map_texts(
        lambda texts: NgramPresenceMatrix(texts).rows(), "text", "array<int>"
    )
    ngrams = _to_numpy_arrays(
        sample.orderBy(SAMPLE_ORDER).limit(landmarks).select(ngrams_col).toArrow()[0]
    )
    if not ngrams:
        return LanguageModel((UNDETERMINED,), np.zeros((1, NGRAM_BUCKETS), np.float32))

    basis = broadcast_model(docs.sparkSession, Landmarks(ngrams))

    def compute_kernel_rows(texts: pa.Array) -> pa.Array:
        return to_lists(
            basis.value.kernel(_to_numpy_arrays(NgramPresenceMatrix(texts).rows()))
        )

    kernel_col = map_texts(compute_kernel_rows, "text", "array<double>").alias("kernel")
    examples = sample.select(SAMPLE_ORDER, "lang", kernel_col).orderBy(SAMPLE_ORDER)
    examples = examples.limit(max_examples).toArrow()
    release(sample)

    kernel = to_matrix(examples["kernel"], len(ngrams))
    languages, label_indices = np.unique(
        examples["lang"].to_numpy(), return_inverse=True
    )
    one_hot_labels = np.eye(len(languages))[label_indices]
    system = kernel.T @ kernel + ridge * basis.value.kernel(ngrams)
    # Use least squares, because duplicate landmarks make the system singular.
    coefficients = np.linalg.lstsq(system, kernel.T @ one_hot_labels, rcond=1e-12)[0]
    weights = np.zeros((len(languages), NGRAM_BUCKETS))
    for row, landmark_coefficients in zip(ngrams, coefficients):
        weights[:, row] += landmark_coefficients[:, None] / np.sqrt(len(row))
    return LanguageModel(tuple(languages), weights.astype(np.float32))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and a ``score`` from 0 to 1, using only each row's ``text``.

    A text that is null or has no letters gets ``und`` and 0. Ties go to the language that sorts
    first. The model is broadcast; it takes one megabyte per language.
    """
    model_bc = broadcast_model(docs.sparkSession, model)
    pred_col = unique_column_name(docs, "verdict")
    result_type = "struct<lang_pred: string, score: double>"
    prediction = map_texts(
        lambda texts: model_bc.value.predict(texts), "text", result_type
    )
    fields = {name: col(pred_col)[name] for name in ("lang_pred", "score")}
    return docs.withColumn(pred_col, prediction).withColumns(fields).drop(pred_col)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Keep rows whose detected language scores at least ``min_score``, imputing a null ``lang``."""
    scored = identify_language(docs.select(struct("*").alias("row"), "text"), model)
    filtered = scored.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    )
    imputed_row = col("row").withField("lang", coalesce("row.lang", "lang_pred"))
    return filtered.select(imputed_row.alias("row")).select("row.*")


def _to_numpy_arrays(lists: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [row.values.to_numpy() for row in lists]
