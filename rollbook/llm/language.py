"""Nearest-centroid language identification, with several centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Training
texts are clustered per language, so different lengths and styles get their own centroids. A text
is assigned the language of the centroid with the highest cosine similarity, and is rejected if that
similarity is far below the typical value for its language and size. Centroids are fitted on a
bounded sample; rejection thresholds are calibrated on all labelled texts.
"""

import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.sampling import bottom_k_hashes
from rollbook.llm.texts import sanitize_utf8
from rollbook.llm.vectors import (
    refine_centroids,
    k_means_plus_plus_init,
    normalize_rows,
)
from rollbook.operators.joins import lookup_join
from rollbook.sources.folders import materialize

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 15
_NUM_FEATURES = 2**_FEATURE_BITS
_CHARS_PER_BATCH = 2**18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Unicode has letters in its first four planes only.
_CODE_POINTS = 4 * 2**16
_SPACE = ord(" ")
# Histogram resolution: bins over the cosine range [0, 1], and bins per doubling of n-gram count.
_COSINE_STEPS = 100
_SIZE_STEPS = 4
_PREDICTION_TYPE = "struct<lang_pred: string, score: double, rejected: boolean>"
_PREDICTION_ARROW_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


class NgramCounter:
    """Counts lowercased character 1- to 4-grams, collapsing word separators to a single space."""

    def __init__(self):
        def normalize_char(char: str) -> int:
            return (
                ord(char.lower()[0])
                if unicodedata.category(char)[0] in "LM"
                else _SPACE
            )

        self._folded = np.fromiter(
            map(normalize_char, map(chr, range(_CODE_POINTS))), np.uint32
        )

    def count(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature indices and counts of the hashed n-grams in the full text."""
        code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
        code_points = self._folded[np.minimum(code_points, _CODE_POINTS - 1)]
        is_letter = code_points != _SPACE
        code_points = code_points[
            np.concatenate([[True], is_letter[1:] | is_letter[:-1]])
        ]
        counts = 0
        for start in range(0, len(code_points), _CHARS_PER_BATCH):
            hashes = [
                np.ones(min(_CHARS_PER_BATCH, len(code_points) - start), np.uint32)
            ]
            for offset in range(start, start + _MAX_NGRAM_LENGTH):
                last_chars = code_points[offset : offset + _CHARS_PER_BATCH]
                hashes.append(
                    (hashes[-1][: len(last_chars)] + last_chars) * _HASH_MULTIPLIER
                )
            features = np.concatenate(hashes[1:]) >> np.uint32(32 - _FEATURE_BITS)
            counts += np.bincount(features, minlength=_NUM_FEATURES)
        indices = np.flatnonzero(counts > 0)
        return indices, counts[indices]


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Nearest-centroid classifier. `centroids` has shape (features, centroids). The lists hold each
    centroid's language and that language's typical cosine similarity and n-gram count.
    """

    counter: NgramCounter
    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    usual_cosine: list[float]
    usual_ngrams: list[float]

    def classify(self, text: str | None, tolerance: float) -> tuple[str, float, bool]:
        """Return the predicted language, its cosine similarity, and whether it is rejected."""
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0, True
        features, counts = self.counter.count(text)
        cosines = _cosine_similarities(features, counts, self.idf, self.centroids)
        best = int(cosines.argmax())
        cosine = min(float(cosines[best]), 1.0)
        # For short texts, similarity falls at most with the square root of the n-gram count.
        expected = (
            self.usual_cosine[best]
            * min(len(features) / self.usual_ngrams[best], 1) ** 0.5
        )
        return self.languages[best], cosine, cosine < tolerance * expected


def fit_language_model(
    labelled_df: DataFrame,
    texts_per_language: int = 500,
    centroids_per_language: int = 4,
) -> LanguageModel:
    """Fit a model on `text` and `lang`, using at most `texts_per_language` full texts per language.

    Texts are deduplicated and sampled by hash; rows with no language or no letters are skipped.
    Each language is clustered in its own task, and the model takes 128 KiB per centroid. Rejection
    thresholds are then calibrated in one scan of all labelled texts, without shuffling the texts.
    """
    counter = NgramCounter()

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, text in zip(batch["lang"].to_pylist(), batch["text"]):
                features, counts = (
                    arr.astype(np.int32) for arr in counter.count(text.as_py())
                )
                yield pa.record_batch(
                    {"lang": [language], "ngrams": [features], "counts": [counts]}
                )

    valid_df = labelled_df.filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
    texts = _sample_training_texts(valid_df, texts_per_language)
    sample = materialize(
        texts.mapInArrow(
            count_ngrams, "lang string, ngrams array<int>, counts array<int>"
        )
    )
    idf = _compute_idf(sample)

    def fit_group(group: pa.Table) -> pa.Table:
        return _fit_centroids(group, idf, centroids_per_language)

    schema = "lang string, centroid array<float>"
    fitted = (
        sample.groupBy("lang").applyInArrow(fit_group, schema).toArrow().sort_by("lang")
    )
    matrix = (
        fitted["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FEATURES)
    )
    centroids = matrix.T.copy()
    languages = fitted["lang"].to_pylist()
    histogram = _build_cosine_histogram(valid_df, counter, idf, centroids, languages)
    cosines = [
        step / _COSINE_STEPS
        for step in _weighted_medians(histogram, "cosine", languages)
    ]
    ngrams = [
        2 ** (step / _SIZE_STEPS)
        for step in _weighted_medians(histogram, "size", languages)
    ]
    return LanguageModel(counter, idf, centroids, languages, cosines, ngrams)


def identify_languages(
    documents: DataFrame, model: LanguageModel, tolerance: float = 0.5
) -> DataFrame:
    """Add `lang_pred`, `score` (cosine similarity, 0 to 1) and `rejected`, based only on `text`.

    A text is rejected if its score is below `tolerance` times the expected score. It is still
    assigned the nearest language, with ties broken in code point order. Null texts, texts with no
    letters and all texts under an empty model are rejected as `und` with score 0. Texts are not
    truncated. All rows and columns are preserved, except that the output columns are overwritten.
    """
    prediction = _predict_language(model, tolerance)
    return documents.withColumns(
        {field.name: prediction[field.name] for field in _PREDICTION_ARROW_TYPE}
    )


def filter_known_languages(
    documents: DataFrame, model: LanguageModel, tolerance: float = 0.5
) -> DataFrame:
    """Drop the rows that `identify_languages` rejects, leaving the schema unchanged."""
    return documents.filter(~_predict_language(model, tolerance).rejected)


def _predict_language(model: LanguageModel, tolerance: float):
    @F.arrow_udf(_PREDICTION_TYPE)
    def classify(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model.classify(text.as_py(), tolerance) for text in texts],
            _PREDICTION_ARROW_TYPE,
        )

    return classify(sanitize_utf8())


def _sample_training_texts(valid_df: DataFrame, texts_per_language: int) -> DataFrame:
    """Sample distinct texts per language. Ranking hashes first avoids shuffling unsampled texts."""
    hashed_df = valid_df.select("lang", "text", F.xxhash64("text").alias("hash"))
    smallest_hashes = bottom_k_hashes(hashed_df, "lang", texts_per_language)
    cutoffs = smallest_hashes.groupBy("lang").agg(F.max("hash").alias("last_hash"))
    sampled_df = lookup_join(hashed_df, cutoffs, ["lang"]).filter("hash <= last_hash")
    return sampled_df.select("lang", sanitize_utf8()).distinct()


def _compute_idf(sample: DataFrame) -> np.ndarray:
    counts = (
        sample.select(F.explode("ngrams").alias("ngram"))
        .groupBy("ngram")
        .count()
        .toArrow()
    )
    doc_frequencies = np.zeros(_NUM_FEATURES)
    doc_frequencies[counts["ngram"].to_numpy()] = counts["count"].to_numpy()
    return (1 + np.log((1 + sample.count()) / (1 + doc_frequencies))).astype(np.float32)


def _tf_idf(features: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weights = (1 + np.log(counts.astype(np.float32))) * idf[features]
    return weights / np.linalg.norm(weights)


def _cosine_similarities(
    features: np.ndarray, counts: np.ndarray, idf: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    return _tf_idf(features, counts, idf) @ centroids.take(features, axis=0)


def _fit_centroids(group: pa.Table, idf: np.ndarray, num_centroids: int) -> pa.Table:
    sparse_rows = [
        (features.values.to_numpy(), counts.values.to_numpy())
        for features, counts in zip(group["ngrams"], group["counts"])
    ]
    # Sort so that the model does not depend on row order after the shuffle.
    sparse_rows.sort(key=lambda row: (row[0].tobytes(), row[1].tobytes()))
    vectors = np.zeros((len(sparse_rows), _NUM_FEATURES), np.float32)
    for vector, (features, counts) in zip(vectors, sparse_rows):
        vector[features] = _tf_idf(features, counts, idf)
    initial_centroids = k_means_plus_plus_init(
        vectors, num_centroids, np.random.default_rng(0)
    )
    centroids = normalize_rows(refine_centroids(vectors, initial_centroids))
    language = group["lang"][0].as_py()
    return pa.Table.from_pylist(
        [{"lang": language, "centroid": row} for row in centroids]
    )


def _build_cosine_histogram(
    valid_df: DataFrame,
    counter: NgramCounter,
    idf: np.ndarray,
    centroids: np.ndarray,
    languages: list[str],
) -> pa.Table:
    """Count texts by `lang`, `size` and `cosine` similarity to the nearest centroid of their own
    language. Each language has at most 61 x 101 bins, regardless of the number of texts.
    """
    labels = np.array(languages, object)

    def compute_bin(language: str, text: str) -> list[int]:
        features, counts = counter.count(text)
        cosine = _cosine_similarities(features, counts, idf, centroids)[
            labels == language
        ].max()
        return [
            round(np.log2(len(features)) * _SIZE_STEPS),
            round(cosine * _COSINE_STEPS),
        ]

    def count_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bin_counts = Counter(
            (language, *compute_bin(language, text.as_py()))
            for batch in batches
            for language, text in zip(batch["lang"].to_pylist(), batch["text"])
        )
        if bin_counts:
            columns = [*zip(*bin_counts), list(bin_counts.values())]
            yield pa.record_batch(columns, ["lang", "size", "cosine", "count"])

    texts = valid_df.select("lang", sanitize_utf8())
    partial_df = texts.mapInArrow(
        count_bins, "lang string, size long, cosine long, count long"
    )
    return (
        partial_df.groupBy("lang", "size", "cosine")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )


def _weighted_medians(
    histogram: pa.Table, column: str, languages: list[str]
) -> Iterator[int]:
    """Yield each language's median of `column`, weighting bins by the square root of their count.

    Exact and near duplicates concentrate in a few bins. With raw counts they would dominate the
    median and cause other texts in the same language to be rejected.
    """
    for language in languages:
        bins = histogram.filter(pc.equal(histogram["lang"], language)).sort_by(column)
        cum_weights = np.sqrt(bins["count"].to_numpy()).cumsum()
        yield bins[column][
            int(np.searchsorted(cum_weights, cum_weights[-1] / 2))
        ].as_py()
