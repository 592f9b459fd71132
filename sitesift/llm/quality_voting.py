"""Document quality scoring by k-nearest neighbours in a latent semantic analysis (LSA) space.

The projection is fitted on term statistics from the full corpus. A bounded set of labelled
reference documents is embedded and broadcast, and every document is compared with all of them.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from sitesift.llm.arrays import (
    Words,
    to_byte_buffers,
    hash_strings,
    mix64,
    hash_ngrams,
    text_slices,
)
from sitesift.llm.columns import annotate, map_batches

ACCEPT_THRESHOLD = 0.7

# Terms come from three feature groups: words, word shapes, and the distance to each bigram's
# previous occurrence. Each group is hashed into its own buckets.
_WORD_BUCKETS = 256
_SHAPE_BUCKETS = 120
_ECHO_BUCKETS = 8
_N_TERMS = _WORD_BUCKETS + _SHAPE_BUCKETS + _ECHO_BUCKETS
_BYTE_CLASS = np.array(
    [
        0 if n > 127 or chr(n).isalpha() else 1 if chr(n).isdigit() else n
        for n in range(256)
    ],
    np.uint64,
)

# Quantizing vectors to this step makes dot products exact regardless of summation order, so
# identical texts tie exactly and scores do not depend on how rows are batched.
_QUANTIZATION_STEP = 2.0**-24
_PRODUCTS_PER_BLOCK = 1 << 20


@dataclass(frozen=True)
class QualityModel:
    """A projection from term frequencies to the LSA space, plus labelled unit reference vectors."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    n_dimensions: int = 32,
    max_references: int = 20_000,
) -> QualityModel:
    """Fit the LSA projection on all of ``docs`` and embed the labelled documents as references.

    ``labels`` is the output of ``labels.training_labels``. To bound the broadcast size, at most
    ``max_references`` labelled documents are used, selected by lowest id hash.
    Labels for missing documents and for texts with no words are ignored.
    """
    projection = _fit_lsa_projection(docs, n_dimensions)

    def embed_batch(texts: pa.Array) -> list:
        return [list(_embed(texts, projection))]

    sort_keys = (xxhash64("doc_id"), "doc_id")
    matched_df = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    # Pre-filter on the same hash to limit the input to the single task that applies the limit.
    fraction = (2 * max_references + 100) / max(matched_df.count(), 1)
    candidates_df = matched_df.where(sort_keys[0] / 2.0**64 + 0.5 <= fraction)
    sample_df = broadcast(candidates_df.orderBy(*sort_keys).limit(max_references))
    embedded_df = annotate(
        docs.select("doc_id", "text").join(sample_df, "doc_id"),
        embed_batch,
        "vector array<double>",
    )
    # A doc_id may appear in multiple rows, so reapply the limit after the join.
    references_df = embedded_df.select("doc_id", "label", "vector").distinct()
    table = references_df.orderBy(*sort_keys, "vector").limit(max_references).toArrow()
    vectors = pc.list_flatten(table["vector"]).to_numpy().reshape(-1, n_dimensions)
    has_words = vectors.any(axis=1)
    return QualityModel(
        projection, vectors[has_words], table["label"].to_numpy()[has_words]
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    n_neighbours: int = 15,
    threshold: float = ACCEPT_THRESHOLD,
) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``, which is 1 if ``score >= threshold``.

    The score is the mean label of the ``n_neighbours`` nearest references, weighted by cosine
    similarity. References tied with the last neighbour are included. The score depends only on
    the full text, so duplicate rows get the same score. Null or blank text scores 0. If the model
    has no references, all other texts score 1. Existing ``score`` and ``predicted`` columns are
    replaced. Empty input gives empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(asdict(model))

    def score_batch(texts: pa.Array) -> list:
        local_model = QualityModel(**broadcast_model.value)
        scores = _knn_scores(
            _embed(texts, local_model.projection), local_model, n_neighbours
        )
        return [scores, (scores >= threshold).astype(np.int32)]

    return annotate(docs, score_batch, "score double, predicted int")


def _knn_scores(
    vectors: np.ndarray, model: QualityModel, n_neighbours: int
) -> np.ndarray:
    has_words = vectors.any(axis=1)
    n_references = len(model.labels)
    if not n_references:
        return has_words.astype(float)
    scores = has_words * model.labels.mean()
    query_rows = np.flatnonzero(has_words)
    kth = -min(n_neighbours, n_references)
    block_size = max(1, _PRODUCTS_PER_BLOCK // n_references)
    for start in range(0, len(query_rows), block_size):
        rows = query_rows[start : start + block_size]
        cosines = vectors[rows] @ model.vectors.T
        neighbours = np.flatnonzero(
            cosines >= np.partition(cosines, kth, axis=1)[:, [kth]]
        )
        row_idx, reference_idx = np.divmod(neighbours, n_references)
        weights = cosines[row_idx, reference_idx].clip(0)
        weight_sums = np.bincount(row_idx, weights)
        positive_sums = np.bincount(row_idx, weights * model.labels[reference_idx])
        scores[rows] = np.divide(
            positive_sums, weight_sums, out=scores[rows], where=weight_sums > 0
        )
    return scores


def _embed(texts: pa.Array, projection: np.ndarray) -> np.ndarray:
    latent = _term_frequencies(texts) @ projection
    norms = np.linalg.norm(latent, axis=1, keepdims=True)
    return (
        np.rint(latent / np.maximum(norms, 1e-12) / _QUANTIZATION_STEP)
        * _QUANTIZATION_STEP
    )


def _fit_lsa_projection(docs: DataFrame, n_dimensions: int) -> np.ndarray:
    """Return the top singular vectors of the corpus TF-IDF matrix, scaled by IDF.

    Tasks aggregate document frequencies and term products as integers, so the sums are exact.
    Only the totals, a fixed ``_N_TERMS`` rows, are collected to the driver.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((_N_TERMS, _N_TERMS + 2), np.int64)
        for batch in batches:
            for _, texts in text_slices(batch["text"]):
                terms = np.rint(_term_frequencies(texts) * 1024)
                counts = [
                    np.count_nonzero(terms, axis=0),
                    np.full(_N_TERMS, len(terms)),
                ]
                total += np.column_stack([terms.T @ terms, *counts]).astype(np.int64)
        if total.any():
            yield pa.record_batch({"term": np.arange(_N_TERMS), "sums": list(total)})

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_N_TERMS + 2, np.int64)
        for batch in batches:
            total += (
                batch["sums"].flatten().to_numpy().reshape(len(batch), -1).sum(axis=0)
            )
        yield pa.record_batch({"term": batch["term"][:1], "sums": [total]})

    schema = "term long, sums array<long>"
    totals = np.zeros((_N_TERMS, _N_TERMS + 2))
    partial_sums_df = map_batches(docs.select("text"), compute_partial_sums, schema)
    for row in (
        partial_sums_df.groupBy("term")
        .applyInArrow(merge_partial_sums, schema)
        .collect()
    ):
        totals[row.term] = row.sums
    gram_matrix = totals[:, :-2]
    doc_frequencies = totals[:, -2]
    n_docs = totals[:, -1]
    idf = 1 + np.log((1 + n_docs) / (1 + doc_frequencies))
    _, eigenvectors = np.linalg.eigh(gram_matrix * np.outer(idf, idf))
    return idf[:, None] * eigenvectors[:, -n_dimensions:]


def _term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return the square roots of term frequencies within each feature group, one row per text."""
    words = Words.split(texts)
    rows = words.rows()
    hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.codes]
    feature_groups = (
        (hashes % _WORD_BUCKETS, _WORD_BUCKETS),
        (
            (_shape_hashes(words.vocabulary) % _SHAPE_BUCKETS)[words.codes],
            _SHAPE_BUCKETS,
        ),
        (_bigram_repeat_distances(hashes, rows), _ECHO_BUCKETS),
    )
    counts = [
        np.bincount(
            rows * n + buckets.astype(np.int64), minlength=len(texts) * n
        ).reshape(-1, n)
        for buckets, n in feature_groups
    ]
    return np.sqrt(np.hstack(counts) / np.maximum(np.diff(words.offsets), 1)[:, None])


def _shape_hashes(vocabulary: pa.Array) -> np.ndarray:
    """Hash each word's case and its first and last byte class (letter, digit or exact symbol)."""
    data, offsets = to_byte_buffers(vocabulary)
    classes = _BYTE_CLASS[np.append(data, np.uint8(0))[[offsets[:-1], offsets[1:] - 1]]]
    is_lower, is_upper = (
        np.asarray(check(vocabulary)).astype(np.uint64)
        for check in (pc.utf8_is_lower, pc.utf8_is_upper)
    )
    return mix64(classes[0] << 10 | classes[1] << 2 | is_lower << 1 | is_upper)


def _bigram_repeat_distances(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return each bigram's log-scale distance to its last occurrence in the text, or 0 if new."""
    starts = np.flatnonzero(rows[1:] == rows[:-1])
    bigram_hashes = mix64(hash_ngrams(hashes, 2)[starts]) + rows[starts].astype(
        np.uint64
    )
    # Sorting keys with the position in their low bits is much faster than a stable argsort.
    position_bits = len(hashes).bit_length()
    keys = np.sort(bigram_hashes << position_bits | starts.astype(np.uint64))
    positions = (keys & ((1 << position_bits) - 1)).astype(np.int64)
    repeat_idx = np.flatnonzero(keys[1:] >> position_bits == keys[:-1] >> position_bits)
    buckets = np.zeros(len(hashes), np.int64)
    distances = positions[repeat_idx + 1] - positions[repeat_idx]
    buckets[positions[repeat_idx + 1]] = 1 + np.ceil(np.log2(distances) / 2)
    return buckets.clip(max=_ECHO_BUCKETS - 1)
