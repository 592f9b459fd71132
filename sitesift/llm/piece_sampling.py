"""Sample distinct SentencePiece segmentations of each text, and decode them."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sitesift.functions.expressions import batch_udf
from sitesift.llm.arrays import mix64, text_slices
from sitesift.llm.columns import map_batches
from sitesift.llm.piece_lattice import Lattice, gumbel_top_k
from sitesift.llm.piece_vocabulary import PieceVocabulary
from sitesift.llm.tokenizer_files import read_tokenizer

_SAMPLE_SCHEMA = (
    "doc_id long, sample int, ids binary, n_pieces int, log_prob double, "
    "log_inclusion double, round_trip boolean"
)
_LATTICE_BYTES = 1 << 20


def sample_segmentations(
    docs: DataFrame,
    model_path: str,
    n_samples: int = 3,
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Encode each full ``text`` as up to ``n_samples`` distinct segmentations, one per row.

    Segmentations are sampled without replacement, in proportion to the product of their piece
    probabilities raised to ``alpha``. Returns ``doc_id``; ``sample``, a zero-based index in
    sampling order; ``ids`` and ``n_pieces``; ``log_prob``; ``log_inclusion``, such that
    weights ``exp(log_prob - log_inclusion)`` give unbiased estimates; and ``round_trip``,
    whether the ids decode to the original text. Other columns are dropped.

    ``ids`` are packed in the format trainers read: little-endian, two bytes each if the
    vocabulary fits and four otherwise. This is cheaper to write than arrays; see ``unpack_ids``.

    Sampling depends only on ``seed``, ``doc_id`` and the text, so task retries and duplicate
    rows produce the same samples. A null id is a valid key. A text with fewer than ``n_samples``
    segmentations yields all of them, and null or empty text yields one sample with no pieces.
    Empty input gives empty output. Very long texts are not truncated, but are slow to encode if
    they contain no spaces.
    """
    if n_samples < 1:
        raise ValueError("n_samples must be at least 1")
    broadcast_vocab = _broadcast_vocabulary(docs.sparkSession, model_path)
    schema = to_arrow_schema(StructType.fromDDL(_SAMPLE_SCHEMA))

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = PieceVocabulary(**broadcast_vocab.value)
        for batch in batches:
            seeds = batch["key"].to_numpy().view(np.uint64)
            for rows, texts in text_slices(batch["text"], _LATTICE_BYTES):
                row_idx, *columns = _sample_batch(
                    texts, seeds[rows], vocabulary, n_samples, alpha
                )
                yield pa.record_batch(
                    [batch["doc_id"][rows].take(row_idx), *columns], schema
                )

    doc_id = col("doc_id").cast("long")
    seeded_df = docs.select(doc_id, "text", xxhash64(doc_id, lit(seed)).alias("key"))
    return map_batches(seeded_df, sample_partition, _SAMPLE_SCHEMA)


def decode_pieces(
    df: DataFrame, model_path: str, ids: str = "ids", text: str = "text"
) -> DataFrame:
    """Decode the packed ``ids`` into the ``text`` column, replacing it if it exists.

    Nulls are preserved. Unknown and control ids are skipped, and invalid UTF-8 bytes are
    replaced with U+FFFD.
    """
    broadcast_vocab = _broadcast_vocabulary(df.sparkSession, model_path)

    def decode_batch(packed: pa.Array) -> list[str | None]:
        decoded = PieceVocabulary(**broadcast_vocab.value).decode(packed)
        return [
            None if data is None else data.decode(errors="replace") for data in decoded
        ]

    return df.withColumn(text, batch_udf(decode_batch, "string")(ids))


def unpack_ids(df: DataFrame, model_path: str, ids: str = "ids") -> DataFrame:
    """Convert the packed ``ids`` column to integer arrays, preserving nulls."""
    broadcast_vocab = _broadcast_vocabulary(df.sparkSession, model_path)

    def unpack_batch(packed: pa.Array) -> pa.Array:
        return (
            PieceVocabulary(**broadcast_vocab.value)
            .unpack(packed)
            .cast(pa.list_(pa.int32()))
        )

    return df.withColumn(ids, arrow_udf(unpack_batch, "array<int>")(ids))


def _broadcast_vocabulary(spark: SparkSession, model_path: str) -> Broadcast:
    vocabulary = PieceVocabulary.parse(read_tokenizer(spark, model_path))
    return spark.sparkContext.broadcast(vars(vocabulary))


def _sample_batch(
    texts: pa.Array,
    seeds: np.ndarray,
    vocabulary: PieceVocabulary,
    n_samples: int,
    alpha: float,
) -> list:
    """Return each sample's row index in ``texts``, followed by the sample columns."""
    lattice = Lattice(texts, vocabulary, alpha)
    walks = [
        lattice.random_walks(mix64(seeds + np.uint64(n))) for n in range(n_samples)
    ]
    samples = [
        (row, rank, *sample)
        for row, (seed, *row_walks) in enumerate(zip(seeds.tolist(), *walks))
        for rank, sample in enumerate(
            gumbel_top_k(lattice, row_walks, np.random.default_rng(seed))
        )
    ]
    row_idx, ranks, pieces, log_probs, log_inclusions = map(list, zip(*samples))
    ids = vocabulary.pack(pieces)
    originals = texts.cast(pa.binary()).to_pylist()
    round_trip = [
        text == originals[row] for row, text in zip(row_idx, vocabulary.decode(ids))
    ]
    return [
        row_idx,
        ranks,
        ids,
        list(map(len, pieces)),
        log_probs,
        log_inclusions,
        round_trip,
    ]
