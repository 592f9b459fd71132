"""Detect documents that contain an exact or near-duplicate copy of a benchmark item."""

import warnings
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    length,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    try_divide,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sitesift.llm.arrays import (
    Words,
    bounded_slices,
    lengths_to_offsets,
    ranges,
    hash_ngrams,
    text_slices,
)
from sitesift.llm.bit_filters import KeyFilter, build_bit_filter
from sitesift.llm.columns import annotate, map_batches, columns_except
from sitesift.llm.edit_embedding import ExactHash, WalkHash, find_closest_passage
from sitesift.scaling import (
    Measured,
    unskewed_lookup_join,
    lookup_join,
    materialize,
    measure,
    scratch_tables,
)
from sitesift.session import get_shuffle_partitions

_MATCH_SCHEMA = "item_id long, edits int, item_words int, end_word int"
_MATCHES_TYPE = f"array<struct<{_MATCH_SCHEMA}>>"
_DIGEST_EXPR = "unhex(sha2(text, 256)) AS digest"
# Random walks over longer windows diverge too often, so longer items are indexed in chunks.
_MAX_WINDOW_SIZE = 96
_INDEXED_PAIR_SLOTS = 1 << 21
_SLOTS_PER_PAIR = 8
_COORDINATES_PER_BLOCK = 1 << 21
_COLLISIONS_PER_BLOCK = 1 << 20
# Matches characters of scripts written without spaces, and non-ASCII whitespace.
_UNSEGMENTED_SCRIPT_CHAR = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Bopomofo}\p{Yi}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"
    r"\p{Tibetan}\p{Javanese}\p{Balinese}\p{Tai_Tham}\p{Tai_Le}\p{New_Tai_Lue}\x{85}]|[^\PZ ]"
)


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_rate: float = 0.2,
    recall: float = 0.99,
    min_words: int = 1,
    index_bytes: int = 4 << 20,
    min_lone_letters: int = 8,
) -> DataFrame:
    """Add ``matches`` and ``contaminated`` columns, replacing any with the same names.

    A text matches an item of ``benchmark`` (``item_id, text``) if the word-level edit distance
    to some passage is at most ``max_edit_rate`` times the item's word count. Case, punctuation
    and whitespace are ignored. ``matches`` is a sorted array of ``item_id, edits, item_words,
    end_word``. Candidates are item-sized windows whose random-walk embedding shares a hash key
    with the item's. Exact copies always share one, and copies at the edit limit do so with
    probability ``recall``. Each candidate is verified by exact edit distance.

    Every row is kept and evaluated independently, regardless of length, so empty input gives
    empty output. Null or empty texts are never contaminated. In scripts without spaces, each
    letter counts as a word. Items too short to allow one edit, or with fewer than ``min_words``
    words, require an exact match. Items with no words, or a single word of fewer than
    ``min_lone_letters`` letters, are no evidence of contamination, so they are skipped and counted
    in a warning. Items with a null id are ignored, and duplicates count once.

    A benchmark with up to ``index_bytes`` of text is indexed once and sent to every task, which
    avoids a shuffle. A larger one stays on the executors, where its keys are joined with the
    documents' window keys. Each side is first pruned with the other side's key filter. In that
    case documents are scanned several times but never materialized, and identical texts are
    verified only once.
    """
    if not 0 <= max_edit_rate < 0.5 or not 0 < recall <= 1 or min_words < 1:
        raise ValueError(
            "need 0 <= max_edit_rate < 0.5, 0 < recall <= 1 and min_words >= 1"
        )
    items = benchmark.select(col("item_id").cast("long"), "text").dropna().distinct()
    n_bytes = items.agg(F.sum(octet_length("text") + 8)).first()[0] or 0
    rules = _ItemRules(max_edit_rate, min_words, min_lone_letters)
    if n_bytes > index_bytes:
        result, n_unusable = _match_items_by_join(docs, items, rules, recall)
    else:
        index = ItemIndex(items.toArrow(), rules, recall)
        result = annotate(docs, index.describe, f"matches {_MATCHES_TYPE}")
        n_unusable = index.n_unusable
    _warn_unusable_items(n_unusable)
    return result.withColumns(
        {"matches": sort_array("matches"), "contaminated": F.size("matches") > 0}
    )


@dataclass(frozen=True)
class _ItemRules:
    """Thresholds that determine which items are usable and how many edits each allows."""

    rate: float
    min_words: int
    min_lone_letters: int

    def words(self, texts: pa.Array) -> list[np.ndarray | None]:
        """Return the word hashes of each item, or None for an unusable item."""
        words = normalize_words(texts)
        letter_offsets = lengths_to_offsets(
            pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
        )
        n_letters = np.diff(letter_offsets[words.offsets])
        return [
            hashes if len(hashes) > 1 or n >= max(self.min_lone_letters, 1) else None
            for hashes, n in zip(
                np.split(words.hashes(), words.offsets[1:-1]), n_letters
            )
        ]

    def edit_limit(self, n_words: int) -> int:
        return int(n_words * self.rate + 1e-9) if n_words >= self.min_words else 0


def _match_items_by_join(
    docs: DataFrame, items: DataFrame, rules: _ItemRules, recall: float
) -> tuple[DataFrame, int]:
    """Return ``docs`` with ``matches`` computed by joins, and the number of unusable items."""
    items = _hash_items(items, rules)
    chunks_per_item = ceil(try_divide(length("words") / 8, "size"))
    stats = items.groupBy("size").agg(
        count("*"), F.max("piece_edits"), F.sum(chunks_per_item)
    )
    indexers = []
    n_unusable = 0
    n_words = 0
    n_keys = 0
    for size, n_items, max_edits, n_chunks in stats.collect():
        if not size:
            n_unusable = n_items
            continue
        indexers.append(
            _Windows(
                _make_window_hasher(size, max_edits, rules.rate, recall), max_edits
            )
        )
        n_words = n_words + n_chunks * size
        n_keys = n_keys + n_chunks * indexers[-1].hash.n_keys
    items = items.where("size > 0")

    # Document ids may be duplicated or null, so key texts by content hash.
    texts = docs.select(xxhash64("text").alias("text_hash"), "text")
    matches = _verify_candidates(
        texts, items, _find_candidates(texts, items, indexers, n_words, n_keys)
    )
    passthrough_cols = columns_except(docs, ["matches"])
    aliased = (
        column.alias(f"_{i}") for i, column in enumerate(passthrough_cols.values())
    )
    joined = lookup_join(
        docs.select(*aliased, expr(_DIGEST_EXPR)), matches, ["digest"], "left"
    )
    joined = joined.withColumn(
        "matches", coalesce("matches", array().cast(_MATCHES_TYPE))
    )
    return joined.drop("digest").toDF(*passthrough_cols, "matches"), n_unusable


def _find_candidates(
    texts: DataFrame,
    items: DataFrame,
    indexers: Sequence["_Windows"],
    n_words: int,
    n_keys: int,
) -> DataFrame:
    """Return ``text_hash, item, starts`` for the windows that share a key with an item."""
    item_filter = KeyFilter.of(
        items,
        n_keys,
        lambda batch: (k for k, _ in _iter_item_key_blocks(batch, indexers)),
    )
    bigram_filter = _build_bigram_filter(items, indexers, n_words)
    with scratch_tables() as checkpoint:
        windows = checkpoint(_window_keys(texts, indexers, bigram_filter, item_filter))
        keys = windows.select("key")
        window_filter = KeyFilter.of(
            keys, keys.count(), lambda batch: [batch["key"].to_numpy()]
        )
        collisions = lookup_join(
            windows, _item_keys(items, indexers, window_filter), ["key"]
        )
        starts = collect_set("start").alias("starts")
        return materialize(collisions.groupBy("text_hash", "item").agg(starts))


def _verify_candidates(
    texts: DataFrame, items: DataFrame, candidates: DataFrame
) -> Measured:
    """Return ``digest, matches`` for the texts that contain any of their candidate items.

    Texts that collide on ``text_hash`` only share candidates, since each is verified separately.
    """
    hashes = candidates.select("text_hash").distinct()
    candidate_texts = lookup_join(texts, hashes, ["text_hash"], "left_semi")
    candidate_items = unskewed_lookup_join(
        items, candidates.select("item").distinct(), "item", "left_semi"
    )
    pairs = lookup_join(candidates, candidate_items, ["item"])
    return measure(
        _verified(
            pairs.join(
                candidate_texts.distinct().selectExpr("*", _DIGEST_EXPR), "text_hash"
            )
        )
    )


def _hash_items(items: DataFrame, rules: _ItemRules) -> DataFrame:
    """Return ``item, item_id, words, size, max_edits, piece_edits``. Unusable items have size 0."""

    def hash_batch(texts: pa.Array) -> list:
        rows = []
        for words in rules.words(texts):
            if words is None:
                rows.append((None, 0, 0, 0))
                continue
            size = _window_size(len(words))
            max_edits = rules.edit_limit(len(words))
            rows.append(
                (words.tobytes(), size, max_edits, max_edits // (len(words) // size))
            )
        return list(zip(*rows))

    partitioned = items.repartition(
        get_shuffle_partitions(items.sparkSession), *items.columns
    )
    hashed = annotate(
        partitioned,
        hash_batch,
        "words binary, size int, max_edits int, piece_edits int",
    )
    return materialize(
        hashed.drop("text").withColumn("item", monotonically_increasing_id())
    )


def _collect_item_words(items: pa.RecordBatch, size: int) -> dict[int, np.ndarray]:
    rows = items.filter(pc.equal(items["size"], size)).to_pylist()
    return {row["item"]: np.frombuffer(row["words"], np.uint64) for row in rows}


def _build_bigram_filter(
    items: DataFrame, indexers: Sequence["_Windows"], n_words: int
) -> np.ndarray:
    """Map each hashed bigram to a bitmask of the window sizes whose items contain it."""

    def set_bits(batch: pa.RecordBatch, bigram_filter: np.ndarray) -> None:
        for i, indexer in enumerate(indexers):
            for words in _collect_item_words(batch, indexer.hash.size).values():
                bigram_filter[_bigram_slots(words, bigram_filter)] |= 1 << i % 8

    return build_bit_filter(items, _SLOTS_PER_PAIR * n_words, set_bits)


def _iter_item_key_blocks(
    batch: pa.RecordBatch, indexers: Sequence["_Windows"]
) -> Iterator[tuple]:
    """Yield blocks of chunk keys for a batch of items, with the item each key belongs to."""
    for indexer in indexers:
        for item_indices, keys in indexer.item_keys(
            _collect_item_words(batch, indexer.hash.size)
        ):
            yield keys.ravel().view(np.int64), item_indices.repeat(keys.shape[1])


def _item_keys(
    items: DataFrame, indexers: Sequence["_Windows"], asked: KeyFilter
) -> DataFrame:
    """Return ``key, item`` for the item keys that pass ``asked``, the filter of window keys."""

    def generate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, indices in _iter_item_key_blocks(batch, indexers):
                yield pa.record_batch({"key": keys, "item": indices}).filter(
                    asked.may_hold(keys)
                )

    return map_batches(items, generate_keys, "key long, item long")


def _window_keys(
    texts: DataFrame,
    indexers: Sequence["_Windows"],
    bigram_filter: np.ndarray,
    item_filter: KeyFilter,
) -> DataFrame:
    """Return ``key, text_hash, start`` for the window keys that pass ``item_filter``.

    Consecutive windows produce similar collisions, so starts are rounded down to a multiple of
    the window size.
    """

    def iter_key_columns(text_hashes: np.ndarray, words: Words) -> Iterator[list]:
        hashes = words.hashes()
        bigram_masks = bigram_filter.take(_bigram_slots(hashes, bigram_filter))
        for i, indexer in enumerate(indexers):
            windows = indexer.windows(
                lengths_to_offsets(bigram_masks >> i % 8 & 1), words.offsets
            )
            for starts, keys in indexer.keys(hashes, *windows):
                hits = np.nonzero(item_filter.may_hold(keys))
                rows = words.offsets.searchsorted(starts[hits[0]], "right") - 1
                start = starts[hits[0]] - words.offsets[rows]
                yield [
                    keys[hits].view(np.int64),
                    text_hashes[rows],
                    start - start % indexer.hash.size,
                ]

    def generate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, part_texts in text_slices(batch["text"]):
                for columns in iter_key_columns(
                    batch["text_hash"][part].to_numpy(), normalize_words(part_texts)
                ):
                    yield pa.record_batch(columns, ["key", "text_hash", "start"])

    return map_batches(texts, generate_keys, "key long, text_hash long, start long")


def _verified(candidates: DataFrame) -> DataFrame:
    """Collect the candidates within their edit limits into ``matches``, grouped by ``digest``."""

    def score_pair(pair: dict, hashes: np.ndarray) -> dict:
        item = np.frombuffer(pair["words"], np.uint64).tolist()
        starts = np.sort(pair["starts"])
        max_span = len(item) + pair["max_edits"]
        passages = []
        for run in np.split(starts, np.flatnonzero(np.diff(starts) > max_span) + 1):
            start = max(int(run[0]) - max_span, 0)
            end = run[-1] + 2 * pair["size"] + max_span
            edits, end_offset = find_closest_passage(item, hashes[start:end].tolist())
            passages.append((edits, start + end_offset))
        edits, end_word = min(passages)
        return pair | {"edits": edits, "item_words": len(item), "end_word": end_word}

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch["text"]):
                words = normalize_words(texts)
                pairs = batch[part].drop_columns("text").to_pylist()
                scored = map(
                    score_pair, pairs, np.split(words.hashes(), words.offsets[1:-1])
                )
                verified = [
                    pair for pair in scored if pair["edits"] <= pair["max_edits"]
                ]
                yield pa.RecordBatch.from_pylist(verified, to_arrow_schema(schema))

    schema = StructType.fromDDL(f"digest binary, {_MATCH_SCHEMA}")
    matches = collect_list(struct(*schema.names[1:])).alias("matches")
    return (
        map_batches(candidates, verify_batches, schema).groupBy("digest").agg(matches)
    )


def _warn_unusable_items(n_items: int) -> None:
    if n_items:
        warnings.warn(
            f"{n_items} benchmark item(s) are too short to be matched", stacklevel=3
        )


def normalize_words(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase words, keeping only letters and digits."""
    words = Words.split(texts)
    non_ascii = words.vocabulary.filter(pc.invert(pc.string_is_ascii(words.vocabulary)))
    if pc.any(pc.match_substring_regex(non_ascii, _UNSEGMENTED_SCRIPT_CHAR)).as_py():
        words = Words.split(
            pc.replace_substring_regex(texts, _UNSEGMENTED_SCRIPT_CHAR, r" \0 ")
        )
    vocabulary = pc.utf8_lower(words.vocabulary)
    non_alnum_mask = pc.invert(pc.utf8_is_alnum(vocabulary))
    stripped = pc.replace_substring_regex(
        vocabulary.filter(non_alnum_mask), r"[^\pL\pN]+", ""
    )
    return words.respelled(pc.replace_with_mask(vocabulary, non_alnum_mask, stripped))


def _make_window_hasher(
    size: int, max_edits: int, rate: float, recall: float
) -> WalkHash | ExactHash:
    if not max_edits:
        return ExactHash(size)
    return WalkHash.for_recall(size, max(round(size * rate), 1), recall)


def _window_size(n_words: int) -> int:
    """Return the largest window size (1, 2, 3, 4, 6, 8, 12, 16, 24, ...) that fits in an item."""
    dropped_bits = max(n_words.bit_length() - 2, 0)
    return min(n_words >> dropped_bits << dropped_bits, _MAX_WINDOW_SIZE)


class ItemIndex:
    """In-memory index of benchmark items as word hashes, with one key table per window size."""

    def __init__(self, items: pa.Table, rules: _ItemRules, recall: float):
        sequences = rules.words(items["text"].combine_chunks().cast(pa.string()))
        self.n_unusable = sum(sequence is None for sequence in sequences)
        ids_by_sequence: dict[tuple, set[int]] = {}
        for item_id, sequence in zip(items["item_id"].to_pylist(), sequences):
            if sequence is not None:
                ids_by_sequence.setdefault(tuple(sequence.tolist()), set()).add(item_id)
        self._items = list(ids_by_sequence)
        self._ids = list(ids_by_sequence.values())
        self._limits = [rules.edit_limit(len(item)) for item in self._items]
        self._reaches = np.add(self._limits, [len(item) for item in self._items])
        indices_by_size: dict[int, list[int]] = {}
        for i, item in enumerate(self._items):
            indices_by_size.setdefault(_window_size(len(item)), []).append(i)
        # Maps each hashed bigram to a bitmask of the tables containing it. Tables may share a bit.
        self._pair_tables = np.zeros(_INDEXED_PAIR_SLOTS, np.uint8)
        for table_idx, indices in enumerate(indices_by_size.values()):
            for i in indices:
                slots = _bigram_slots(
                    np.array(self._items[i], np.uint64), self._pair_tables
                )
                self._pair_tables[slots] |= 1 << table_idx % 8
        self._tables = []
        for size, indices in indices_by_size.items():
            max_edits = max(
                self._limits[i] // (len(self._items[i]) // size) for i in indices
            )
            hasher = _make_window_hasher(size, max_edits, rules.rate, recall)
            self._tables.append(
                _KeyTable(hasher, {i: self._items[i] for i in indices}, max_edits)
            )

    def describe(self, texts: pa.Array) -> list:
        """Compute the ``matches`` column for a batch of texts."""
        words = normalize_words(texts)
        hashes, best = words.hashes(), {}
        for row, item, start, end in self._regions(hashes, words.offsets):
            edits, end_offset = find_closest_passage(
                self._items[item], hashes[start:end].tolist()
            )
            if edits < best.get((row, item), [self._limits[item] + 1])[0]:
                best[row, item] = (edits, int(start + end_offset - words.offsets[row]))
        matches = [[] for _ in range(len(texts))]
        for (row, item), (edits, end) in best.items():
            matches[row] += [
                (id_, edits, len(self._items[item]), end) for id_ in self._ids[item]
            ]
        return [matches]

    def _regions(self, hashes: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Yield ``row, item, start, end`` for each word span around an item's colliding windows."""
        bigram_masks = self._pair_tables.take(_bigram_slots(hashes, self._pair_tables))
        for table_idx, table in enumerate(self._tables):
            cumulative_hits = lengths_to_offsets(bigram_masks >> table_idx % 8 & 1)
            items, starts = table.collisions(
                hashes, *table.windows(cumulative_hits, offsets)
            )
            if not len(items):
                continue
            rows = np.searchsorted(offsets, starts, "right") - 1
            size = table.hash.size
            max_spans = self._reaches[items]
            breaks = (
                (np.diff(items) != 0)
                | (np.diff(rows) != 0)
                | (np.diff(starts) > max_spans[1:])
            )
            run_starts = np.flatnonzero(np.concatenate([[True], breaks]))
            for first, last in zip(run_starts, [*run_starts[1:] - 1, -1]):
                row = rows[first]
                end = starts[last] + size + max_spans[last]
                start = max(starts[first] - max_spans[first], offsets[row])
                yield row, items[first], start, min(end, offsets[row + 1])


def _bigram_slots(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Return each bigram's slot in a hash table whose length is a power of two."""
    return (hash_ngrams(hashes, 2) >> (65 - len(table).bit_length())).view(np.int64)


class _Windows:
    """Generates window and item keys for one window size.

    Longer items are split into chunks that cover them. Every match has at least one chunk with at
    most ``max_edits`` edits.
    """

    def __init__(self, hasher: WalkHash | ExactHash, max_edits: int):
        self.hash = hasher
        # Each edit removes at most two of the item's bigrams from a window.
        self._fewest_known_pairs = hasher.size - 1 - 2 * max_edits

    def windows(self, cumulative_hits: np.ndarray, offsets: np.ndarray) -> tuple:
        """Return the starts and ends of the windows that contain enough item bigrams to match.

        This prefilter has no false negatives and avoids embedding most of a typical text. Windows
        are truncated at the end of their text.
        """
        size, n_words = self.hash.size, offsets[-1]
        cumulative_hits = np.pad(cumulative_hits, (0, size), "edge")
        n_hits = cumulative_hits[size - 1 :][:n_words] - cumulative_hits[:n_words]
        starts = np.flatnonzero(n_hits >= self._fewest_known_pairs)
        ends = np.minimum(starts + size, offsets[offsets.searchsorted(starts, "right")])
        mask = (
            cumulative_hits[ends - 1] - cumulative_hits[starts]
            >= self._fewest_known_pairs
        )
        return starts[mask], ends[mask]

    def keys(
        self, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple]:
        """Yield ``starts, keys`` in blocks, with one row of keys per window."""
        size = self.hash.size
        block_size = max(1, _COORDINATES_PER_BLOCK // (2 * size * len(self.hash.walks)))
        for block in (
            slice(i, i + block_size) for i in range(0, len(starts), block_size)
        ):
            positions = starts[block, None] + np.arange(size)
            windows = hashes.take(positions, mode="clip") * (
                positions < ends[block, None]
            )
            yield starts[block], self.hash.keys(windows).reshape(len(windows), -1)

    def item_keys(self, items: dict[int, Sequence[int]]) -> Iterator[tuple]:
        """Yield ``item_indices, keys`` in blocks, with one row of keys per item chunk."""
        size = self.hash.size
        item_indices = []
        chunk_words = []
        for item_idx, item in items.items():
            for start in (*range(0, len(item) - size, size), len(item) - size):
                item_indices.append(item_idx)
                chunk_words.extend(item[start : start + size])
        starts = np.arange(0, len(chunk_words), size)
        item_indices = np.array(item_indices, np.int64)
        for block, keys in self.keys(
            np.array(chunk_words, np.uint64), starts, starts + size
        ):
            yield item_indices[block // size], keys


class _KeyTable(_Windows):
    """Sorted lookup table of the item keys for one window size."""

    def __init__(self, hasher: WalkHash | ExactHash, items: dict, max_edits: int):
        super().__init__(hasher, max_edits)
        item_indices, keys = map(np.concatenate, zip(*self.item_keys(items)))
        order = np.argsort(keys, axis=None)
        self._sorted_keys = keys.ravel()[order]
        self._owners = item_indices.astype(np.int32)[order // keys.shape[1]]

    def collisions(
        self, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple:
        """Return ``items, starts`` for distinct pairs sharing a key, sorted by item, then start."""
        packed_pairs = [np.empty(0, np.int64)]
        for block, keys in self.keys(hashes, starts, ends):
            low = self._sorted_keys.searchsorted(keys.ravel())
            hits = np.flatnonzero(
                self._sorted_keys.take(low, mode="clip") == keys.ravel()
            )
            counts = (
                self._sorted_keys.searchsorted(keys.take(hits), "right") - low[hits]
            )
            for part in bounded_slices(counts, _COLLISIONS_PER_BLOCK):
                items = self._owners[ranges(low[hits[part]], counts[part])].astype(
                    np.int64
                )
                window_starts = np.repeat(
                    block[hits[part] // keys.shape[1]], counts[part]
                )
                packed_pairs.append(np.unique(items << 32 | window_starts))
        return np.divmod(np.unique(np.concatenate(packed_pairs)), 1 << 32)
