"""Locality-sensitive hashing (LSH) of word sequences under edit distance.

The embedding of Chakraborty, Goldenberg and Koucky (2016) copies a sequence in a random walk: a
random bit, determined by the step and the current word, decides whether the cursor advances.
After an insertion or deletion, two walks diverge until they resynchronize, so a small edit
distance maps to a small Hamming distance. Sampling coordinates then gives the LSH keys.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from sitesift.llm.arrays import GOLDEN_RATIO_64, mix64

_KEYS_PER_WALK = 6
_COORDINATES_PER_KEY = 4
_TRIALS, _TRIAL_WALKS = 400, 16
_MAX_WALKS = 1_024


@dataclass(frozen=True)
class WalkHash:
    """Computes LSH keys for windows of ``size`` words, with one random walk per id in ``walks``."""

    size: int
    walks: range

    @staticmethod
    def for_recall(size: int, n_edits: int, recall: float) -> "WalkHash":
        """Return a hasher with enough walks to reach ``recall`` at ``n_edits`` random edits.

        Raises ``ValueError`` if ``_MAX_WALKS`` walks are not enough.
        """
        originals, edited = _sample_edited_pairs(size, n_edits)
        missed, n_walks = np.ones(_TRIALS, bool), 0
        while n_walks < _MAX_WALKS:
            hasher = WalkHash(size, range(n_walks, n_walks + _TRIAL_WALKS))
            collisions = (hasher.keys(originals) == hasher.keys(edited)).any(axis=2)
            for collided in collisions.T:
                missed, n_walks = missed & ~collided, n_walks + 1
                if missed.mean() <= 1 - recall:
                    return WalkHash(size, range(n_walks))
        raise ValueError(
            f"recall {recall} is out of reach for {n_edits} edits in {size} words"
        )

    @property
    def n_keys(self) -> int:
        return len(self.walks) * _KEYS_PER_WALK

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return the word at each cursor, indexed by step, window and walk; 0 past the end."""
        n_steps = 2 * self.size
        padded = np.pad(windows, [(0, 0), (0, 1)])
        multipliers = self._random(0, n_steps) | np.uint64(1)
        cursors = np.tile(
            np.arange(len(windows))[:, None] * (self.size + 1), len(self.walks)
        )
        embedded = np.empty((n_steps, *cursors.shape), np.uint64)
        for step in range(n_steps):
            embedded[step] = words = padded.take(cursors)
            cursors += (words * multipliers[:, step] >> 63).view(np.int64)
        return embedded

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return keys by window, walk and sample. Keys from different samples never collide."""
        embedded = self.embed(windows)
        walks = np.arange(len(self.walks))[:, None, None]
        shape = (len(self.walks), _KEYS_PER_WALK, _COORDINATES_PER_KEY)
        factors = self._random(1, math.prod(shape[1:])).reshape(shape)
        sampled = embedded[(factors >> 32) % len(embedded), :, walks]
        keys = (sampled * (factors | np.uint64(1))[..., None]).sum(axis=2) + factors[
            :, :, :1
        ]
        return keys.transpose(2, 0, 1)

    def _random(self, stream_id: int, n: int) -> np.ndarray:
        """Return ``n`` deterministic pseudorandom numbers for each walk."""
        seeds = mix64(
            np.array(self.walks, np.uint64) << 32 | np.uint64(2 * self.size + stream_id)
        )
        return mix64(seeds[:, None] + np.arange(n, dtype=np.uint64) * GOLDEN_RATIO_64)


@dataclass(frozen=True)
class ExactHash:
    """Exact-match alternative to ``WalkHash`` that hashes the whole window to a single key."""

    size: int
    walks = range(1)
    n_keys = 1

    def keys(self, windows: np.ndarray) -> np.ndarray:
        position_salts = np.arange(1, self.size + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        return mix64(windows + position_salts).sum(axis=1)[:, None, None]


def _sample_edited_pairs(size: int, n_edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return random windows before and after random substitutions, insertions and deletions."""
    rng = np.random.default_rng(size)
    texts = rng.integers(1, 1 << 64, (_TRIALS, size + n_edits), np.uint64)
    edited = texts.tolist()
    for words in edited:
        for pos in np.sort(rng.choice(size, n_edits, replace=False))[::-1]:
            n_removed, n_added = ((1, 1), (0, 1), (1, 0))[rng.integers(3)]
            words[pos : pos + n_removed] = rng.integers(
                1, 1 << 64, n_added, np.uint64
            ).tolist()
    return texts[:, :size], np.array([words[:size] for words in edited], np.uint64)


def find_closest_passage(item: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the passage of ``text`` closest to ``item``.

    Ties go to the earliest end. Uses Myers' bit-parallel algorithm, with one bit per item word.
    """
    match_masks: dict[int, int] = {}
    for i, word in enumerate(item):
        match_masks[word] = match_masks.get(word, 0) | 1 << i
    mask = (1 << len(item)) - 1
    last_bit = len(item) - 1
    # vp/vn and hp/hn mark +1/-1 vertical and horizontal deltas; d0 marks zero diagonal deltas.
    vp, vn, distance = mask, 0, len(item)
    best = (distance, 0)
    for end, word in enumerate(text, 1):
        eq = match_masks.get(word, 0)
        d0 = (((eq & vp) + vp) ^ vp) | eq | vn
        hp, hn = vn | (mask & ~(d0 | vp)), vp & d0
        distance += (hp >> last_bit) - (hn >> last_bit)
        vp = mask & (hn << 1 | ~(d0 | hp << 1))
        vn = mask & d0 & hp << 1
        if distance < best[0]:
            best = (distance, end)
    return best
