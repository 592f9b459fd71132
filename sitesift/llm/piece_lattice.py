"""Segmentation lattice for a batch of texts, with Gumbel top-k sampling.

Adding Gumbel noise to the log probability of every segmentation and taking the top k gives a
sample without replacement (Kool et al., "Stochastic Beams and Where to Find Them", 2019). The
noise is sampled top-down, so A* finds the top k without enumerating the rest (Maddison et al.,
"A* Sampling", 2014).
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sitesift.llm.arrays import (
    GOLDEN_RATIO_64,
    from_byte_buffers,
    bounded_slices,
    to_byte_buffers,
    mix64,
    lengths_to_offsets,
)
from sitesift.llm.piece_vocabulary import PieceVocabulary

_SPACE = ord(" ")
# Words per random walk batch, sized so that the arrays fit in the CPU cache.
_WALK_WORDS = 1 << 15
# Knuth's multiplier for a 64-bit linear congruential generator.
_LCG_MULTIPLIER = np.uint64(6364136223846793005)
_NEAR_STEPS = 64


class Lattice:
    """All segmentations of the texts, with edge probabilities conditioned on the source node.

    Pieces never span words, so the edges from a position depend only on the remaining suffix of
    its word. Each distinct suffix is one node: node 0 is the empty suffix, and longer ones have
    higher ids. A node's edges run from ``first[node]`` up to ``first[node + 1]``, longest first.
    """

    def __init__(self, texts: pa.Array, vocabulary: PieceVocabulary, alpha: float):
        prefixed = pc.if_else(
            pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
        )
        data, text_offsets = to_byte_buffers(prefixed)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = from_byte_buffers(data, word_offsets).dictionary_encode()
        word_nodes, heads, tails, level_offsets = _index_suffixes(words.dictionary)
        self._word_nodes = word_nodes.take(words.indices.to_numpy())
        self._first_words = word_offsets.searchsorted(text_offsets)
        self._find_edges(heads, tails, vocabulary)
        self._weigh_edges(alpha * vocabulary.log_probs[self.piece], level_offsets)

    def _find_edges(
        self, heads: np.ndarray, tails: np.ndarray, vocabulary: PieceVocabulary
    ):
        """Traverse the trie for all nodes at once. Characters with no piece use byte fallback."""
        char_bytes = (
            1 + (heads >= 0xC0).astype(np.int8) + (heads >= 0xE0) + (heads >= 0xF0)
        )
        needs_fallback = np.arange(len(heads)) > 0
        edge_groups = []
        nodes = cursors = np.flatnonzero(needs_fallback)
        trie_nodes = np.ones(len(nodes), np.int32)
        while len(nodes):
            trie_nodes = vocabulary.child(trie_nodes, heads[cursors])
            pieces = vocabulary.piece_at[trie_nodes]
            cursors = tails[cursors]
            matches = np.flatnonzero(pieces >= 0)
            length = len(edge_groups) + 1
            sources = nodes[matches]
            edge_groups.append((sources, cursors[matches], pieces[matches]))
            needs_fallback[sources[char_bytes[sources] == length]] = False
            active = np.flatnonzero((trie_nodes > 0) & (cursors > 0))
            nodes = nodes[active]
            cursors = cursors[active]
            trie_nodes = trie_nodes[active]
        sources = np.flatnonzero(needs_fallback)
        edge_groups.insert(
            0, (sources, tails[sources], vocabulary.byte_ids[heads[sources]])
        )

        degrees = np.bincount(
            np.concatenate([edges[0] for edges in edge_groups]), minlength=1
        )
        self.first, self.source = lengths_to_offsets(degrees), np.repeat(
            np.arange(len(heads)), degrees
        )
        self.target, self.piece = np.empty_like(self.source), np.empty(
            len(self.source), np.int32
        )
        next_slot = self.first[:-1].copy()
        for sources, *values in reversed(edge_groups):
            edges = next_slot[sources]
            self.target[edges], self.piece[edges] = values
            next_slot[sources] = edges + 1

    def _weigh_edges(self, scores: np.ndarray, level_offsets: list[int]) -> None:
        """Compute edge probabilities with the backward algorithm, vectorized per suffix length."""
        self.log_prob, log_sums = scores, np.zeros(level_offsets[-1])
        for low, high in pairwise(level_offsets):
            first = self.first[low : high + 1]
            edges = slice(self.first[low], self.first[high])
            starts = first[:-1] - first[0]
            sources = self.source[edges] - low
            logits = scores[edges]
            logits += log_sums[self.target[edges]]
            max_logits = np.maximum.reduceat(logits, starts)
            logits -= max_logits[sources]
            log_norms = np.log(np.bincount(sources, np.exp(logits)))
            logits -= log_norms[sources]
            log_sums[low:high] = max_logits + log_norms
        self._shares = np.exp(self.log_prob)
        # Each node's last edge absorbs any probability mass lost to rounding.
        self._shares[self.first[2:] - 1] = 2
        with np.errstate(divide="ignore"):
            self.log_odds_against = np.log(-np.expm1(self.log_prob)) - self.log_prob

    def random_walks(self, seeds: np.ndarray) -> Iterator["Path"]:
        """Sample one path per text, weighted by probability and using only that text's seed."""
        for rows in bounded_slices(np.diff(self._first_words), _WALK_WORDS):
            yield from self._walk(
                self._first_words[rows.start : rows.stop + 1], seeds[rows]
            )

    def _walk(self, first_words: np.ndarray, seeds: np.ndarray) -> Iterator["Path"]:
        """Sample paths for all words in a batch at once, with a separate RNG stream per word."""
        nodes = self._word_nodes[first_words[0] : first_words[-1]]
        words = np.arange(len(nodes))
        first_words = first_words - first_words[0]
        steps = []
        base_seeds = np.repeat(
            seeds - first_words[:-1].view(np.uint64) * GOLDEN_RATIO_64,
            np.diff(first_words),
        )
        rng_states = mix64(base_seeds + words.view(np.uint64) * GOLDEN_RATIO_64)
        n_pieces = np.zeros_like(words)
        while len(words):
            edges = self._pick(nodes, (rng_states >> 11).view(np.int64) * 2.0**-53)
            steps.append((words, edges))
            n_pieces[words] = len(steps)
            active = np.flatnonzero((nodes := self.target.take(edges)) > 0)
            words = words.take(active)
            nodes = nodes.take(active)
            rng_states = rng_states.take(active) * _LCG_MULTIPLIER + GOLDEN_RATIO_64
        starts = lengths_to_offsets(n_pieces)
        path_edges = np.empty(starts[-1], np.int64)
        for step, (words, edges) in enumerate(steps):
            path_edges[step:][starts.take(words)] = edges
        for low, high in pairwise(first_words.tolist()):
            yield Path(
                path_edges[starts[low] : starts[high]],
                starts[low : high + 1] - starts[low],
            )

    def _pick(self, nodes: np.ndarray, draws: np.ndarray) -> np.ndarray:
        """Select one outgoing edge per node by inverse CDF sampling of the uniform ``draws``."""
        edges = self.first.take(nodes)
        draws -= self._shares.take(edges)
        active = pending = np.flatnonzero(draws >= 0)
        while len(pending):
            edges[pending] = next_edges = edges.take(pending) + 1
            draws = draws.take(active) - self._shares.take(next_edges)
            pending = pending.take(active := np.flatnonzero(draws >= 0))
        return edges


def _index_suffixes(
    words: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
    """Assign node ids to the distinct suffixes of ``words``, ordered by length.

    Returns each word's node id; each suffix's head (its first byte) and tail (the node id of
    the remainder); and the first node id for each suffix length.
    """
    data, offsets = to_byte_buffers(words)
    node_ids = np.zeros(len(words), np.int64)
    active = np.arange(len(words))
    keys, level_offsets = [np.zeros(1, np.int64)], [1]
    while len(active):
        positions = offsets[active + 1] - len(level_offsets)
        distinct, inverse = np.unique(
            node_ids[active] << 8 | data[positions], return_inverse=True
        )
        node_ids[active] = level_offsets[-1] + inverse
        keys.append(distinct)
        level_offsets.append(level_offsets[-1] + len(distinct))
        active = active[positions > offsets[active]]
    tails, heads = np.divmod(np.concatenate(keys), 256)
    return node_ids, heads.astype(np.uint8), tails, level_offsets


class Path(NamedTuple):
    """A segmentation as lattice edges, with the offsets of its word boundaries."""

    edges: np.ndarray
    words: np.ndarray


class Sample(NamedTuple):
    ids: np.ndarray
    log_prob: float
    log_inclusion: float


class _Branch(NamedTuple):
    """All paths that follow ``parent`` for ``step`` edges, then take an edge not in ``barred``."""

    parent: Path
    step: int
    barred: frozenset[int]


def gumbel_top_k(
    lattice: Lattice, walks: Sequence[Path], rng: np.random.Generator
) -> list[Sample]:
    """Return up to ``len(walks)`` distinct segmentations of one text, in sampling order.

    The heap holds disjoint sets of paths keyed by their maximum perturbed score, which is an
    exact A* bound. The maximizing path is distributed like a random walk through the set, so
    each expansion produces a complete sample from one of the independent ``walks``, and pushes
    its sibling branches with Gumbel noise truncated at that score. The best bound remaining on
    the heap is the threshold for the inclusion probabilities.
    """
    tiebreaker = count()
    heap: list[tuple[float, int, _Branch | None]] = [
        (-rng.gumbel(), next(tiebreaker), None)
    ]
    samples: list[tuple[Path, float]] = []
    while heap and len(samples) < len(walks):
        cost, _, branch = heapq.heappop(heap)
        walk = walks[len(samples)]
        path = _sample_branch_path(lattice, branch, walk, rng) if branch else walk
        log_probs = lattice.log_prob.take(path.edges)
        samples.append((path, log_probs.sum()))
        max_branches = len(walks) - len(samples) + 1
        for score, sibling in _best_branches(
            lattice, path, log_probs, branch, max_branches, rng
        ):
            heapq.heappush(
                heap, (np.logaddexp(cost, -score), next(tiebreaker), sibling)
            )
    threshold = -heap[0][0] if heap else -math.inf
    return [
        Sample(
            lattice.piece.take(path.edges),
            log_prob,
            _log_inclusion_prob(log_prob - threshold),
        )
        for path, log_prob in samples
    ]


def _allowed_edges(lattice: Lattice, node: int, excluded: frozenset[int]) -> list[int]:
    return [
        e
        for e in range(lattice.first[node], lattice.first[node + 1])
        if e not in excluded
    ]


def _sample_branch_path(
    lattice: Lattice, branch: _Branch, walk: Path, rng: np.random.Generator
) -> Path:
    """Sample a path from ``branch``: complete the word where it forks, then follow ``walk``."""
    parent, step, excluded = branch
    node = lattice.source[parent.edges[step]]
    edges = []
    while node:
        candidates = _allowed_edges(lattice, node, excluded)
        edges.append(
            max(candidates, key=lambda edge: lattice.log_prob[edge] + rng.gumbel())
        )
        node = lattice.target[edges[-1]]
    word = parent.words.searchsorted(step, "right")
    tail_start = walk.words[word]
    return Path(
        np.concatenate([parent.edges[:step], edges, walk.edges[tail_start:]]),
        np.concatenate(
            [parent.words[:word], walk.words[word:] + (step + len(edges) - tail_start)]
        ),
    )


def _best_branches(
    lattice: Lattice,
    path: Path,
    log_probs: np.ndarray,
    branch: _Branch | None,
    max_branches: int,
    rng: np.random.Generator,
) -> Iterator[tuple[float, _Branch]]:
    """Split ``branch`` by where paths diverge from ``path``; yield the best by perturbed score.

    Branches that diverge late are very unlikely, so they share one Gumbel draw. Only if it could
    make the top ``max_branches`` is it assigned to one of them, with the rest truncated below it.
    """
    fork, excluded = (branch.step, branch.barred) if branch else (0, frozenset())

    def compute_log_masses(start: int, stop: int | None) -> np.ndarray:
        prefix_log_probs = log_probs[:stop].cumsum()[start:]
        return prefix_log_probs + lattice.log_odds_against.take(path.edges[start:stop])

    near_log_masses = compute_log_masses(fork, cutoff := fork + _NEAR_STEPS)
    if excluded:
        edge = int(path.edges[fork])
        siblings = _allowed_edges(lattice, lattice.source[edge], excluded | {edge})
        near_log_masses[0] = log_probs[:fork].sum() + np.logaddexp.reduce(
            lattice.log_prob[siblings]
        )
    scores = near_log_masses + rng.gumbel(size=len(near_log_masses))
    if (tail_log_prob := log_probs[cutoff:].sum()) < 0:
        bound = (
            log_probs[:cutoff].sum()
            + math.log(-math.expm1(tail_log_prob))
            + rng.gumbel()
        )
        if np.count_nonzero(scores > bound) < max_branches:
            far_log_masses = compute_log_masses(cutoff, None)
            scores = np.append(
                scores, -np.logaddexp(-bound, -rng.gumbel(far_log_masses))
            )
            scores[len(near_log_masses) + rng.gumbel(far_log_masses).argmax()] = bound
    for step in scores.argsort()[-max_branches:].tolist():
        if scores[step] > -math.inf:
            visited = frozenset([int(path.edges[fork + step])])
            yield scores[step], _Branch(
                path, fork + step, visited if step else visited | excluded
            )


def _log_inclusion_prob(margin: float) -> float:
    """Return ``log P(margin + Gumbel noise > 0)``, where ``margin`` is score minus threshold."""
    return margin if margin < -30 else math.log(-math.expm1(-math.exp(min(margin, 30))))
