"""Block-max WAND over one shard of an inverted index, as a task runs it.

A query's threshold is its k-th best score so far. Its commonest lists, whose maxima together stay
below that threshold, cannot make a pivot by themselves, so they trail. The leading lists are read,
and a document is a pivot if its score from them reaches the threshold with the trailing maxima.
The trailing cursors then make a shallow move, to the block that would hold the pivot. Only if the
maxima of those blocks still suffice do they move deeply, into the postings. They move in tiers, the
longest lists last, and every block that no pivot reaches is skipped. Several pivots are followed at
once, the likeliest first, so that the threshold rises early. See Ding and Suel, "Faster top-k
document retrieval using block-max indexes" (2011).
"""

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flowguard.llm.sequences import expand_ranges, find_group_starts

POSTINGS_PER_BLOCK = 16
# Terms score in multiples of this, which add up exactly in any order, so that ties stay ties.
SCORE_UNIT = 2.0**-32

# These four change the work but no result. The more of the threshold is left to trailing lists,
# the fewer lists are read and the more documents are pivots. Each further share starts a tier.
_TRAILING_FRACTIONS = np.array([0.5, 0.2])
_PIVOT_BATCH_SIZE = 128
_SEEDING_FRACTION = 0.1
_SEEDS_PER_HIT = 3
# Scoring takes several numbers for each posting, so a shard is scored in slices.
_POSTING_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class BM25Scorer:
    """BM25 under the statistics of the whole corpus, in ``SCORE_UNIT``."""

    documents: int
    mean_length: float
    k1: float
    b: float

    def weights(self, holders: np.ndarray) -> np.ndarray:
        idf = np.log1p((self.documents - holders + 0.5) / (holders + 0.5))
        return idf * (self.k1 + 1) / SCORE_UNIT

    def damping(self, lengths: np.ndarray) -> np.ndarray:
        return self.k1 * (1 - self.b + self.b * lengths / self.mean_length)


def compute_block_ranges(
    sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each block's list and its first and last posting, for lists that lie end to end."""
    counts = -(-sizes // POSTINGS_PER_BLOCK)
    ends = np.cumsum(sizes)
    lists = np.repeat(np.arange(len(sizes)), counts)
    firsts = (ends - sizes)[lists] + expand_ranges(
        np.zeros_like(counts), counts
    ) * POSTINGS_PER_BLOCK
    return lists, firsts, np.minimum(firsts + POSTINGS_PER_BLOCK, ends[lists]) - 1


class Shard:
    """One row of the index, opened for the ``terms`` of some queries and their ``weights``.

    ``lists`` has each of those terms' list, or -1. Documents are numbered by falling length, so a
    block's highest frequency in its last document bounds the block for any BM25 parameters. What a
    posting adds to a score, its impact, is the same for all queries and is worked out once.
    """

    def __init__(
        self,
        row: pa.StructScalar,
        terms: pa.Array,
        weights: np.ndarray,
        scoring: BM25Scorer,
    ) -> None:
        self.doc_ids, lengths, self.sizes = (
            row[name].values.to_numpy() for name in ("doc_ids", "lengths", "list_sizes")
        )
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.damping = scoring.damping(lengths)
        self.lists = (
            pc.index_in(terms, row["terms"].values)
            .fill_null(-1)
            .cast("int64")
            .to_numpy()
        )
        self.weights = np.zeros(len(self.sizes))
        self.weights[self.lists[self.lists >= 0]] = weights[self.lists >= 0]
        self._documents = np.frombuffer(row["postings"].as_buffer(), np.uint16)
        counts = np.frombuffer(row["frequencies"].as_buffer(), np.uint32)
        self._impacts = np.repeat(self.weights, self.sizes)
        for start in range(0, len(counts), _POSTING_BATCH_SIZE):
            own = slice(start, start + _POSTING_BATCH_SIZE)
            self._impacts[own] = self._scores(
                self._impacts[own], counts[own], self._documents[own]
            )

        lists, self.block_firsts, self.block_lasts = compute_block_ranges(self.sizes)
        self.block_ends = np.frombuffer(row["block_ends"].as_py(), np.uint16)
        self.block_peaks = np.frombuffer(row["block_peaks"].as_py(), np.uint32)
        self.first_blocks = find_group_starts(lists)
        maxima = self._scores(self.weights[lists], self.block_peaks, self.block_ends)
        self.maxima = np.maximum.reduceat(maxima, self.first_blocks)

        # A skip table counts a list's blocks that end before each stretch of documents. Stretches
        # are as long as blocks, so one more ends inside at most. Lists of one block share row 0.
        self.goes_on = np.append(lists[1:] == lists[:-1], False)
        is_long = self.sizes > POSTINGS_PER_BLOCK
        inner = np.flatnonzero(self.goes_on)
        self.skip_rows = np.cumsum(is_long) * is_long
        self.skips = np.zeros(
            (1 + is_long.sum(), 2 + len(lengths) // POSTINGS_PER_BLOCK), np.uint16
        )
        self.skips[
            self.skip_rows[lists[inner]],
            1 + self.block_ends[inner] // POSTINGS_PER_BLOCK,
        ] = 1
        np.cumsum(self.skips, axis=1, dtype=np.uint16, out=self.skips)

    def _scores(
        self, weights: np.ndarray, counts: np.ndarray, documents: np.ndarray
    ) -> np.ndarray:
        """Each step is monotonic, so rounding cannot lift a score above its bound."""
        return np.ceil(weights / (1 + self.damping.take(documents) / counts))

    def documents_at(self, postings: np.ndarray) -> np.ndarray:
        return self._documents.take(postings)

    def read(self, lists: np.ndarray) -> np.ndarray:
        """Every document's score from some whole lists."""
        postings = expand_ranges(self.starts[lists], self.sizes[lists])
        impacts = self._impacts.take(postings)
        return np.bincount(self.documents_at(postings), impacts, len(self.doc_ids))

    def move_shallow(
        self, lists: np.ndarray, pivots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each list and pivot, the block that would hold it and its maximum at that length.

        The maximum is zero if the list ends before the pivot.
        """
        stretches = (
            self.skip_rows[lists, None] * self.skips.shape[1]
            + pivots // POSTINGS_PER_BLOCK
        )
        blocks = self.first_blocks[lists, None] + self.skips.take(stretches)
        blocks += (self.block_ends.take(blocks) < pivots) & self.goes_on.take(blocks)
        maxima = self._scores(
            self.weights[lists, None], self.block_peaks.take(blocks), pivots
        )
        return blocks, maxima * (self.block_ends.take(blocks) >= pivots)

    def move_deep(
        self, blocks: np.ndarray, maxima: np.ndarray, pivots: np.ndarray
    ) -> np.ndarray:
        """Each pivot's score from the blocks of a shallow move, by bisecting them."""
        rows, columns = np.nonzero(maxima)
        blocks = blocks[rows, columns]
        wanted = pivots[columns]
        cursors = self.block_firsts[blocks]
        lasts = self.block_lasts[blocks]
        step = POSTINGS_PER_BLOCK
        while step := step // 2:
            ahead = np.minimum(cursors + step, lasts)
            cursors = np.where(self.documents_at(ahead) <= wanted, ahead, cursors)
        impacts = self._impacts.take(cursors) * (self.documents_at(cursors) == wanted)
        return np.bincount(columns, impacts, len(pivots))


class TopHits:
    """One query's best hits in the shards searched so far. None scores less than ``floor``."""

    def __init__(self, terms: np.ndarray, k: int, floor: float = 0.0) -> None:
        """``terms`` are places in ``Shard.lists``, commonest first."""
        self.terms = terms
        self.k = k
        self.threshold = floor
        self.scores = np.empty(0)
        self.doc_ids = np.empty(0, np.int64)

    def search(self, shard: Shard) -> None:
        lists = shard.lists[self.terms]
        lists = lists[lists >= 0]
        bounds = np.concatenate([[0], shard.maxima[lists].cumsum()])
        if not len(lists) or bounds[-1] < self.threshold:
            return
        # Each document's score from the lists read, which are those from ``unread`` on.
        scores, unread = (
            (0, len(lists)) if self.threshold else self._seed(shard, lists, bounds)
        )
        trailing = bounds[1 : unread + 1].searchsorted(
            self.threshold * _TRAILING_FRACTIONS[0]
        )
        scores = scores + shard.read(lists[trailing:unread])
        pivots = np.flatnonzero(scores >= max(self.threshold - bounds[trailing], 1))
        self._pursue(shard, lists[:trailing], bounds, pivots, scores)

    def _seed(
        self, shard: Shard, lists: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, int]:
        """Get a first threshold from the documents that the rarest lists favour.

        Returns those lists' scores, with none for the documents now done, and the lists left.
        """
        postings = np.cumsum(shard.sizes[lists[::-1]])
        common = len(lists) - max(
            1, postings.searchsorted(postings[-1] * _SEEDING_FRACTION)
        )
        scores = shard.read(lists[common:])
        holders = np.flatnonzero(scores)
        seeds = holders[np.argsort(-scores[holders])[: _SEEDS_PER_HIT * self.k]]
        self._pursue(shard, lists[:common], bounds, seeds, scores)
        scores[seeds] = -np.inf
        return scores, common

    def _pursue(
        self,
        shard: Shard,
        lists: np.ndarray,
        bounds: np.ndarray,
        pivots: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        """Complete the pivots' scores, best first. The first n lists add ``bounds[n]`` at most."""
        pivots = pivots[np.argsort(-scores[pivots])]
        while len(
            pivots := pivots[scores[pivots] + bounds[len(lists)] >= self.threshold]
        ):
            cuts = bounds[1 : len(lists) + 1].searchsorted(
                self.threshold * _TRAILING_FRACTIONS
            )
            edges = itertools.pairwise([len(lists), *cuts.tolist(), 0])
            tiers = [
                (lists[start:end], bounds[start]) for end, start in edges if start < end
            ]
            at_once = (
                _PIVOT_BATCH_SIZE if self.threshold else min(self.k, _PIVOT_BATCH_SIZE)
            )
            self._follow(shard, tiers, pivots[:at_once], scores[pivots[:at_once]])
            pivots = pivots[at_once:]

    def _follow(
        self, shard: Shard, tiers: list, pivots: np.ndarray, scores: np.ndarray
    ) -> None:
        """Move the trailing cursors. A tier is some lists, and the most that all later ones add."""
        for lists, later in tiers:
            blocks, maxima = shard.move_shallow(lists, pivots)
            if not (
                passes := scores + maxima.sum(axis=0) + later >= self.threshold
            ).any():
                return
            scores = scores + shard.move_deep(blocks, maxima * passes, pivots)
            if not (hopeful := scores + later >= self.threshold).any():
                return
            pivots, scores = pivots[hopeful], scores[hopeful]
        self._offer(shard.doc_ids[pivots], scores)

    def _offer(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        if not (is_hit := scores >= self.threshold).any():
            return
        scores = np.concatenate([self.scores, scores[is_hit]])
        doc_ids = np.concatenate([self.doc_ids, doc_ids[is_hit]])
        best = np.lexsort((doc_ids, -scores))[: self.k]
        self.scores, self.doc_ids = scores[best], doc_ids[best]
        if len(best) == self.k:
            self.threshold = self.scores[-1]
