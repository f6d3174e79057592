"""The NumPy steps that grow regression trees on binned rows, for use inside tasks.

A row's features are slots: one number for each feature and bin, or each feature and category.
Residuals are whole numbers, so that their sums, and hence the trees, are the same however the rows
are divided among tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Leaves room to add up the residuals of a hundred billion rows.
RESIDUAL_UNIT = 2.0**-24
NO_SPLIT = -1

# Rows are counted in stretches whose slots fit the processor's cache.
_ROWS_PER_CHUNK = 4_096
# A level with more nodes times slots than this finds its cells by searching, not in a table.
_TABLE_CELLS = 4_000_000
# Rows in finished leaves are set aside once those of growing nodes fall below this share.
_TRAINING_FRACTION = 0.75


class Histogram(NamedTuple):
    """The rows and the sum of residuals in each cell that has any. A cell is a node and a slot."""

    cells: np.ndarray
    counts: np.ndarray
    sums: np.ndarray


class Splits(NamedTuple):
    """Per node, the slot to split at or ``NO_SPLIT``, and the rows and sum of the whole node."""

    slots: np.ndarray
    counts: np.ndarray
    sums: np.ndarray


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))


def _chunk_slices(rows: int, size: int = _ROWS_PER_CHUNK) -> Iterator[slice]:
    return (slice(first, first + size) for first in range(0, rows, size))


def merge_histograms(histograms: list[Histogram]) -> Histogram:
    cells, counts, sums = map(np.concatenate, zip(*histograms))
    order = np.argsort(cells)
    starts = _run_starts(cells[order])
    totals = (np.add.reduceat(values[order], starts) for values in (counts, sums))
    return Histogram(cells[order][starts], *totals)


@dataclass(frozen=True)
class Slots:
    """Each slot's feature, and whether it is a category.

    A split sends a number's slots up to its own to the left, and of categories only its own.
    """

    features: np.ndarray
    is_category: np.ndarray

    @property
    def _slot_bits(self) -> int:
        return len(self.features).bit_length()

    def histogram(
        self, nodes: np.ndarray, slots: np.ndarray, residuals: np.ndarray
    ) -> Histogram:
        """Sort the cells rather than tabulate them, since deep nodes leave most of them empty."""
        row_bits = len(nodes).bit_length()
        entries = slots.astype(np.int64)
        entries <<= row_bits
        entries |= (nodes << self._slot_bits + row_bits | np.arange(len(nodes)))[
            :, None
        ]
        entries = entries.ravel()
        entries.sort()
        cells = entries >> row_bits
        starts = _run_starts(cells)
        entries &= (1 << row_bits) - 1
        sums = np.add.reduceat(residuals[entries], starts)
        return Histogram(cells[starts], np.diff(starts, append=len(cells)), sums)

    def best_splits(self, histogram: Histogram) -> Splits:
        """The split of each node that most lowers the variance; the first slot wins a tie.

        The nodes must be numbered from 0 without gaps.
        """
        cells, counts, sums = histogram
        nodes = cells >> self._slot_bits
        slots = cells & (1 << self._slot_bits) - 1
        firsts = _run_starts(cells - slots + self.features[slots])
        sizes = np.diff(firsts, append=len(cells))
        node_firsts = _run_starts(nodes)
        is_category, sides = self.is_category[slots], []
        for values in (counts, sums):
            running = np.cumsum(values)
            running -= np.repeat(running[firsts] - values[firsts], sizes)
            whole = running[
                node_firsts + sizes[np.searchsorted(firsts, node_firsts)] - 1
            ]
            sides.append(
                (np.where(is_category, values, running).astype(np.float64), whole)
            )
        (left_count, count), (left_sum, total) = sides
        balance = left_count * (count[nodes] - left_count)
        gains = (left_sum - left_count * (total / count)[nodes]) ** 2 / np.maximum(
            balance, 1
        )
        gains[balance == 0] = 0
        best = np.maximum.reduceat(gains, node_firsts)
        winners = np.flatnonzero(gains == best[nodes])
        winners = winners[_run_starts(nodes[winners])]
        return Splits(np.where(best > 0, slots[winners], NO_SPLIT), count, total)

    def left_side(self, histogram: Histogram, split: int) -> tuple[int, int]:
        """The rows that a split sends left and their sum, from the histogram of node 0 alone."""
        slots = histogram.cells
        is_left = slots == split if self.is_category[split] else slots <= split
        is_left &= self.features[slots] == self.features[split]
        return histogram.counts[is_left].sum(), histogram.sums[is_left].sum()

    def goes_right(
        self, slots: np.ndarray, rows: np.ndarray, splits: np.ndarray
    ) -> np.ndarray:
        own = slots[rows, self.features[splits]]
        return np.where(self.is_category[splits], own != splits, own > splits)


class _Front(NamedTuple):
    """The growing ``nodes``, each with so many ``cells`` in turn. A cell has a slot and tally."""

    nodes: np.ndarray
    cells: np.ndarray
    slots: np.ndarray
    tallies: np.ndarray

    @property
    def firsts(self) -> np.ndarray:
        return self.cells.cumsum() - self.cells

    def undecided(self, sizes: np.ndarray) -> "_Front":
        """Only the cells with some but not all of a node's rows, and the nodes that have such."""
        counts = self.tallies.real
        kept = np.flatnonzero((counts > 0) & (counts < sizes.repeat(self.cells)))
        cells = np.diff(np.searchsorted(kept, self.cells.cumsum()), prepend=0)
        has_any = cells > 0
        return _Front(
            self.nodes[has_any], cells[has_any], self.slots[kept], self.tallies[kept]
        )


class TreeGrower:
    """Rows laid out once for all trees that grow on them. ``own`` is by row and feature.

    A tally is a complex number: the training rows, and as its imaginary part their residuals' sum.
    Only what cannot be had by subtraction is counted. A feature's usual slot has what its other
    slots leave of the node, and the larger of two siblings what the smaller leaves of their parent.
    """

    def __init__(self, slots: Slots, own: np.ndarray, is_training: np.ndarray) -> None:
        self._slots = slots
        self._is_training = is_training
        self._columns = np.empty(
            own.shape[::-1], np.min_scalar_type(len(slots.features))
        )
        for part in _chunk_slices(len(own)):
            self._columns[:, part] = own[part].T
        usual = [np.bincount(column, minlength=1).argmax() for column in self._columns]
        self._is_usual = np.isin(np.arange(len(slots.features)), usual)
        is_listed = (own != np.array(usual, own.dtype)) & is_training[:, None]
        self._listed = own[is_listed]
        self._lengths = is_listed.sum(axis=1)
        self._offsets = self._lengths.cumsum() - self._lengths
        self._sizes = np.bincount(self._listed, minlength=len(slots.features))
        holders = np.arange(len(own)).repeat(self._lengths)
        holders = holders.take(np.argsort(self._listed, kind="stable"))
        self._holders = np.split(holders, self._sizes.cumsum()[:-1])

    def _groups(self, front: _Front) -> tuple[np.ndarray, np.ndarray]:
        """Where each node's cells of each feature begin, and that node's position."""
        features = self._slots.features.take(front.slots)
        firsts = front.firsts
        begins = np.empty(len(features), bool)
        np.not_equal(features[1:], features[:-1], out=begins[1:])
        begins[firsts] = True
        starts = np.flatnonzero(begins)
        return starts, np.arange(len(firsts)).repeat(
            np.add.reduceat(begins, firsts, dtype=int)
        )

    def _entries(
        self, rows: np.ndarray, positions: np.ndarray, residuals: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each listed slot of the rows, the key of its cell and what the row adds there."""
        for part in _chunk_slices(len(rows)):
            own = rows[part]
            lengths = self._lengths.take(own)
            places = (self._offsets.take(own) - lengths.cumsum() + lengths).repeat(
                lengths
            )
            places += np.arange(len(places))
            keys = (positions[part] * len(self._slots.features)).repeat(lengths)
            keys += self._listed.take(places)
            yield keys, (1 + 1j * residuals.take(own)).repeat(lengths)

    def _count(
        self, front: _Front, entries: Iterator[tuple[np.ndarray, np.ndarray]]
    ) -> np.ndarray:
        """Add up entries by cell. A key is a node's position times all slots, plus the slot."""
        width = len(self._slots.features)
        cells = (np.arange(len(front.nodes)) * width).repeat(front.cells) + front.slots
        if len(front.nodes) * width <= _TABLE_CELLS:
            table = np.zeros(len(front.nodes) * width, complex)
            for keys, values in entries:
                np.add.at(table, keys, values)
            return table.take(cells)
        tallies = np.zeros(len(cells), complex)
        for keys, values in entries:
            places = np.searchsorted(cells[:-1], keys)
            np.add.at(tallies, places, values * (cells.take(places) == keys))
        return tallies

    def _complete(
        self, front: _Front, tallies: np.ndarray, starts: np.ndarray, wholes: np.ndarray
    ) -> np.ndarray:
        """Fill in the usual cells, given the whole that each group from ``starts`` adds up to."""
        is_usual = self._is_usual.take(front.slots)
        rest = wholes - np.add.reduceat(tallies, starts)
        tallies[is_usual] = rest[np.logical_or.reduceat(is_usual, starts)]
        return tallies

    def _choose(
        self, front: _Front, totals: np.ndarray, starts: np.ndarray, owners: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Each node's split as by ``Slots.best_splits``, and the tally that it sends left."""
        left = front.tallies.copy()
        left[starts[1:]] -= totals.take(owners[:-1])
        np.cumsum(left, out=left)
        np.copyto(left, front.tallies, where=self._slots.is_category.take(front.slots))
        balance = totals.real.repeat(front.cells)
        balance -= left.real
        balance *= left.real
        balance[balance == 0] = np.inf
        gains = (totals.imag / totals.real).repeat(front.cells)
        gains *= left.real
        gains -= left.imag
        gains *= gains
        gains /= balance
        best = np.maximum.reduceat(gains, front.firsts)
        winners = np.flatnonzero(gains == best.repeat(front.cells))
        winners = winners[np.searchsorted(winners, front.firsts)]
        return np.where(best > 0, front.slots[winners], NO_SPLIT), left[winners]

    def _tests(
        self, splits: np.ndarray, left_moves: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Per split, where its column begins, and the first and the number of the slots that move.

        Slots are unsigned and wrap around, which makes either side of a split one such range.
        """
        high = splits + 1
        low = np.where(self._slots.is_category[splits], splits, 0)
        first = np.where(left_moves, low, high)
        span = np.where(left_moves, high - low, low - high)
        kind = self._columns.dtype
        columns = self._slots.features[splits] * self._columns.shape[1]
        return columns, first.astype(kind), (span * (splits != NO_SPLIT)).astype(kind)

    def _moving(
        self, rows: np.ndarray, nodes: np.ndarray, tests: list[np.ndarray]
    ) -> np.ndarray:
        columns, firsts, spans = tests
        moves = np.empty(len(rows), bool)
        for part in _chunk_slices(len(rows), 4 * _ROWS_PER_CHUNK):
            own = nodes[part]
            places = columns.take(own)
            places += rows[part]
            np.less(
                self._columns.take(places) - firsts.take(own),
                spans.take(own),
                out=moves[part],
            )
        return np.flatnonzero(moves)

    def _root(
        self, seen: np.ndarray, residuals: np.ndarray, total: np.ndarray
    ) -> _Front:
        width = len(self._slots.features)
        front = _Front(
            np.array([0]), np.array([width]), np.arange(width), np.zeros(width, complex)
        )
        if len(seen) == np.count_nonzero(self._is_training):
            tallies = self._sizes.astype(complex)
            filled = np.flatnonzero(self._sizes)
            sums = [
                residuals.take(self._holders[slot]).sum(dtype=np.int64)
                for slot in filled
            ]
            tallies.imag[filled] = sums
        else:
            tallies = self._count(
                front, self._entries(seen, np.zeros_like(seen), residuals)
            )
        tallies = self._complete(
            front, tallies, _run_starts(self._slots.features), total
        )
        return front._replace(tallies=tallies).undecided(total.real)

    def grow(self, rows: np.ndarray, residuals: np.ndarray, levels: int) -> np.ndarray:
        """Grow a tree on those of the ``rows`` that train, and give each its leaf's mean residual.

        The larger child of a split keeps its parent's number, so that most rows stay as they are.
        """
        seen = rows[self._is_training.take(rows)]
        if not len(seen):
            return np.zeros(len(rows))
        totals = np.array([len(seen) + 1j * residuals.take(seen).sum(dtype=np.int64)])
        front = self._root(seen, residuals, totals)
        carried = len(seen)
        leaves = np.zeros(len(residuals), int)
        going = rows
        nodes = np.zeros_like(rows)
        for level in range(levels, 0, -1):
            if not len(front.nodes):
                break
            wholes, (starts, owners) = totals[front.nodes], self._groups(front)
            positions = np.full(len(totals), -1)
            positions[front.nodes] = np.arange(len(wholes))
            if wholes.real.sum() < _TRAINING_FRACTION * carried:
                kept = np.flatnonzero(positions.take(nodes) >= 0)
                carried = wholes.real.sum()
                going, nodes = going.take(kept), nodes.take(kept)

            splits, left = self._choose(front, wholes, starts, owners)
            is_split, left_moves = splits != NO_SPLIT, 2 * left.real <= wholes.real
            smaller = np.where(left_moves, left, wholes - left) * is_split
            tests = [
                np.pad(own, (0, 1))[positions]
                for own in self._tests(splits, left_moves)
            ]
            moved = self._moving(going, nodes, tests)
            movers = going.take(moved)
            origins = positions.take(nodes.take(moved))
            nodes[moved] = leaves[movers] = origins + len(totals)
            children = np.arange(len(wholes)) + len(totals)
            totals[front.nodes] -= smaller
            totals = np.concatenate([totals, smaller])
            if level > 1:
                trains = np.flatnonzero(self._is_training.take(movers))
                entries = self._entries(
                    movers.take(trains), origins.take(trains), residuals
                )
                part = self._complete(
                    front, self._count(front, entries), starts, smaller[owners]
                )
                larger = front._replace(tallies=front.tallies - part)
                sides = (
                    larger.undecided(totals.real[front.nodes] * is_split),
                    front._replace(nodes=children, tallies=part).undecided(
                        smaller.real
                    ),
                )
                front = _Front(*map(np.concatenate, zip(*sides)))
        return (totals.imag / np.maximum(totals.real, 1)).take(leaves.take(rows))
