import numpy as np
import pytest

from flowguard.models import growing
from flowguard.models.growing import NO_SPLIT, TreeGrower, Slots


def make_binned_features(rng, num_rows, bins_per_feature, categoricals=1):
    """Generate random binned features, with about half of the rows in one bin of each feature."""
    features = np.repeat(np.arange(len(bins_per_feature)), bins_per_feature)
    bins = rng.integers(bins_per_feature, size=(num_rows, len(bins_per_feature)))
    bins = np.where(rng.random(bins.shape) < 0.5, rng.integers(bins_per_feature), bins)
    row_slots = (bins + np.cumsum(bins_per_feature) - bins_per_feature).astype(
        np.min_scalar_type(len(features))
    )
    return Slots(features, features < categoricals), row_slots


def compute_reference_node_means(slots, row_slots, residuals, is_training, max_depth):
    train_indices = np.flatnonzero(is_training)
    means = np.full(
        len(row_slots), residuals[train_indices].sum() / max(len(train_indices), 1)
    )
    if not max_depth or not len(train_indices):
        return means
    (split,), *_ = slots.best_splits(
        slots.histogram(
            0 * train_indices, row_slots[train_indices], residuals[train_indices]
        )
    )
    if split != NO_SPLIT:
        right_mask = slots.goes_right(
            row_slots, np.arange(len(row_slots)), np.full(len(row_slots), split)
        )
        for mask in (right_mask, ~right_mask):
            child_data = row_slots[mask], residuals[mask], is_training[mask]
            means[mask] = compute_reference_node_means(
                slots, *child_data, max_depth - 1
            )
    return means


@pytest.mark.parametrize("table_cells", [0, 4_000_000], ids=["searched", "tabulated"])
@pytest.mark.parametrize(
    "widths", [(1,), (5, 1, 2, 9), (5, 250), (40, 120, 120, 3)], ids=str
)
@pytest.mark.parametrize("values", [1, 2, 1 << 27])
def test_tree_matches_recursive_reference(monkeypatch, table_cells, widths, values):
    monkeypatch.setattr(growing, "_TABLE_CELLS", table_cells)
    rng = np.random.default_rng(values)
    slots, row_slots = make_binned_features(rng, 400, widths)
    residuals = rng.integers(values, size=400) - values // 2
    is_training = rng.random(400) < 0.8
    grower = TreeGrower(slots, row_slots, is_training)
    for mask in (rng.random(400) < 2, rng.random(400) < 0.5, ~is_training):
        indices = np.flatnonzero(mask)
        for max_depth in (0, 1, 4, 30):
            expected = compute_reference_node_means(
                slots,
                row_slots[indices],
                residuals[indices],
                is_training[indices],
                max_depth,
            )
            assert grower.grow(
                indices, residuals.astype(np.int32), max_depth
            ).tolist() == list(expected)


def test_many_large_residuals_are_summed_exactly():
    rng = np.random.default_rng(0)
    slots, row_slots = make_binned_features(rng, 40_000, (4, 30, 7))
    residuals = (1 << 26) - rng.integers(9, size=40_000)
    is_training = rng.random(40_000) < 0.8
    actual = TreeGrower(slots, row_slots, is_training).grow(
        np.arange(40_000), residuals.astype(np.int32), 5
    )
    assert (
        actual
        == compute_reference_node_means(slots, row_slots, residuals, is_training, 5)
    ).all()
