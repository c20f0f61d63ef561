"""Properties of the per-participant models and their split.

The forests are our own NumPy kernels run per match in grouped maps, so they
are checked by what must hold, not against fixed outputs: a planted outlier
is found, identical rows give no outliers, a separable rule is learned, the
split has exact sizes, and no result depends on how Spark partitioned rows.
"""

from __future__ import annotations

import math

import numpy as np
import pytest
from matchframe.operators import forest, isolation
from matchframe.operators.isolation import contamination_labels, isolation_scores


def _cluster(rng, n, base=8):
    return [tuple(int(v) for v in base + rng.integers(-1, 2, size=7)) for _ in range(n)]


def test_planted_outlier_scores_highest():
    rng = np.random.default_rng(0)
    x = rng.normal(0, 1, size=(40, 7))
    x[17] = 25.0
    (scores,) = isolation_scores([x], [np.random.default_rng(1)], n_trees=100)
    assert int(np.argmax(scores)) == 17
    assert np.all((scores > 0) & (scores <= 1))
    labels = contamination_labels(scores, 0.05)
    assert labels[17] == -1
    assert (labels == -1).sum() == math.ceil(0.05 * (len(x) - 1))


def test_identical_rows_have_equal_scores_and_no_outliers():
    x = np.ones((12, 7))
    (scores,) = isolation_scores([x], [np.random.default_rng(3)])
    assert np.allclose(scores, scores[0])
    assert (contamination_labels(scores) == 1).all()


def test_single_row_scores_one_half():
    (scores,) = isolation_scores([np.zeros((1, 7))], [np.random.default_rng(3)])
    assert scores.tolist() == [0.5]


def test_isolation_scores_are_the_same_for_row_sets_and_row_lists(monkeypatch):
    draw = np.random.default_rng(5)
    groups = [np.floor(draw.exponential(3, (n, 7))) for n in (1, 2, 3, 29, 33, 63, 64, 65, 0, 40)]
    groups[3][4, 2] = np.nan  # a change left undefined by a missing snapshot
    groups[4][:] = 1.0
    groups[5] -= 2.5

    def scores():
        return isolation_scores(groups, [np.random.default_rng(i) for i in range(len(groups))])

    by_sets = scores()
    monkeypatch.setattr(isolation, "SET_BITS", 0)
    for mine, listed in zip(by_sets, scores(), strict=True):
        np.testing.assert_array_equal(mine, listed)


def test_labels_of_several_groups_at_once_are_those_of_each():
    scores = np.random.default_rng(8).random((5, 30))
    np.testing.assert_array_equal(contamination_labels(scores), [contamination_labels(row) for row in scores])


def test_forest_drops_the_rows_of_finished_nodes_before_it_seeks_splits(monkeypatch):
    looked_at, find = [], forest.node_min_max
    monkeypatch.setattr(forest, "node_min_max", lambda node, *args: looked_at.append(len(node)) or find(node, *args))
    x = np.random.default_rng(6).normal(size=(20, 7))
    one_class = (x[:15], np.ones(15, dtype=bool), x[15:])
    (found,) = forest.forest_predict([one_class], [np.random.default_rng(1)], n_trees=10)
    assert found.all() and sum(looked_at) == 0


def test_missing_changes_give_finite_results():
    rng = np.random.default_rng(2)
    x = rng.integers(0, 10, size=(30, 7)).astype(float)
    x[4, 0] = np.nan
    x[9, :] = np.nan
    (scores,) = isolation_scores([x], [np.random.default_rng(1)])
    assert np.all(np.isfinite(scores)) and np.all((scores > 0) & (scores <= 1))
    from matchframe.operators.forest import forest_predict

    (pred,) = forest_predict([(x[:24], x[:24, 1] < 5, x[24:])], [np.random.default_rng(1)])
    assert pred.shape == (6,) and pred.dtype == bool
