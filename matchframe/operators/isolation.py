"""Isolation forest (Liu, Ting and Zhou, 2008) grown level by level in NumPy.

One call fits and scores the forests of several independent groups (the
participants of one match) at once: every (group, tree) pair is a root, and
each level splits all open nodes of all trees with a handful of array
operations.  Each group draws from its own generator, in a fixed order, so a
group's scores depend only on its rows and its seed, never on which other
groups share the call or how Spark partitioned them.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from matchframe.operators.forest import node_min_max

EULER_GAMMA = 0.5772156649015329


def average_path_length(n: np.ndarray) -> np.ndarray:
    """Expected path length of an unsuccessful search in a binary tree of n points."""
    n = np.asarray(n, dtype=np.float64)
    out = np.zeros_like(n)
    out[n == 2] = 1.0
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER_GAMMA) - 2.0 * (n[big] - 1.0) / n[big]
    return out


def isolation_scores(
    groups: Sequence[np.ndarray],
    rngs: Sequence[np.random.Generator],
    n_trees: int = 100,
    max_samples: int = 256,
) -> list[np.ndarray]:
    """Anomaly scores in (0, 1] for every row of every group; higher is more isolated.

    Each tree is grown on min(max_samples, n) rows drawn without replacement,
    splits a random non-constant feature at a uniform point, and stops at
    depth ceil(log2(sample size)).  A row's path length is its leaf depth
    plus the expected length below a leaf of that many training rows; the
    score is 2^(-mean length / c(sample size)), and 0.5 for a single row.

    Groups of at most 64 rows, as nearly all games are, keep each node's rows
    as the bits of one number; longer ones list them.  Both ways give the same
    scores.
    """
    out = [np.zeros(0) for _ in groups]
    small = [p for p, x in enumerate(groups) if 0 < len(x) <= min(SET_BITS, max_samples)]
    large = [p for p, x in enumerate(groups) if len(x) > min(SET_BITS, max_samples)]
    for path_sums, members in ((_path_sums_of_sets, small), (_path_sums_of_lists, large)):
        if not members:
            continue
        chosen = [np.asarray(groups[p], dtype=np.float64) for p in members]
        sums = path_sums(chosen, [rngs[p] for p in members], n_trees, max_samples)
        usual = average_path_length(np.minimum([len(x) for x in chosen], max_samples))
        for p, x, path_sum, c in zip(members, chosen, sums, usual):
            out[p] = np.power(2.0, -(path_sum / n_trees) / c) if len(x) > 1 else np.full(1, 0.5)
    return out


SET_BITS = 64
"""Rows that fit one set of :func:`_path_sums_of_sets`."""


def _depth_limits(sample_sizes: np.ndarray) -> np.ndarray:
    return np.ceil(np.log2(np.maximum(sample_sizes, 2))).astype(np.int64)


def _draws(rngs, node_group, n_feat: int) -> np.ndarray:
    """For each node to split, in the order of the groups, a number per feature and one for the threshold."""
    last = np.cumsum(np.bincount(node_group, minlength=len(rngs)))
    u = np.empty((len(node_group), n_feat + 1))
    for rng, start, end in zip(rngs, np.r_[0, last], last):
        if end > start:
            rng.random(out=u[start:end])
    return u


def _thresholds(u, lo, hi) -> np.ndarray:
    thr = lo + u * (hi - lo)
    return np.where(thr >= hi, lo, thr)


def _path_sums_of_sets(groups, rngs, n_trees: int, max_samples: int) -> list[np.ndarray]:
    """Each row's path lengths over all trees, for groups of at most SET_BITS rows, which every tree grows on.

    A node holds its rows once per feature, as a set whose bit i stands for
    the row with the i-th smallest value.  Its range is then found from the
    lowest and the highest bit, and a split is one AND with the set of all
    rows up to the threshold, so the work grows with the nodes, not the rows.
    Only the ranges that a split needs are looked up, and nodes that cannot
    split any more hold their rows once.
    """
    sizes = np.array([len(x) for x in groups])
    width, n_feat = sizes.max(), groups[0].shape[1]
    x = np.full((len(groups), width, n_feat), np.nan)
    for p, rows in enumerate(groups):
        x[p, : len(rows)] = rows
        rngs[p].random((n_trees, len(rows)))  # the order in which the trees draw the rows: all are drawn
    order = np.argsort(x, axis=1, kind="stable")  # missing values come last, the padding behind them
    # A column of values per group and feature, as long as a power of two for the search of thresholds.
    column_size = 1 << int(width - 1).bit_length()
    values = np.full((len(groups), n_feat, column_size), np.nan)
    values[:, :, :width] = np.take_along_axis(x, order, axis=1).transpose(0, 2, 1)
    steps = column_size >> np.arange(1, int(column_size).bit_length())
    # The feature with the most distinct values tells for nearly every node that its rows differ.
    telling = np.argmax((values[:, :, 1:] > values[:, :, :-1]).sum(axis=2), axis=1) if column_size > 1 else np.zeros(len(groups), dtype=np.int64)
    values = values.ravel()
    bit = np.left_shift(np.uint64(1), np.argsort(order, axis=1).astype(np.uint64))
    # up_to[p, f, k]: the k rows with the smallest values of f, as a set of each feature
    up_to = np.zeros((len(groups), n_feat, column_size, n_feat), dtype=np.uint64)
    for f in range(n_feat):
        np.cumsum(np.take_along_axis(bit, order[:, : column_size - 1, f, None], axis=1), axis=1, out=up_to[:, f, 1 : width + 1])
    up_to = up_to.reshape(-1, n_feat)
    first_row, row_of = np.r_[0, np.cumsum(sizes)], order[:, :, 0]
    below_leaf = average_path_length(np.arange(width + 1))
    limits = _depth_limits(sizes)

    def value_range(rows, column):
        """Smallest and largest value in each set of rows, which stands for a column of values."""
        lowest = np.bitwise_count(~rows & (rows - np.uint64(1)))
        # Without the bit after the highest one, rounding to a double keeps its exponent.
        highest = ((rows & ~(rows >> np.uint64(1))).astype(np.float64).view(np.int64) >> 52) - 1023
        return values.take(column * column_size + lowest), values.take(column * column_size + highest)

    def range_of(sets, feat, group):
        return value_range(sets.take(np.arange(0, sets.size, n_feat) + feat), group * n_feat + feat)

    features = np.arange(n_feat)
    node_group = np.repeat(np.arange(len(groups)), n_trees)
    whole = np.array([(1 << int(n)) - 1 for n in sizes], dtype=np.uint64)
    sets = np.repeat(whole, n_trees * n_feat).reshape(-1, n_feat)
    path_sum = np.zeros(sizes.sum())
    set_bytes = -(-int(width) // 8)
    depth = 0
    while len(sets):
        count = np.bitwise_count(sets[:, 0])
        can = (count >= 2) & (depth < limits)[node_group]
        split = np.flatnonzero(can)
        inner, group = sets.take(split, axis=0), node_group[split]
        if len(split):
            lo, hi = range_of(inner, telling[group], group)
            alike = np.flatnonzero(~(hi > lo))
            if len(alike):
                lo, hi = value_range(inner[alike], group[alike, None] * n_feat + features)
                alike = alike[~(hi > lo).any(axis=1)]
                can[split[alike]] = False
                inner, group = np.delete(inner, alike, axis=0), np.delete(group, alike)

        leaf = np.flatnonzero(~can)
        held = np.ascontiguousarray(sets[leaf, 0].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :set_bytes])
        found = np.flatnonzero(np.unpackbits(held, bitorder="little").view(bool))
        nth = found // (8 * set_bytes)
        at, place = leaf[nth], found - nth * (8 * set_bytes)
        rows = first_row[node_group[at]] + row_of.take(node_group[at] * width + place)
        path_sum += np.bincount(rows, weights=depth + below_leaf[count[at]], minlength=len(path_sum))

        if len(group) == 0:
            break
        u = _draws(rngs, group, n_feat)
        feat = np.argmin(u[:, :n_feat], axis=1)
        lo, hi = range_of(inner, feat, group)
        other = np.flatnonzero(~(hi > lo))  # the feature drawn does not vary in these nodes: take the next that does
        if len(other):
            los, his = value_range(inner.take(other, axis=0), group[other, None] * n_feat + features)
            feat[other] = f = np.argmin(np.where(his > los, u.take(other, axis=0)[:, :n_feat], np.inf), axis=1)
            at = np.arange(0, los.size, n_feat) + f
            lo[other], hi[other] = los.take(at), his.take(at)
        thr = _thresholds(u[:, n_feat], lo, hi)
        column = (group * n_feat + feat) * column_size
        n_left = column - 1  # then the place of the last value up to the threshold
        for step in steps:
            n_left += step * (values.take(n_left + step) <= thr)
        n_left += 1
        depth += 1
        if depth < limits.max():
            left = inner & up_to.take(n_left, axis=0)
        else:
            inner = inner[:, :1]
            left = inner & up_to[:, 0].take(n_left)[:, None]
        sets = np.concatenate([left, inner ^ left], axis=1).reshape(-1, inner.shape[1])
        node_group = np.repeat(group, 2)
    return np.split(path_sum, first_row[1:-1])


def _path_sums_of_lists(groups, rngs, n_trees: int, max_samples: int) -> list[np.ndarray]:
    """Each row's path lengths over all trees, for groups of any size."""
    sizes = np.array([len(x) for x in groups])
    x = np.concatenate(groups)
    first_row = np.r_[0, np.cumsum(sizes)]
    samples = np.minimum(sizes, max_samples)
    limits = _depth_limits(samples)
    s_rows, s_node, q_rows, q_node = [], [], [], []
    for p, n in enumerate(sizes):
        roots = p * n_trees + np.arange(n_trees)
        order = np.argsort(rngs[p].random((n_trees, n)), axis=1)[:, : samples[p]]
        s_rows.append(first_row[p] + order.ravel())
        s_node.append(np.repeat(roots, samples[p]))
        q_rows.append(first_row[p] + np.tile(np.arange(n), n_trees))
        q_node.append(np.repeat(roots, n))
    s_rows, s_node, q_rows, q_node = (np.concatenate(parts) for parts in (s_rows, s_node, q_rows, q_node))
    node_group = np.repeat(np.arange(len(groups)), n_trees)
    path_sum = np.zeros(len(x))
    depth = 0
    while len(q_rows):
        count = np.bincount(s_node, minlength=len(node_group))
        mins, maxs = node_min_max(s_node, x[s_rows], len(node_group))
        varying = maxs > mins
        can = (count >= 2) & (depth < limits[node_group]) & varying.any(axis=1)
        done = ~can[q_node]
        lengths = depth + average_path_length(count[q_node[done]])
        path_sum += np.bincount(q_rows[done], weights=lengths, minlength=len(x))
        split = np.flatnonzero(can)
        if len(split) == 0:
            break
        u = _draws(rngs, node_group[split], x.shape[1])
        feat = np.argmin(np.where(varying[split], u[:, :-1], np.inf), axis=1)
        thr = _thresholds(u[:, -1], mins[split, feat], maxs[split, feat])
        rank = np.full(len(node_group), -1)
        rank[split] = np.arange(len(split))
        keep = can[s_node]
        s_rows, r = s_rows[keep], rank[s_node[keep]]
        s_node = 2 * r + (x[s_rows, feat[r]] > thr[r])
        q_rows, r = q_rows[~done], rank[q_node[~done]]
        q_node = 2 * r + (x[q_rows, feat[r]] > thr[r])
        node_group = np.repeat(node_group[split], 2)
        depth += 1
    return np.split(path_sum, first_row[1:-1])


def contamination_labels(scores: np.ndarray, contamination: float = 0.05) -> np.ndarray:
    """-1 for scores strictly above the (1 - contamination) percentile, else +1.

    ``scores`` are those of one group, or one row for each of several groups of the same size.
    """
    if scores.size == 0:
        return np.zeros(scores.shape, dtype=np.int32)
    cut = np.percentile(scores, 100.0 * (1.0 - contamination), axis=-1, keepdims=True)
    return np.where(scores > cut, -1, 1).astype(np.int32)
