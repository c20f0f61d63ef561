"""Random-forest classifier (Breiman, 2001) grown level by level in NumPy.

Trees use bootstrap samples (a row drawn k times weighs k), Gini impurity,
two candidate features per split, no depth limit and at least one row per
leaf; class probabilities are averaged over trees and a tie goes to the
negative class.  As in the isolation forest, one call grows the forests of
several groups at once, each from its own generator, so a group's
predictions depend only on its rows and seed.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

CONSTANT_TOL = 1e-7
"""Two feature values closer than this are treated as equal when splitting."""


def node_min_max(node: np.ndarray, values: np.ndarray, n_nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """Per-node column minima and maxima; a node without entries gets inf and -inf.

    Unbuffered ``minimum.at`` / ``maximum.at`` over (node, column) cells in
    one flat pass: no sort, and no per-node overhead for the many tiny
    nodes of deep levels.  A missing value (NaN) makes its cell's range NaN,
    so no node splits on a feature it has a missing value in.
    """
    n_cols = values.shape[1]
    cells = (node[:, None] * n_cols + np.arange(n_cols)).ravel()
    flat = values.ravel()
    lo = np.full(n_nodes * n_cols, np.inf)
    hi = np.full(n_nodes * n_cols, -np.inf)
    with np.errstate(invalid="ignore"):
        np.minimum.at(lo, cells, flat)
        np.maximum.at(hi, cells, flat)
    return lo.reshape(n_nodes, n_cols), hi.reshape(n_nodes, n_cols)


def _best_splits(node, x, rank, w, wy, n_nodes, tot_w, tot_wy):
    """Best Gini split per node over one candidate feature per node.

    ``node`` gives each sample entry's node (only entries of nodes being
    searched), ``x`` the entry's value of that node's candidate feature and
    ``rank`` its place among all values of that feature.
    Returns (proxy, threshold) per node; proxy is -inf where no split exists.
    """
    proxy = np.full(n_nodes, -np.inf)
    thr = np.zeros(n_nodes)
    # One whole number per entry sorts several times faster than two keys.
    order = np.argsort(node * (rank.max(initial=0) + 1) + rank)
    node, x = node[order], x[order]
    idx = np.flatnonzero((node[1:] == node[:-1]) & (x[1:] > x[:-1] + CONSTANT_TOL))
    if len(idx) == 0:
        return proxy, thr
    nd = node[idx]
    searched = np.zeros(n_nodes, dtype=bool)
    searched[node] = True

    def left(weights, total):
        total = np.where(searched, total, 0.0)
        return np.cumsum(weights[order])[idx] - (np.cumsum(total) - total)[nd]

    l_w, l_y = left(w, tot_w), left(wy, tot_wy)
    r_w, r_y = tot_w[nd] - l_w, tot_wy[nd] - l_y
    gini_l = 1.0 - (l_y / l_w) ** 2 - ((l_w - l_y) / l_w) ** 2
    gini_r = 1.0 - (r_y / r_w) ** 2 - ((r_w - r_y) / r_w) ** 2
    value = -r_w * gini_r - l_w * gini_l
    # idx is grouped by node; the first position reaching the node's maximum wins
    seg = np.flatnonzero(np.r_[True, nd[1:] != nd[:-1]])
    best = np.maximum.reduceat(value, seg)
    seg_len = np.diff(np.r_[seg, len(nd)])
    is_best = value == np.repeat(best, seg_len)
    first = np.minimum.reduceat(np.where(is_best, np.arange(len(idx)), len(idx)), seg)
    pick = idx[first]
    t = (x[pick] + x[pick + 1]) / 2.0
    t = np.where(t == x[pick + 1], x[pick], t)
    nodes = nd[seg]
    proxy[nodes] = best
    thr[nodes] = t
    return proxy, thr


def forest_predict(
    groups: Sequence[tuple[np.ndarray, np.ndarray, np.ndarray]],
    rngs: Sequence[np.random.Generator],
    n_trees: int = 100,
    max_features: int = 2,
) -> list[np.ndarray]:
    """Fit one forest per group and predict its test rows.

    Each group is (X_train, y_train as booleans, X_test).  Returns, per
    group, a boolean array over the test rows: True where the averaged
    positive-class probability exceeds the negative one.  A group with fewer
    than 2 training rows returns an empty array.
    """
    out = [np.zeros(0, dtype=bool) for _ in groups]
    fit = [p for p, (xt, _, _) in enumerate(groups) if len(xt) >= 2]
    if not fit:
        return out
    xtr = np.concatenate([np.asarray(groups[p][0], dtype=np.float64) for p in fit])
    ytr = np.concatenate([np.asarray(groups[p][1], dtype=np.float64) for p in fit])
    xte = np.concatenate([np.asarray(groups[p][2], dtype=np.float64).reshape(-1, xtr.shape[1]) for p in fit])
    n_feat = xtr.shape[1]
    tr_sizes = np.array([len(groups[p][0]) for p in fit])
    te_sizes = np.array([len(groups[p][2]) for p in fit])
    tr_off = np.r_[0, np.cumsum(tr_sizes)[:-1]]
    te_off = np.r_[0, np.cumsum(te_sizes)[:-1]]

    s_rows, s_w, s_g, q_rows, q_g = [], [], [], [], []
    for j, p in enumerate(fit):
        n, m = tr_sizes[j], te_sizes[j]
        draws = rngs[p].integers(0, n, size=(n_trees, n))
        flat = (np.arange(n_trees)[:, None] * n + draws).ravel()
        counts = np.bincount(flat, minlength=n_trees * n).reshape(n_trees, n)
        t_idx, r_idx = np.nonzero(counts)
        s_rows.append(tr_off[j] + r_idx)
        s_w.append(counts[t_idx, r_idx].astype(np.float64))
        s_g.append(j * n_trees + t_idx)
        q_rows.append(te_off[j] + np.tile(np.arange(m), n_trees))
        q_g.append(np.repeat(j * n_trees + np.arange(n_trees), m))
    s_rows, s_w, s_g = np.concatenate(s_rows), np.concatenate(s_w), np.concatenate(s_g)
    q_rows, q_g = np.concatenate(q_rows), np.concatenate(q_g)
    s_wy = s_w * ytr[s_rows]
    ranks = np.stack([np.unique(values, return_inverse=True)[1] for values in xtr.T], axis=1)
    node_group = np.repeat(np.arange(len(fit)), n_trees)
    pos_sum = np.zeros(len(xte))
    neg_sum = np.zeros(len(xte))

    while len(s_rows):
        n_nodes = len(node_group)
        tot_w = np.bincount(s_g, weights=s_w, minlength=n_nodes)
        tot_wy = np.bincount(s_g, weights=s_wy, minlength=n_nodes)
        cnt = np.bincount(s_g, minlength=n_nodes)
        pure = (tot_wy == 0) | (tot_wy == tot_w)
        # Nodes that end here need their totals only, so their entries are dropped first.
        mixed = np.flatnonzero((~pure & (cnt >= 2))[s_g])
        s_rows, s_w, s_wy, s_g = s_rows[mixed], s_w[mixed], s_wy[mixed], s_g[mixed]
        mins, maxs = node_min_max(s_g, xtr[s_rows], n_nodes)
        varying = maxs > mins + CONSTANT_TOL
        search = varying.any(axis=1)

        split = np.flatnonzero(search)
        proxy = np.full(n_nodes, -np.inf)
        thr = np.zeros(n_nodes)
        feat = np.zeros(n_nodes, dtype=np.int64)
        if len(split):
            per_group = np.bincount(node_group[split], minlength=len(fit))
            u = np.concatenate([rngs[fit[j]].random((k, n_feat)) for j, k in enumerate(per_group) if k])
            perm = np.argsort(u, axis=1)
            vperm = np.take_along_axis(varying[split], perm, axis=1)
            first_var = np.argmax(vperm, axis=1)
            slot0 = perm[np.arange(len(split)), first_var]
            slots = [slot0]
            if max_features >= 2:
                both = vperm[:, 0] & vperm[:, 1]
                slots.append(np.where(both, perm[:, 1], -1))
            slot_of = np.full(n_nodes, -1)
            for slot in slots:
                slot_of[split] = slot
                f = slot_of[s_g]
                ok = np.flatnonzero(f >= 0)
                at = s_rows[ok] * n_feat + f[ok]
                pr, th = _best_splits(s_g[ok], xtr.take(at), ranks.take(at), s_w[ok], s_wy[ok], n_nodes, tot_w, tot_wy)
                better = pr > proxy
                proxy = np.where(better, pr, proxy)
                thr = np.where(better, th, thr)
                feat = np.where(better, slot_of, feat)
        splits = np.isfinite(proxy)

        done = ~splits[q_g]
        if done.any():
            frac = tot_wy[q_g[done]] / tot_w[q_g[done]]
            pos_sum += np.bincount(q_rows[done], weights=frac, minlength=len(xte))
            neg_sum += np.bincount(q_rows[done], weights=1.0 - frac, minlength=len(xte))
        chosen = np.flatnonzero(splits)
        if len(chosen) == 0:
            break
        rank = np.full(n_nodes, -1)
        rank[chosen] = np.arange(len(chosen))
        keep = splits[s_g]
        s_rows, s_w, s_wy, s_g = s_rows[keep], s_w[keep], s_wy[keep], s_g[keep]
        g = s_g
        s_g = 2 * rank[g] + (xtr[s_rows, feat[g]] > thr[g])
        keep = ~done
        q_rows, g = q_rows[keep], q_g[keep]
        q_g = 2 * rank[g] + (xte[q_rows, feat[g]] > thr[g])
        node_group = np.repeat(node_group[chosen], 2)

    for j, p in enumerate(fit):
        sl = slice(te_off[j], te_off[j] + te_sizes[j])
        out[p] = pos_sum[sl] > neg_sum[sl]
    return out
