import itertools
import math

import numpy as np

from staylens.operators.treeshap import Tree, contributions


def tiny_tree():
    # node: 0 root split f0<=0.5 ; 1 split f1<=1.5 ; 2 split f0<=2.5 (repeated feature) ; leaves 3,4,5,6
    left = np.array([1, 3, 5, -1, -1, -1, -1])
    right = np.array([2, 4, 6, -1, -1, -1, -1])
    feat = np.array([0, 1, 0, -1, -1, -1, -1])
    thr = np.array([0.5, 1.5, 2.5, 0, 0, 0, 0])
    val = np.array([0, 0, 0, 1.0, 3.0, -2.0, 5.0])
    cov = np.array([100.0, 40.0, 60.0, 10.0, 30.0, 35.0, 25.0])
    return Tree(left, right, feat, thr, val, cov, 0.7)


def expvalue(t, x, subset, j=0):
    if t.left[j] < 0:
        return t.value[j]
    f = t.feature[j]
    if f in subset:
        return expvalue(t, x, subset, t.left[j] if x[f] <= t.threshold[j] else t.right[j])
    l, r = t.left[j], t.right[j]
    return (t.cover[l] * expvalue(t, x, subset, l) + t.cover[r] * expvalue(t, x, subset, r)) / t.cover[j]


def brute_shap(t, x, m):
    phi = np.zeros(m)
    for i in range(m):
        rest = [k for k in range(m) if k != i]
        for size in range(m):
            for s in itertools.combinations(rest, size):
                wgt = math.factorial(size) * math.factorial(m - size - 1) / math.factorial(m)
                phi[i] += wgt * (expvalue(t, x, set(s) | {i}) - expvalue(t, x, set(s)))
    return phi * t.weight


def test_contributions_match_enumeration_and_add_up():
    t = tiny_tree()
    lone = Tree(*(np.array([v]) for v in (-1, -1, -1, 0.0, 4.0, 100.0)), 0.5)  # a tree that never splits
    x = np.array([[0.0, 1.0, 9.0], [1.0, 3.0, 0.0], [3.0, 0.0, 0.0], [2.0, 2.0, 2.0], [0.5, 1.5, 0.0]])
    shap, predicted = contributions([t, lone], x)
    assert np.allclose(shap, [brute_shap(t, row, 3) for row in x], atol=1e-12)
    assert np.allclose(predicted, [t.weight * expvalue(t, row, {0, 1, 2}) + 2.0 for row in x], atol=1e-12)
    assert np.allclose(t.weight * t.expected() + 2.0 + shap.sum(axis=1), predicted, atol=1e-12)
    assert (shap[:, 2] == 0).all()
    assert contributions([t], x[:0])[0].shape == (0, 3)
