"""TreeSHAP agrees with brute-force Shapley values of the path-dependent expectation."""

from __future__ import annotations

import gc
import itertools
import math
import tracemalloc

import numpy as np

from retainer.learning.explain import Tree, expected_value, forest_contributions, tree_contributions


def random_tree(rng, width, depth):
    left, right, feature, threshold, cover, value = [], [], [], [], [], []

    def grow(level, n):
        i = len(left)
        for lst in (left, right, feature):
            lst.append(-1)
        threshold.append(0.0)
        cover.append(float(n))
        value.append(float(rng.random()))
        if level < depth and n >= 2:
            feature[i] = int(rng.integers(width))
            threshold[i] = float(rng.normal())
            k = int(rng.integers(1, n))
            left[i] = grow(level + 1, k)
            right[i] = grow(level + 1, n - k)
        return i

    grow(0, 200)
    return Tree(np.array(left), np.array(right), np.array(feature), np.array(threshold),
                np.array(cover), np.array(value))


def conditional(tree, x, known, node=0):
    if tree.left[node] < 0:
        return tree.value[node]
    d = tree.feature[node]
    lc, rc = tree.left[node], tree.right[node]
    if d in known:
        return conditional(tree, x, known, lc if x[d] <= tree.threshold[node] else rc)
    c = tree.cover[node]
    return (tree.cover[lc] / c * conditional(tree, x, known, lc)
            + tree.cover[rc] / c * conditional(tree, x, known, rc))


def brute_force(tree, x, width):
    phi = np.zeros(width)
    for i in range(width):
        rest = [j for j in range(width) if j != i]
        for size in range(width):
            for s in itertools.combinations(rest, size):
                w = math.factorial(size) * math.factorial(width - size - 1) / math.factorial(width)
                phi[i] += w * (conditional(tree, x, set(s) | {i}) - conditional(tree, x, set(s)))
    return phi


def predict(tree, x, node=0):
    while tree.left[node] >= 0:
        node = tree.left[node] if x[tree.feature[node]] <= tree.threshold[node] else tree.right[node]
    return tree.value[node]


def test_matches_brute_force_and_adds_up():
    rng = np.random.default_rng(7)
    width = 4
    for _ in range(5):
        tree = random_tree(rng, width, 4)
        x = rng.normal(size=(6, width))
        fast = tree_contributions(tree, x, width)
        for r in range(x.shape[0]):
            assert np.allclose(fast[r], brute_force(tree, x[r], width), atol=1e-10)
            assert abs(fast[r].sum() + expected_value(tree) - predict(tree, x[r])) < 1e-10


def test_forest_is_mean_of_trees_and_unused_features_get_zero():
    rng = np.random.default_rng(3)
    width = 6
    trees = [random_tree(rng, 3, 3) for _ in range(4)]
    x = rng.normal(size=(5, width))
    phi = forest_contributions(trees, x, width)
    assert np.allclose(phi[:, 3:], 0.0)
    base = np.mean([expected_value(t) for t in trees])
    pred = np.array([np.mean([predict(t, row) for t in trees]) for row in x])
    assert np.allclose(phi.sum(axis=1) + base, pred, atol=1e-10)


def test_memory_does_not_grow_with_the_trees():
    rng = np.random.default_rng(4)
    trees, x = [random_tree(rng, 60, 4) for _ in range(60)], rng.normal(size=(2000, 60))
    gc.collect()
    gc.disable()  # what waits for a collection stays in a task's memory
    tracemalloc.start()
    try:
        forest_contributions(trees, x, 60)
        assert tracemalloc.get_traced_memory()[1] < 8 * x.nbytes
    finally:
        tracemalloc.stop()
        gc.enable()
