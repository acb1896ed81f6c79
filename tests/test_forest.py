import numpy as np

from supplyplan.operators.forest import RandomForest, lag_examples, recursive_forecast


def test_constant_series_gives_constant_forecast():
    out = recursive_forecast(np.full(40, 5.0), 10)
    assert np.allclose(out, 5.0)


def test_forecast_is_non_negative_and_repeatable():
    rng = np.random.default_rng(0)
    y = rng.integers(0, 20, 120).astype(float)
    a = recursive_forecast(y, 30)
    b = recursive_forecast(y, 30)
    assert (a >= 0).all()
    assert np.array_equal(a, b)


def test_few_examples_fall_back_to_the_last_value():
    # 12 rows give 5 lag examples: too few, so the last value repeats.
    y = np.arange(12, dtype=float)
    assert np.allclose(recursive_forecast(y, 4), 11.0)
    # 13 rows give 6 examples: the forest is fitted.
    y13 = np.arange(13, dtype=float)
    assert not np.allclose(recursive_forecast(y13, 4), 12.0)


def test_empty_history_forecasts_zero():
    assert np.allclose(recursive_forecast(np.array([]), 3), 0.0)


def test_lag_examples_align():
    y = np.arange(10, dtype=float)
    x, t = lag_examples(y)
    assert x.shape == (3, 2)
    assert list(t) == [7.0, 8.0, 9.0]
    assert list(x[0]) == [6.0, 0.0]


def test_single_tree_fits_training_points_exactly():
    x = np.array([[1.0, 0.0], [2.0, 0.0], [3.0, 1.0], [4.0, 1.0]])
    y = np.array([1.0, 2.0, 3.0, 4.0])
    forest = RandomForest(x, y, 1, 0)
    sample = np.random.default_rng(0).integers(0, 4, 4)
    for i in np.unique(sample):
        assert forest.leaves(x[i])[0] == y[i]


def _brute_tree(x, y):
    """Recursive CART written plainly: try every cut of every feature, keep the first best."""
    n = len(y)
    if n < 2 or y.min() == y.max():
        return ("leaf", y.sum() / n)
    best = None
    for f in range(x.shape[1]):
        o = np.argsort(x[:, f], kind="stable")
        xs, ys = x[o, f], y[o]
        total = ys.sum()
        for k in range(n - 1):
            if xs[k + 1] <= xs[k]:
                continue
            left = ys[: k + 1].sum()
            right = total - left
            score = left * left / (k + 1) + right * right / (n - k - 1)
            if best is None or score > best[0]:
                cut = (xs[k] + xs[k + 1]) / 2
                best = (score, f, xs[k] if cut >= xs[k + 1] else cut)
    if best is None:
        return ("leaf", y.sum() / n)
    _, f, cut = best
    m = x[:, f] <= cut
    return ("node", f, cut, _brute_tree(x[m], y[m]), _brute_tree(x[~m], y[~m]))


def _brute_predict(tree, row):
    while tree[0] == "node":
        tree = tree[3] if row[tree[1]] <= tree[2] else tree[4]
    return tree[1]


def test_level_wise_forest_equals_recursive_trees_on_the_same_bootstrap():
    rng = np.random.default_rng(1)
    for _ in range(25):
        y = rng.integers(0, 15, rng.integers(13, 80)).astype(float)
        x, target = lag_examples(y)
        forest = RandomForest(x, target, 5, 42)
        boot = np.random.default_rng(42)
        trees = []
        for _ in range(5):
            s = boot.integers(0, len(target), len(target))
            trees.append(_brute_tree(x[s], target[s]))
        for row in np.vstack([x, rng.integers(-1, 16, (20, 2))]):
            want = [_brute_predict(t, row) for t in trees]
            assert forest.leaves(row).tolist() == want


def test_held_out_weekly_pattern_is_continued_exactly():
    week = np.array([3.0, 9.0, 4.0, 12.0, 7.0, 1.0, 15.0])
    series = np.tile(week, 20)
    history, held_out = series[:-14], series[-14:]
    assert np.array_equal(recursive_forecast(history, 14), held_out)


def test_held_out_accuracy_beats_the_last_value_on_a_noisy_week():
    rng = np.random.default_rng(7)
    week = np.array([20.0, 35.0, 30.0, 60.0, 80.0, 10.0, 5.0])
    series = np.tile(week, 30) + rng.normal(0, 3, 210).round()
    history, held_out = series[:-28], series[-28:]

    def wape(p):
        return np.abs(held_out - p).sum() / held_out.sum() * 100

    forest = wape(recursive_forecast(history, 28))
    naive = wape(np.full(28, history[-1]))
    assert forest < 15.0 < naive
