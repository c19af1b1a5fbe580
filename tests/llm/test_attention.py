"""The attention model on a tiny vocabulary: probabilities, slopes and what a token can see."""

import numpy as np
import pytest

from tallyframe.llm import attention


@pytest.fixture
def model():
    rng = np.random.default_rng(0)
    counts = np.append(rng.integers(0, 50, 139), 30)
    made = attention.Model.new(counts, rng.normal(size=(140, attention.POINT)).astype(np.float32))
    for name, w in made.weights.items():
        made.weights[name] = (w + rng.normal(0, 0.2, w.shape)).astype(np.float64)
    return made


def test_probabilities_of_the_next_token_sum_to_one(model):
    rng = np.random.default_rng(1)
    inputs, first = rng.integers(0, 140, (3, attention.BLOCK)), np.array([True, False, True])
    each = [model.log_probability(inputs, np.full(inputs.shape, token), first) for token in range(140)]
    assert np.allclose(np.exp(each).sum(0), 1, atol=1e-5)


def test_tokens_do_not_see_what_comes_after_them_or_other_texts(model):
    rng = np.random.default_rng(2)
    inputs, first = rng.integers(0, 140, (3, attention.BLOCK)), np.array([True, False, True])
    before = model.log_probability(inputs, inputs, first)
    changed = inputs.copy()
    changed[1, 5] = (changed[1, 5] + 1) % 140
    moved = model.log_probability(changed, inputs, first) != before
    assert not moved[0].any() and not moved[1, :5].any() and not moved[2].any() and moved[1, 5:].any()


def test_slopes_equal_small_differences(model):
    rng = np.random.default_rng(3)
    inputs, targets = rng.integers(0, 140, (2, 3, attention.BLOCK))
    first, counted = np.array([True, False, True]), rng.random((3, attention.BLOCK)) < 0.8

    def loss():
        logits = model.forward(inputs, first)["logits"]
        chosen = logits[np.arange(len(logits)), model.classes[targets.reshape(-1)]]
        return ((np.log(np.exp(logits).sum(1)) - chosen) * counted.reshape(-1)).sum() / counted.sum()

    slopes = model.gradients(inputs, targets, first, counted)
    for name in ("query", "key", "value", "distance", "hidden", "shift", "out", "bias"):
        w = model.weights[name]
        at = np.unravel_index(np.abs(slopes[name]).argmax(), w.shape)
        kept, step = w[at], 1e-4
        w[at] = kept + step
        up = loss()
        w[at] = kept - step
        down = loss()
        w[at] = kept
        assert slopes[name][at] == pytest.approx((up - down) / (2 * step), rel=2e-2), name
