"""The attention model learns from every text that it is given."""

from __future__ import annotations

import numpy as np

from retention.llm import attention


def _texts(count: int, seed: int) -> list[np.ndarray]:
    """Made-up texts in which each subword mostly follows from the one before."""
    rng = np.random.default_rng(seed)
    texts = []
    for _ in range(count):
        ids = [0]
        while len(ids) < 200:
            ids.append(int((ids[-1] * 7 + 3) % 50 if rng.random() < 0.9 else rng.integers(50)))
        texts.append(np.array(ids))
    return texts


def test_a_pass_sees_every_subword_and_improves_new_texts():
    texts = _texts(300, 1)
    counts = np.bincount(np.concatenate(texts), minlength=200)
    start = attention.train_attention(texts[:5], counts, steps=20)
    before = {k: v.copy() for k, v in start.weights.items()}
    learnt, windows = attention.learn_from_all(start, iter(texts), rate=0.01)
    assert windows == -(-(300 * 200 - 1) // attention.WINDOW)
    assert all((start.weights[k] == before[k]).all() for k in before)
    new = _texts(20, 2)
    assert learnt.log10(new).sum() > start.log10(new).sum()


def test_windows_are_full_however_texts_arrive(monkeypatch):
    monkeypatch.setattr(attention, "SHUFFLED", 2)
    seen = []
    monkeypatch.setattr(attention._Adam, "step", lambda self, ids, speed: seen.extend(ids.tolist()))
    model = attention.train_attention([np.arange(3)], np.ones(200), steps=0)
    for sizes in ([1], [5], [64, 1], [65], [1000, 3, 1, 70]):
        seen.clear()
        flat = np.arange(1, sum(sizes) + 1)
        attention.learn_from_all(model, np.split(flat, np.cumsum(sizes)[:-1]))
        predicted = {x for window in seen for x in window[1:]} - {0}
        assert predicted == set(flat[1:].tolist())


def test_scores_do_not_depend_on_the_batch():
    texts = _texts(6, 3) + [np.array([0, 1]), np.arange(60), np.arange(66)]
    model = attention.train_attention(texts, np.ones(200), steps=5)
    together = model.log10(texts)
    assert np.allclose(together, [model.log10([x])[0] for x in texts], rtol=1e-4)


def test_gradients_are_slopes_of_the_loss(monkeypatch):
    monkeypatch.setattr(attention, "BLOCK", 2)
    ids = np.concatenate(_texts(3, 4))[: 5 * 65].reshape(5, 65)
    model = attention.train_attention([ids.ravel()], np.ones(200), steps=5)
    targets = model.classes[ids[:, 1:]]

    def loss() -> float:
        logits = model.forward(ids[:, :-1])[0].astype(np.float64)
        chosen = np.take_along_axis(logits, targets[..., None], axis=2)[..., 0]
        return float((np.log(np.exp(logits).sum(axis=2)) - chosen).mean())

    gradients = attention._gradients(model, ids[:, :-1], targets)
    for name, gradient in gradients.items():
        values, at = model.weights[name], np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        middle = values[at]
        values[at] = middle + 0.01
        above = loss()
        values[at] = middle - 0.01
        slope = (above - loss()) / 0.02
        values[at] = middle
        assert abs(slope - gradient[at]) < 0.05 * abs(slope) + 1e-4, name


def test_gradients_do_not_depend_on_the_block(monkeypatch):
    ids = np.concatenate(_texts(3, 5))[: 7 * 65].reshape(7, 65)
    model = attention.train_attention([ids.ravel()], np.ones(200), steps=5)
    whole = attention._gradients(model, ids[:, :-1], model.classes[ids[:, 1:]])
    monkeypatch.setattr(attention, "BLOCK", 3)
    parts = attention._gradients(model, ids[:, :-1], model.classes[ids[:, 1:]])
    assert all(np.allclose(whole[k], parts[k], atol=1e-6) for k in whole)


def test_steps_are_those_of_adam_however_weights_are_cut(monkeypatch):
    monkeypatch.setattr(attention, "WEIGHTS", 100)
    texts = _texts(3, 6)
    model = attention.train_attention(texts, np.ones(200), steps=5)
    expected = {k: v.copy() for k, v in model.weights.items()}
    means, squares = ({k: np.zeros_like(v) for k, v in expected.items()} for _ in range(2))
    draw, adam = np.random.default_rng(8), attention._Adam(model)
    for number in range(1, 4):
        gradients = {k: draw.normal(size=v.shape).astype(np.float32) for k, v in expected.items()}
        monkeypatch.setattr(attention, "_gradients", lambda *_, found=gradients: found)
        adam.step(texts[0][None, :65], 0.01)
        for name, gradient in gradients.items():
            means[name] += 0.1 * (gradient - means[name])
            squares[name] += 0.01 * (gradient**2 - squares[name])
            expected[name] -= 0.01 * (means[name] / (1 - 0.9**number)) / (np.sqrt(squares[name] / (1 - 0.99**number)) + 1e-6)
    assert all((model.weights[name] == expected[name]).all() for name in expected)


def test_a_step_leaves_subwords_alone_that_never_had_a_gradient(monkeypatch):
    moved, move = [], attention._Adam._move
    monkeypatch.setattr(attention._Adam, "_move", lambda self, *arrays: (moved.append(arrays[0].size), move(self, *arrays)))
    model = attention.train_attention([np.arange(3)], np.ones(40_000), steps=0)
    before = model.weights["embedding"].copy()
    attention._Adam(model).step(np.arange(65)[None] % 50, 0.01)
    assert (model.weights["embedding"][50:] == before[50:]).all() and (model.weights["embedding"][:50] != before[:50]).any()
    assert sum(moved) < 10_000
