"""A small causal self-attention language model over subword ids, in numpy."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np

#: Subwords that one window holds, and how many of them a window takes over from the one before as context only.
WINDOW, CONTEXT = 64, 8
SIZE, SINGLE, GROUPS = 16, 64, 64
#: Windows per step of the first fit, and of a pass over all texts; a pass shuffles so many windows at a time.
BATCH, PASS_BATCH, SHUFFLED = 32, 256, 4096
#: Windows whose arrays fit into a processor's cache together.
BLOCK = 32
#: Weights of which the optimiser's arrays fit there.
WEIGHTS = 32_768
#: Which places of a window each place sees.
EARLIER = np.tri(WINDOW, dtype=np.float32)


@dataclass
class AttentionModel:
    """Predicts the class of the next subword from those before it, and the subword from its class.

    Frequent subwords are classes of their own; the others share classes with subwords of like neighbours.
    """

    weights: dict[str, np.ndarray]
    classes: np.ndarray
    within: np.ndarray

    def forward(self, ids: np.ndarray, wanted: np.ndarray | None = None) -> tuple[np.ndarray, tuple]:
        """Logits of the next class at each place of the windows `ids` (windows x places), or only where `wanted`."""
        w = self.weights
        state = w["embedding"].take(ids, axis=0)
        state += w["place"][: ids.shape[1]]
        flat = state.reshape(-1, SIZE)
        query, key, value = ((flat @ w[name]).reshape(state.shape) for name in ("query", "key", "value"))
        attention = query @ key.transpose(0, 2, 1)
        np.exp(np.clip(attention, -30, 30, out=attention), out=attention)
        attention *= EARLIER[: ids.shape[1], : ids.shape[1]]
        attention *= 1 / (attention @ np.ones((ids.shape[1], 1), np.float32))
        hidden = attention @ value
        hidden += state
        np.maximum(hidden, 0, out=hidden)
        both = np.concatenate([state, hidden, np.ones((*ids.shape, 1), np.float32)], axis=2)
        chosen = both.reshape(-1, both.shape[2]) if wanted is None else both[wanted]
        logits = chosen @ np.concatenate([w["output"], w["bias"][None]])
        np.clip(logits, -60, 60, out=logits)
        logits = logits.reshape(*both.shape[:2], -1) if wanted is None else logits
        return logits, (state, query, key, value, attention, hidden, both)

    def log10(self, texts: list[np.ndarray]) -> np.ndarray:
        """The log10 probability of each text; the first id of a text is given, not scored.

        Windows of all texts are scored in batches.  Each overlaps the one before, so that every subword is
        scored once and, but for those at the start of a text, with at least CONTEXT subwords before it.
        """
        step = WINDOW - CONTEXT
        counts = np.array([max(1, -(-(len(x) - 1 - CONTEXT) // step)) for x in texts])
        owner = np.repeat(np.arange(len(texts)), counts)
        inner = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        sizes = np.array([len(x) for x in texts])
        flat = np.concatenate([*texts, np.zeros(WINDOW + 1, np.int64)])
        begin = (np.cumsum(sizes) - sizes)[owner] + inner * step
        left = sizes[owner] - 1 - inner * step
        totals = np.zeros(len(owner))
        places = np.arange(WINDOW)
        for at in range(0, len(owner), BLOCK):
            part = slice(at, at + BLOCK)
            ids = flat[begin[part, None] + np.arange(WINDOW + 1)]
            scored = (places < left[part, None]) & ((places >= CONTEXT) | (inner[part, None] == 0))
            logits, _ = self.forward(ids[:, :-1], scored)
            following = ids[:, 1:][scored]
            chosen = logits[np.arange(len(following)), self.classes[following]]
            scores = chosen - np.log(np.exp(logits, out=logits) @ np.ones(logits.shape[1], np.float32)) + self.within[following]
            totals[part] = np.bincount(np.nonzero(scored)[0], scores, len(ids))
        return np.bincount(owner, totals, len(texts)) / np.log(10)


def _classes(texts: list[np.ndarray], counts: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """A class for every subword: its own for the most frequent, else that of the nearest mean neighbourhood."""
    flat = np.concatenate(texts)
    signs = rng.normal(size=(len(counts), 16)).astype(np.float32)
    profile = np.zeros((len(counts), 32), np.float32)
    np.add.at(profile[:, :16], flat[1:], signs[flat[:-1]])
    np.add.at(profile[:, 16:], flat[:-1], signs[flat[1:]])
    profile /= np.maximum(np.linalg.norm(profile, axis=1, keepdims=True), 1e-6)
    order = np.argsort(-counts, kind="stable")
    centres = profile[order[SINGLE : SINGLE + GROUPS]].copy()
    for _ in range(8):
        nearest = (profile @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, profile * np.sqrt(counts)[:, None])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-6)
    classes = SINGLE + nearest
    classes[order[:SINGLE]] = np.arange(SINGLE)
    return classes


def train_attention(texts: list[np.ndarray], counts: np.ndarray, steps: int = 1500, rate: float = 0.01) -> AttentionModel:
    """Fit the model to texts of subword ids by Adam; `counts` are those of each subword in the whole corpus."""
    rng = np.random.default_rng(5)
    counts = counts + 0.5
    classes = _classes(texts, counts, rng)
    total = np.bincount(classes, counts, SINGLE + GROUPS)
    shapes = {
        "embedding": (len(counts), SIZE), "place": (WINDOW, SIZE), "query": (SIZE, SIZE), "key": (SIZE, SIZE),
        "value": (SIZE, SIZE), "output": (2 * SIZE, SINGLE + GROUPS),
    }
    weights = {name: rng.normal(0, 0.2, shape).astype(np.float32) for name, shape in shapes.items()}
    weights["bias"] = np.log(np.maximum(total, 0.5) / total.sum()).astype(np.float32)
    model = AttentionModel(weights, classes, np.log(counts / total[classes]).astype(np.float32))
    flat = np.concatenate([*texts, np.zeros(WINDOW + 1, np.int64)])
    adam = _Adam(model)
    for number in range(1, steps + 1):
        begin = rng.integers(0, max(1, len(flat) - WINDOW - 1), BATCH)
        adam.step(flat[begin[:, None] + np.arange(WINDOW + 1)], rate * min(1, 2 * (1 - number / (steps + 1))))
    return model


class _Adam:
    """Steps down the gradient with running means of it and of its square."""

    def __init__(self, model: AttentionModel) -> None:
        self.model, self.number = model, 1
        self.means = {k: np.zeros_like(v) for k, v in model.weights.items()}
        self.squares = {k: np.zeros_like(v) for k, v in model.weights.items()}
        self.met = np.zeros(len(model.weights["embedding"]), bool)

    def step(self, ids: np.ndarray, speed: float) -> None:
        """One step on windows that hold one subword more than WINDOW places."""
        for name, gradient in _gradients(self.model, ids[:, :-1], self.model.classes[ids[:, 1:]]).items():
            arrays = [gradient, self.means[name], self.squares[name], self.model.weights[name]]
            if name == "embedding":
                # Subwords that have had no gradient yet have means of zero and stay where they are.
                self.met |= gradient.any(axis=1)
                rows = np.flatnonzero(self.met)
                for at in range(0, len(rows), WEIGHTS // SIZE):
                    part = rows[at : at + WEIGHTS // SIZE]
                    taken = [x[part] for x in arrays]
                    self._move(*taken, speed)
                    for whole, moved in zip(arrays[1:], taken[1:], strict=True):
                        whole[part] = moved
                continue
            flat = [x.reshape(-1) for x in arrays]
            for at in range(0, gradient.size, WEIGHTS):
                self._move(*(x[at : at + WEIGHTS] for x in flat), speed)
        self.number += 1

    def _move(self, gradient: np.ndarray, mean: np.ndarray, square: np.ndarray, weights: np.ndarray, speed: float) -> None:
        """Change means, squares and weights in place."""
        change = gradient - mean
        change *= 0.1
        mean += change
        np.square(gradient, out=change)
        change -= square
        change *= 0.01
        square += change
        scale = np.divide(square, 1 - 0.99**self.number, out=change)
        np.sqrt(scale, out=scale)
        scale += 1e-6
        move = mean / (1 - 0.9**self.number)
        move *= speed
        move /= scale
        weights -= move


def learn_from_all(model: AttentionModel, texts: Iterable[np.ndarray], rate: float = 0.002) -> tuple[AttentionModel, int]:
    """A copy of the model after one pass over all subwords of the texts, and the number of windows it saw.

    Texts are joined and cut into windows that follow each other, so every subword is predicted once; the last
    window reaches back to be full.  Only SHUFFLED windows are held at a time.
    """
    rng = np.random.default_rng(7)
    adam = _Adam(replace(model, weights={k: v.copy() for k, v in model.weights.items()}))
    seen, held, size = 0, [], 0

    def learn(flat: np.ndarray, last: bool) -> np.ndarray:
        nonlocal seen
        begin = np.arange(0, len(flat) - WINDOW, WINDOW)
        rest = begin[-1] + WINDOW if len(begin) else 0
        if last and rest < len(flat) - 1:
            flat = np.concatenate([flat, np.zeros(max(0, WINDOW + 1 - len(flat)), np.int64)])
            begin = np.append(begin, len(flat) - WINDOW - 1)
        rng.shuffle(begin)
        for at in range(0, len(begin), PASS_BATCH):
            adam.step(flat[begin[at : at + PASS_BATCH, None] + np.arange(WINDOW + 1)], rate)
        seen += len(begin)
        return flat[rest:]

    for text in texts:
        for part in np.array_split(text, len(text) // (SHUFFLED * WINDOW) + 1):
            held.append(part)
            size += len(part)
            if size > SHUFFLED * WINDOW:
                held = [learn(np.concatenate(held), last=False)]
                size = len(held[0])
    if size:
        learn(np.concatenate(held), last=True)
    return adam.model, seen


def _gradients(model: AttentionModel, ids: np.ndarray, targets: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean cross-entropy of the next class.

    BLOCK windows at a time are worked on, so that their arrays stay in the processor's cache.
    """
    w = model.weights
    found = {name: np.zeros_like(values) for name, values in w.items() if name != "embedding"}
    embedding = np.empty((*ids.shape, SIZE), np.float32)
    inward = np.concatenate([w["query"], w["key"], w["value"]], axis=1)
    to_inward = np.zeros_like(inward)
    for at in range(0, len(ids), BLOCK):
        part = ids[at : at + BLOCK]
        logits, (state, query, key, value, attention, hidden, both) = model.forward(part)
        error = np.exp(logits, out=logits).reshape(-1, logits.shape[-1])
        error *= 1 / (error @ np.full((error.shape[1], 1), targets.size, np.float32))
        error[np.arange(len(error)), targets[at : at + BLOCK].ravel()] -= np.float32(1 / targets.size)
        back = (error @ w["output"].T).reshape(*part.shape, 2 * SIZE)
        to_hidden = back[..., SIZE:] * (hidden > 0)
        to_scores = to_hidden @ value.transpose(0, 2, 1)
        # What a place gets in all from those before it is `hidden` less `state`, wherever a gradient flows back.
        to_scores -= (to_hidden * (hidden - state)).sum(axis=2, keepdims=True)
        to_scores *= attention
        change = np.concatenate(
            [to_scores @ key, to_scores.transpose(0, 2, 1) @ query, attention.transpose(0, 2, 1) @ to_hidden], axis=2
        ).reshape(-1, 3 * SIZE)
        to_state = embedding[at : at + BLOCK]
        np.add(back[..., :SIZE], to_hidden, out=to_state)
        to_state += (change @ inward.T).reshape(to_state.shape)
        to_inward += state.reshape(-1, SIZE).T @ change
        outward = both.reshape(-1, 2 * SIZE + 1).T @ error
        found["output"] += outward[:-1]
        found["bias"] += outward[-1]
        found["place"] += to_state.sum(axis=0)
    found["query"], found["key"], found["value"] = np.split(to_inward, 3, axis=1)
    used = ids.ravel()
    order = np.argsort(used)
    used = used[order]
    first = np.flatnonzero(np.diff(used, prepend=-1))
    found["embedding"] = np.zeros_like(w["embedding"])
    found["embedding"][used[first]] = np.add.reduceat(embedding.reshape(-1, SIZE).take(order, axis=0), first)
    return found
