"""A small causal self-attention model over subword ids, in numpy.

The next subword's distribution is a mixture of a few distributions over the
whole vocabulary. One attention layer over the subwords so far decides the
mixture's weights. So a subword's probability costs a few products, not a
softmax over the vocabulary. The weights are trained by gradient, the mixed
distributions by expectation-maximization, starting from subword counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

CONTEXT, STEP = 16, 32
WIDTH, TOPICS = 16, 32
WINDOWS_AT_ONCE = 256
NEVER = np.float32(-1e9)


@dataclass
class Model:
    """``vocabulary`` ids, the last of them for the start and end of a text; one more row pads windows."""

    embed: np.ndarray       # id -> vector
    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    nearness: np.ndarray    # attention bias by distance
    gate: np.ndarray        # vector -> weight of each mixed distribution
    gate_bias: np.ndarray
    mixed: np.ndarray       # id -> its probability in each mixed distribution

    @property
    def pad_id(self) -> int:
        return len(self.mixed)


def start_of_text(model_ids: int) -> np.ndarray:
    """What a text's first id follows: padding, then the id that also ends texts."""
    return np.append(np.full(CONTEXT, model_ids, dtype=np.int32), np.int32(model_ids - 1))


def windows(pieces: list[tuple[np.ndarray, np.ndarray]], pad_id: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(ids, targets) of overlapping windows over pieces of text.

    A piece is the ``CONTEXT`` + 1 ids before it and its own ids. A window
    shows ``CONTEXT`` earlier ids and predicts the next ``STEP``, so each id
    of a piece is a target once, in order. Places past its end have target -1.
    """
    counts = [-(-len(ids) // STEP) for _, ids in pieces]
    length = sum(counts) * STEP + CONTEXT * len(pieces)
    shown, wanted = np.full(length, pad_id, dtype=np.int32), np.full(length, -1, dtype=np.int32)
    starts, at = [np.empty(0, dtype=np.int64)], 0
    for (before, ids), count in zip(pieces, counts, strict=True):
        if count:
            first = at + CONTEXT
            shown[at:first + 1] = before
            shown[first + 1:first + len(ids)] = ids[:-1]
            wanted[first:first + len(ids)] = ids
            starts.append(at + STEP * np.arange(count))
            at = first + count * STEP
    places = np.concatenate(starts)[:, None]
    for i in range(0, len(places), WINDOWS_AT_ONCE):
        some = places[i:i + WINDOWS_AT_ONCE]
        yield shown[some + np.arange(CONTEXT + STEP)], wanted[some + CONTEXT + np.arange(STEP)]


def softmax(x: np.ndarray) -> np.ndarray:
    """Weights in proportion to e**x within 6 %, adding up to 1; ``x`` is overwritten.

    Writing x / ln 2 into a float's exponent bits takes a tenth of the time of
    an exact power, and the sum still makes it a proper distribution.
    """
    x -= x.max(axis=-1, keepdims=True)
    x *= np.float32((1 << 23) / np.log(2))
    x += np.float32((127 << 23) - 366_393)
    np.maximum(x, 0, out=x.view(np.int32), casting="unsafe")
    x /= x.sum(axis=-1, keepdims=True)
    return x


DISTANCE = (CONTEXT + np.arange(STEP))[:, None] - np.arange(CONTEXT + STEP)


def visible(model: Model) -> np.ndarray:
    """Attention bias of each target for each place of its window: none for later ones."""
    return np.where(DISTANCE >= 0, model.nearness[np.maximum(DISTANCE, 0)], NEVER).astype(np.float32)


class Scorer:
    """Probabilities of subwords in their context, with every id's query, key and value worked out once."""

    def __init__(self, model: Model, group: np.ndarray):
        """``group`` marks ids whose joint probability is wanted beside each subword's own."""
        self.pad_id, self.mixed = model.pad_id, model.mixed
        # One row for an id, so that a window takes one look-up: query, key, value and the id's own weights.
        self.tables = np.concatenate([
            model.embed @ model.query * np.float32(WIDTH ** -0.5), model.embed @ model.key,
            model.embed @ model.value @ model.gate, model.embed @ model.gate + model.gate_bias], axis=1)
        self.bias = visible(model)
        self.hidden = np.zeros(model.pad_id + 1, dtype=np.float32)
        self.hidden[model.pad_id] = NEVER
        self.group_share = model.mixed[group].sum(axis=0)
        # Reused by every batch of windows: fresh memory of this size costs more time than the sums.
        self.rows = np.empty((WINDOWS_AT_ONCE, CONTEXT + STEP, self.tables.shape[1]), dtype=np.float32)
        self.seen = np.empty((WINDOWS_AT_ONCE, STEP, CONTEXT + STEP), dtype=np.float32)
        self.weights = np.empty((WINDOWS_AT_ONCE, STEP, TOPICS), dtype=np.float32)

    def chances(self, pieces: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """For every id of the pieces in turn: its probability and that of the group, given the ids before it."""
        own, group = [np.empty(0, dtype=np.float32)], [np.empty(0, dtype=np.float32)]
        for ids, targets in windows(pieces, self.pad_id):
            known = targets >= 0
            rows = np.take(self.tables, ids, axis=0, out=self.rows[:len(ids)], mode="clip")
            query, key, value, direct = np.split(rows, [WIDTH, 2 * WIDTH, 2 * WIDTH + TOPICS], axis=-1)
            seen = np.matmul(query[:, CONTEXT:], key.transpose(0, 2, 1), out=self.seen[:len(ids)])
            seen += self.bias
            if (ids[:, 0] == self.pad_id).any():
                seen += self.hidden[ids][:, None, :]
            weights = np.matmul(softmax(seen), value, out=self.weights[:len(ids)])
            weights += direct[:, CONTEXT:]
            softmax(weights)
            own.append(np.einsum("ntk,ntk->nt", weights, self.mixed[targets])[known])
            group.append((weights @ self.group_share)[known])
        return np.concatenate(own), np.concatenate(group)


def add_up(at: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct places of ``at`` and the sum of each one's rows."""
    order = np.argsort(at, kind="stable")
    sorted_at = at[order]
    first = np.flatnonzero(np.append(True, sorted_at[1:] != sorted_at[:-1]))
    return sorted_at[first], np.add.reduceat(rows[order], first, axis=0)


class Training:
    """A model while it learns; it starts from all ids' ``counts`` in the corpus.

    Ids that the texts lack keep a share of each mixed distribution in
    proportion to their count, and at least that of a single occurrence.
    """

    LEARNED = ("embed", "query", "key", "value", "nearness", "gate", "gate_bias")

    def __init__(self, counts: np.ndarray, seed: int = 7):
        rng = np.random.default_rng(seed)
        size = len(counts)

        def noise(*shape: int) -> np.ndarray:
            return rng.normal(scale=shape[0] ** -0.5, size=shape).astype(np.float32)

        self.learned = 0  # ids learned from so far
        self.common = ((counts + 1) / (counts + 1).sum()).astype(np.float32)[:, None]
        self.found = self.common * np.exp(rng.normal(size=(size, TOPICS))).astype(np.float32)
        self.found *= 1000 / self.found.sum(axis=0)
        self.model = Model(rng.normal(scale=0.3, size=(size + 1, WIDTH)).astype(np.float32), noise(WIDTH, WIDTH),
                           noise(WIDTH, WIDTH), noise(WIDTH, WIDTH), np.zeros(CONTEXT + STEP, dtype=np.float32),
                           noise(WIDTH, TOPICS), np.zeros(TOPICS, dtype=np.float32), self.mixture())
        self.squares = {name: np.full_like(getattr(self.model, name), 1e-6) for name in self.LEARNED}

    def mixture(self) -> np.ndarray:
        total = self.found.sum(axis=0)
        held = 0.02 * total + 1
        mixed = self.common * held
        mixed += self.found
        mixed /= total + held
        return mixed

    def learn(self, pieces: list[tuple[np.ndarray, np.ndarray]], rate: float = 0.15) -> None:
        """Learn from each id of the pieces of text (see ``windows``) once."""
        for step, (ids, targets) in enumerate(windows(pieces, self.model.pad_id)):
            change, shares = gradients(self.model, ids, targets)
            for name, (places, slope) in change.items():
                squares, values = self.squares[name], getattr(self.model, name)
                squares[places] += slope * slope
                values[places] += rate * slope / np.sqrt(squares[places])
            known = targets >= 0
            # Early shares are guesses and fade, but the more was learned, the slower.
            self.found *= np.float32(1 - 1 / (200 + self.learned / known.size))
            places, total = add_up(targets[known], shares[known])
            self.found[places] += total
            self.learned += int(known.sum())
            if step % 8 == 7:
                self.model.mixed = self.mixture()
        self.model.mixed = self.mixture()

    def parts(self) -> list[np.ndarray]:
        return [*(getattr(self.model, name) for name in self.LEARNED), *self.squares.values(), self.found]

    def numbers(self) -> np.ndarray:
        """All that was learned in one row, so that several learners' can be averaged."""
        return np.concatenate([part.ravel() for part in self.parts()])

    def go_on_from(self, numbers: np.ndarray, learned: int) -> None:
        """Take over ``numbers`` learned from so many ids."""
        at = 0
        for part in self.parts():
            part[...] = numbers[at:at + part.size].reshape(part.shape)
            at += part.size
        self.learned, self.model.mixed = learned, self.mixture()


def gradients(model: Model, ids: np.ndarray, targets: np.ndarray) -> tuple[dict[str, tuple], np.ndarray]:
    """Slopes of the targets' mean log probability, each with its places, and the mixed distributions' shares."""
    scale = np.float32(WIDTH ** -0.5)
    e = model.embed[ids]
    last = e[:, CONTEXT:]
    q, k, v = last @ model.query * scale, e @ model.key, e @ model.value
    seen = q @ k.transpose(0, 2, 1) + visible(model)
    seen += np.where(ids == model.pad_id, NEVER, np.float32(0))[:, None, :]
    attention = softmax(seen)
    state = last + attention @ v
    weights = softmax(state @ model.gate + model.gate_bias)
    shares = weights * model.mixed[targets]
    shares /= shares.sum(axis=-1, keepdims=True)
    up = np.where(targets[..., None] >= 0, shares - weights, np.float32(0)) / np.float32(max(1, (targets >= 0).sum()))

    def outer(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return a.reshape(-1, a.shape[-1]).T @ b.reshape(-1, b.shape[-1])

    d_state = up @ model.gate.T
    d_v = attention.transpose(0, 2, 1) @ d_state
    d_attention = d_state @ v.transpose(0, 2, 1)
    d_seen = attention * (d_attention - (attention * d_attention).sum(axis=-1, keepdims=True))
    d_q, d_k = d_seen @ k * scale, d_seen.transpose(0, 2, 1) @ q
    d_e = d_k @ model.key.T + d_v @ model.value.T
    d_e[:, CONTEXT:] += d_state + d_q @ model.query.T
    near = np.bincount(np.maximum(DISTANCE, 0).ravel(), weights=np.where(DISTANCE >= 0, d_seen.sum(axis=0), 0).ravel(),
                       minlength=CONTEXT + STEP).astype(np.float32)
    whole = {"query": outer(last, d_q), "key": outer(e, d_k), "value": outer(e, d_v), "nearness": near,
             "gate": outer(state, up), "gate_bias": up.sum(axis=(0, 1))}
    return {"embed": add_up(ids.ravel(), d_e.reshape(-1, WIDTH)),
            **{name: (slice(None), slope) for name, slope in whole.items()}}, shares
