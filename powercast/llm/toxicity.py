"""Toxicity scores from a bidirectional gated recurrent network.

A text is read as overlapping windows of words.  Each word enters as the sum of
an embedding of the word and the mean embedding of its character n-grams, so
new endings of a known stem are recognised.  Two gated recurrent layers read a
window from either end, attention pools their states, and a text scores as its
worst window.  Training and scoring are plain numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from powercast.llm.columns import may_learn
from powercast.llm.words import split_words

#: Words of a window, and from the start of one to that of the next.
WINDOW, STRIDE = 64, 48
#: Rows of the shared embedding table, and its width.
BUCKETS, WIDTH = 1 << 16, 8
#: Character n-grams of these lengths, word borders included.
GRAMS = (5,)
STATE = 8
MIX = np.uint64(0x9E3779B97F4A7C15)
BORDER = 32


def features(words: pa.Array, block: int = 8192) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word's features, and where each word's begin; the word itself comes first.

    Signs at either end of a word do not count.  Words are taken in blocks, which bounds the memory.
    """
    parts = [_features(words[i:i + block]) for i in range(0, max(len(words), 1), block)]
    before = np.cumsum([0] + [len(buckets) for buckets, _ in parts])
    return (np.concatenate([buckets for buckets, _ in parts]),
            np.concatenate([starts + n for (_, starts), n in zip(parts, before[:-1], strict=True)]))


def _features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    plain = pc.utf8_trim(words, characters=" .,;:!?\"'()[]{}<>*%$#&|-_=+/")
    coded = np.frombuffer("".join(f" {w} " for w in plain.to_pylist())
                          .encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    lengths = pc.utf8_length(plain).to_numpy().astype(np.int64) + 2
    starts = np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(coded)) - starts[owner]
    whole = np.add.reduceat((coded + np.uint64(77)) * (place.astype(np.uint64) * MIX + np.uint64(1)), starts)
    found, of = [_bucket(whole)], [np.arange(len(lengths))]
    hashed = coded
    for n in range(2, max(GRAMS) + 1):
        hashed = hashed[:-1] * MIX ^ coded[n - 1:]
        if n in GRAMS:
            inside = np.flatnonzero(place[:len(hashed)] + n <= lengths[owner[:len(hashed)]])
            found.append(_bucket(hashed[inside] + np.uint64(n)))
            of.append(owner[inside])
    order = np.argsort(np.concatenate(of), kind="stable")
    counts = np.bincount(np.concatenate(of), minlength=len(lengths))
    return np.concatenate(found)[order], np.cumsum(counts) - counts


def _bucket(hashed: np.ndarray) -> np.ndarray:
    return ((hashed * MIX) >> np.uint64(48)).astype(np.int64) % BUCKETS


def embed(table: np.ndarray, buckets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The word's embedding plus the mean of its n-grams'; a last row of zeros pads windows."""
    if not len(starts):
        return np.zeros((1, table.shape[1]), np.float32)
    total = np.add.reduceat(table[buckets], starts, axis=0)
    own = table[buckets[starts]]
    grams = np.maximum(np.diff(np.append(starts, len(buckets))) - 1, 1)[:, None]
    return np.vstack([own + (total - own) / grams, np.zeros((1, table.shape[1]))]).astype(np.float32)


def windows(ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and length of every window: they overlap and cover each text to its end."""
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    count = np.maximum(-(-(ends - starts - (WINDOW - STRIDE)) // STRIDE), 1)
    count[ends == starts] = 0
    text = np.repeat(np.arange(len(ends)), count)
    first = starts[text] + (np.arange(len(text)) - (np.cumsum(count) - count)[text]) * STRIDE
    return text, first, np.minimum(ends[text] - first, WINDOW)


def _gates(x, h, u, state):
    """One step of a gated recurrent unit; ``x`` has the input's part of all gates."""
    from_state = h @ u
    gates = 1 / (1 + np.exp(-(x[:, :2 * state] + from_state[:, :2 * state])))
    update, reset = gates[:, :state], gates[:, state:]
    candidate = np.tanh(x[:, 2 * state:] + reset * from_state[:, 2 * state:])
    return candidate + update * (h - candidate), (update, reset, candidate, from_state[:, 2 * state:])


@dataclass
class Network:
    """Embedding table and weights; ``rate`` is the share of toxic texts, the score of one without words."""

    table: np.ndarray
    weights: dict[str, np.ndarray]
    rate: float

    def _states(self, inputs, ids, keep=None):
        """States of both directions at every word of the windows in ``ids``."""
        w, (n, length) = self.weights, ids.shape
        states = np.empty((length, n, 2 * STATE), np.float32)
        for d, order in enumerate((range(length), range(length - 1, -1, -1))):
            x = inputs @ w[f"in{d}"] + w[f"bias{d}"]
            h = np.zeros((n, STATE), np.float32)
            for t in order:
                before = h
                h, inner = _gates(x.take(ids[:, t], axis=0), h, w[f"state{d}"], STATE)
                states[t, :, d * STATE:(d + 1) * STATE] = h
                if keep is not None:
                    keep[d, t] = (before, *inner)
        return states

    def _pool(self, states, mask):
        """Attention over the words of a window: weights, pooled state and score."""
        weight = np.exp(np.clip(states @ self.weights["attend"], -30, 30)) * mask.T
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", weight, states)
        return weight, pooled, pooled @ self.weights["out"] + self.weights["level"][0]

    def score_windows(self, inputs: np.ndarray, ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
        return self._pool(self._states(inputs, ids), mask)[2]

    def gradients(self, inputs, ids, mask, labels):
        """Gradients of the log loss, by backpropagation through time."""
        kept: dict = {}
        states = self._states(inputs, ids, kept)
        weight, pooled, logit = self._pool(states, mask)
        w, (n, length) = self.weights, ids.shape
        error = ((1 / (1 + np.exp(-logit)) - labels) / n).astype(np.float32)
        grads = {k: np.zeros_like(v) for k, v in w.items()}
        grads["out"], grads["level"] = error @ pooled, np.array([error.sum()], np.float32)
        to_pooled = error[:, None] * w["out"]
        to_weight = np.einsum("nh,tnh->tn", to_pooled, states)
        to_logit = weight * (to_weight - (weight * to_weight).sum(axis=0))
        grads["attend"] = np.einsum("tn,tnh->h", to_logit, states)
        to_states = weight[:, :, None] * to_pooled + to_logit[:, :, None] * w["attend"]
        to_inputs = np.zeros((len(inputs), WIDTH), np.float32)
        for d, order in enumerate((range(length - 1, -1, -1), range(length))):
            carried = np.zeros((n, STATE), np.float32)
            u = w[f"state{d}"]
            for t in order:
                before, update, reset, candidate, state_part = kept[d, t]
                out = to_states[t, :, d * STATE:(d + 1) * STATE] + carried
                inner = out * (1 - update) * (1 - candidate ** 2)
                gate = np.hstack([out * (before - candidate) * update * (1 - update),
                                  inner * state_part * reset * (1 - reset)])
                to_x = np.hstack([gate, inner])
                to_u = np.hstack([gate, inner * reset])
                grads[f"state{d}"] += before.T @ to_u
                carried = out * update + to_u @ u.T
                grads[f"in{d}"] += inputs[ids[:, t]].T @ to_x
                grads[f"bias{d}"] += to_x.sum(axis=0)
                np.add.at(to_inputs, ids[:, t], to_x @ w[f"in{d}"].T)
        return grads, to_inputs

    def score(self, texts: pa.Array, block: int = 4096) -> np.ndarray:
        """Score of each text, 0 to 1: that of its worst window; without words, the learned rate."""
        words, places, ends = split_words(texts)
        inputs = embed(self.table, *features(words)) if len(words) else None
        worst = np.full(len(ends), np.log(self.rate / (1 - self.rate)))
        text, first, length = windows(ends)
        filled = np.unique(text)
        worst[filled] = -np.inf
        for i in range(0, len(text), block):
            ids, mask = _window_ids(places, first[i:i + block], length[i:i + block], len(inputs) - 1)
            np.maximum.at(worst, text[i:i + block], self.score_windows(inputs, ids, mask))
        return 1 / (1 + np.exp(-worst))


def _window_ids(places, first, length, blank):
    at = first[:, None] + np.arange(min(WINDOW, int(length.max())))
    mask = np.arange(at.shape[1]) < length[:, None]
    return np.where(mask, places[np.minimum(at, len(places) - 1)], blank), mask


def fit(texts: list[str], labels: list[int], share: float | None = None, rounds: int = 8, steps: int = 60,
        batch: int = 128, seed: int = 7) -> Network:
    """Train on texts marked toxic (1) or not (0).

    Only a few windows of a toxic text are toxic, so each round learns from the window of each that looks worst so far, and from one more
    of each clean text.  The embeddings start from how much more often their
    word or n-gram occurs in toxic texts.
    ``share`` is how many of all texts are toxic; the scores allow for it, where
    the sample has more of them.
    """
    fresh = _without_copies(pa.array(texts, pa.string()))
    marks = np.array(labels, np.float32)[fresh]
    draw = np.random.default_rng(seed)
    rate = float(np.clip(share or (marks.mean() if len(marks) else 0), 0.01, 0.99))
    words, places, ends = split_words(pa.array(texts, pa.string()).take(pa.array(fresh)))
    shapes = {"attend": (2 * STATE,), "out": (2 * STATE,), "level": (1,)}
    for d in range(2):
        shapes |= {f"in{d}": (WIDTH, 3 * STATE), f"bias{d}": (3 * STATE,), f"state{d}": (STATE, 3 * STATE)}
    weights = {k: (draw.normal(0, 0.3, s) * (len(s) > 1 or k in ("attend", "out"))).astype(np.float32)
               for k, s in shapes.items()}
    table = draw.normal(0, 0.02, (BUCKETS, WIDTH)).astype(np.float32)
    network = Network(table, weights, rate)
    if not 0 < marks.sum() < len(marks) or not len(words):
        weights["out"][:] = 0
        weights["level"][:] = np.log(rate / (1 - rate))
        return network
    buckets, starts = features(words)
    often = _start_from_counts(table, buckets, starts, places, ends, marks)
    text, first, length = windows(ends)
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in weights.items()}
    seen = np.full(BUCKETS, 1e-4, np.float32)
    step, toxic = 0, 0.0
    for _ in range(rounds):
        inputs = embed(table, buckets, starts)
        if step:
            looks = np.concatenate([network.score_windows(inputs, *_window_ids(
                places, first[i:i + 4096], length[i:i + 4096], len(words))) for i in range(0, len(text), 4096)])
        else:
            sums = np.concatenate([[0], np.cumsum(np.maximum(inputs[places, 0] + inputs[places, 1], 0))])
            looks = sums[first + length] - sums[first]
        by_looks = np.lexsort((looks, text))
        worst = by_looks[np.append(np.diff(text[by_looks]) > 0, True)]
        clean = np.flatnonzero(marks[text] == 0)
        chosen = np.concatenate([worst, draw.choice(clean, min(len(clean), len(worst)), replace=False)])
        lots = np.concatenate([draw.permutation(chosen) for _ in range(steps * batch // len(chosen) + 1)])
        toxic = float(marks[text[lots[:steps * batch]]].mean())
        for rows in lots[:steps * batch].reshape(steps, batch):
            ids, mask = _window_ids(places, first[rows], length[rows], len(words))
            used, local = np.unique(ids, return_inverse=True)
            step += 1
            grads, to_words = network.gradients(inputs[used], local.reshape(ids.shape), mask, marks[text[rows]])
            for k, g in grads.items():
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                weights[k] -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)
            # the embeddings follow once per batch, each at its own rate
            real = used[used < len(words)]
            known = often[buckets[starts[real]]]
            pull, real = to_words[:len(real)][known], real[known]
            own = buckets[starts[real]]
            np.add.at(seen, own, (pull ** 2).mean(axis=1))
            np.add.at(table, own, -0.005 * pull / np.sqrt(seen[own])[:, None])
            inputs[real] -= 0.005 * pull / np.sqrt(seen[own])[:, None]
    if share and 0 < share < 1:
        weights["level"] += np.float32(np.log(share / (1 - share)) - np.log(toxic / (1 - toxic)))
    return network


def _without_copies(texts: pa.Array) -> np.ndarray:
    """Numbers of the texts of which at least half stands in no earlier text."""
    _, places, ends = split_words(texts)
    if not len(places):
        return np.arange(len(ends))
    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    run = places.astype(np.uint64)
    for i in range(1, 6):
        run = run * MIX + np.roll(places, -i).astype(np.uint64)
    _, first = np.unique(run, return_index=True)
    new = np.bincount(text[first], minlength=len(ends))
    return np.flatnonzero(new * 2 >= np.diff(ends, prepend=0))


def _start_from_counts(table, buckets, starts, places, ends, marks, least=5, block=256) -> np.ndarray:
    """Set the first two columns to the log odds of the word and of its n-grams.

    Returns the buckets that stand in at least ``least`` texts.  The others
    stay blank: a rare word would only tell its own text from the rest.
    """
    stops = np.append(starts, len(buckets))
    counts = np.zeros((2, BUCKETS), np.int64)
    for i in range(0, len(ends), block):  # a text counts once for each feature, so blocks of texts add up
        first, last = ends[i - 1] if i else 0, ends[min(i + block, len(ends)) - 1]
        text = np.repeat(np.arange(i, min(i + block, len(ends))), np.diff(ends[i:i + block], prepend=first))
        pairs = np.unique(text * len(starts) + places[first:last])
        text, word = pairs // len(starts), pairs % len(starts)
        size = np.diff(stops)[word]
        feature = buckets[np.repeat(stops[word] - np.cumsum(size) + size, size) + np.arange(size.sum())]
        pairs = np.unique(np.repeat(text, size) * BUCKETS + feature)
        for mark in (0, 1):
            counts[mark] += np.bincount(pairs[marks[pairs // BUCKETS] == mark] % BUCKETS, minlength=BUCKETS)
    often = counts.sum(axis=0) >= least
    table[~often] = 0
    share = (counts + 0.5) / np.array([[(marks == 0).sum() + 1], [marks.sum() + 1]])
    odds = np.log(share[1] / share[0]) / np.sqrt(1 / (counts + 0.5)).sum(axis=0)
    table[:, :2] += np.where(often, odds, 0)[:, None]
    return often


def toxic_share(labels: DataFrame, doc_id: str = "doc_id", mark: str = "toxic") -> float | None:
    """Share of toxic documents among those marked and not held out; null without any."""
    return labels.filter(may_learn(F.col(doc_id)) & F.col(mark).isin(0, 1)).agg(F.avg(mark)).first()[0]


def learning_texts(docs: DataFrame, labels: DataFrame, per_label: int = 2500, longest: int = 10_000,
                   doc_id: str = "doc_id", text: str = "text", mark: str = "toxic"):
    """A bounded sample to learn from, as pandas: ``per_label`` texts marked 0 and as many marked 1.

    The draw is by a hash of the id; texts of more than ``longest`` characters
    and documents that are held out are not drawn.  Of the texts with one id, the
    least is taken.
    """
    marked = (labels.filter(may_learn(F.col(doc_id)) & F.col(mark).isin(0, 1))
              .groupBy(F.col(doc_id).alias("id")).agg(F.max(mark).cast("int").alias("mark")))
    lot = F.xxhash64(F.lit("toxicity"), F.col("id"))
    drawn = {r.id: r.mark for m in (0, 1) for r in
             marked.filter(F.col("mark") == m).orderBy(lot, "id").limit(per_label).collect()}
    found = (docs.filter(F.col(doc_id).isin(list(drawn)) & F.length(text).between(1, longest))
             .groupBy(F.col(doc_id).alias("id")).agg(F.min(text).alias("text")).toPandas())
    found["mark"] = found["id"].map(drawn)
    return found.sort_values("id").reset_index(drop=True)


def score_toxicity(docs: DataFrame, network: Network, text: str = "text", name: str = "toxicity") -> DataFrame:
    """``docs`` with the score of each text, 0 to 1 (higher: more likely toxic).

    Null and empty texts score the share of toxic texts.
    """
    held = docs.sparkSession.sparkContext.broadcast(network)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        parts = [held.value.score(column[i:i + 512]) for i in range(0, len(column), 512)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return docs.select("*", score(F.col(text)).alias(name))
