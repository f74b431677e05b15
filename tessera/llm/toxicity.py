"""Toxicity of documents: a bidirectional GRU with attention over overlapping word windows.

Every word enters as the sum of what it is (an embedding of its hash) and how
it is spelt (the mean embedding of its letter triples), so unseen forms of known
insults count too. A window's states in both directions are pooled by attention
into one logit; a document is as toxic as its worst window. Only whole texts are
scored, in windows that overlap by half.

The network is trained in numpy on the driver from a bounded sample of labelled
documents. Labels belong to documents, not windows: after a first pass, of a
toxic document only the windows that the network finds toxic, and its worst one,
count as examples, and the worst windows of clean documents are shown more often.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm import tokens

WINDOW = 24
STRIDE = 12
TRIPLE_ROWS = 1 << 14  # of the embedding table of letter triples
WIDTH = 8  # of an embedding, and of the states of one direction
#: Keeps the embeddings of words that are rare in the sample near their small start values.
DAMPING = 1e-2
#: Labelled documents that a word must occur in to get an embedding of its own.
KNOWN_DOCS = 5
#: Labelled documents of each class that a model is fitted on, at most.
SAMPLE_DOCS = 1500


@dataclass
class Words:
    """Distinct words of some texts: their hashes, and the letter triples of all of them, one word after the other."""

    hash: np.ndarray
    triples: np.ndarray
    first: np.ndarray


def _distinct(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray]:
    """Distinct words, the word at each place, and the first place of each text (one more at the end)."""
    hashes, start, end, first = tokens.words(data, offsets)
    kept, where, word = np.unique(hashes, return_index=True, return_inverse=True)
    start, size = start[where], (end - start)[where]
    ends = np.cumsum(size)
    low = tokens.lower(data)
    at = np.repeat(start - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)
    inner = np.arange(len(at)) - np.repeat(ends - size, size)
    letters = low[at].astype(np.int64)
    before = np.where(inner > 0, low[np.maximum(at - 1, 0)], 0).astype(np.int64)
    before2 = np.where(inner > 1, low[np.maximum(at - 2, 0)], 0).astype(np.int64)
    triples = (letters * 31337 + before * 7919 + before2 * 104729) % TRIPLE_ROWS
    return Words(kept, triples, ends - size), word, first


def _windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words in each window (-1 past the text's end), and the text of each window.

    A text without words has one empty window.
    """
    size = np.diff(first)
    count = np.maximum(1, -(-(size - (WINDOW - STRIDE)) // STRIDE))
    text = np.repeat(np.arange(len(size)), count)
    begin = (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * STRIDE
    inside = begin[:, None] + np.arange(WINDOW)
    return np.where(inside < size[text][:, None], first[:-1][text][:, None] + inside, -1), text


def _sum_rows(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum of the values that go to each of ``size`` rows."""
    return np.stack([np.bincount(rows, v, size) for v in values.T], axis=1).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Parameters of the network, its forward pass and its gradients."""

    def __init__(self, known: np.ndarray, seed: int = 7):
        """``known``: sorted hashes of the words with an embedding of their own; all others share one."""
        self.known = known
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        self.p = {"word": draw(len(known) + 1, WIDTH, scale=0.02), "triple": draw(TRIPLE_ROWS, WIDTH, scale=0.02),
                  "attend": draw(2 * WIDTH, scale=0.3), "out": draw(2 * WIDTH, scale=0.3), "bias": np.zeros(1, np.float32)}
        for way in "ab":
            self.p |= {f"in_{way}": draw(2 * WIDTH, 3 * WIDTH, scale=0.3), f"at_{way}": np.zeros(3 * WIDTH, np.float32),
                       f"back_{way}": draw(WIDTH, 3 * WIDTH, scale=0.3)}
        self.border = 0.0  # logit of the worst window at which a document scores one half

    def rows(self, words: Words) -> np.ndarray:
        """Row of each word in the embedding table."""
        at = np.minimum(np.searchsorted(self.known, words.hash), max(len(self.known) - 1, 0))
        return np.where(self.known[at] == words.hash, at, len(self.known)) if len(self.known) else at

    def features(self, words: Words) -> np.ndarray:
        if not len(words.hash):
            return np.zeros((0, 2 * WIDTH), np.float32)
        spelt = np.add.reduceat(self.p["triple"][words.triples], words.first)
        sizes = np.diff(np.append(words.first, len(words.triples)))
        return np.concatenate([self.p["word"][self.rows(words)], spelt / np.sqrt(sizes)[:, None].astype(np.float32)], axis=1)

    def run(self, features: np.ndarray, places: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Logit of each window of word numbers (-1: none); ``keep`` gets what the gradients need."""
        states = np.zeros((len(places), WINDOW, 2 * WIDTH), np.float32)
        for k, way in enumerate("ab"):
            gates = features @ self.p[f"in_{way}"] + self.p[f"at_{way}"]
            rest = np.zeros((1, 3 * WIDTH), np.float32)
            rest[0, :WIDTH] = 30  # an absent word leaves the state as it is
            gates = np.concatenate([gates, rest])
            h = np.zeros((len(places), WIDTH), np.float32)
            for t in range(WINDOW) if way == "a" else reversed(range(WINDOW)):
                g, own = gates[places[:, t]], h @ self.p[f"back_{way}"]
                zr = _sigmoid(g[:, :2 * WIDTH] + own[:, :2 * WIDTH])
                z, r = zr[:, :WIDTH], zr[:, WIDTH:]
                n = np.tanh(g[:, 2 * WIDTH:] + r * own[:, 2 * WIDTH:])
                if keep is not None:
                    keep.append((way, t, h, z, r, n, own[:, 2 * WIDTH:]))
                h = n + z * (h - n)
                states[:, t, k * WIDTH:(k + 1) * WIDTH] = h
        weight = np.where(places < 0, np.float32(-1e9), states @ self.p["attend"])
        weight = np.exp(weight - weight.max(axis=1, keepdims=True)) * (places >= 0)
        weight /= np.maximum(weight.sum(axis=1, keepdims=True), 1e-9)
        pooled = np.einsum("nt,ntd->nd", weight, states)
        if keep is not None:
            keep.append((states, weight, pooled))
        return pooled @ self.p["out"] + self.p["bias"]

    def gradients(self, words: Words, places: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss over windows of one batch of distinct words."""
        p, features, keep = self.p, self.features(words), []
        logit = self.run(features, places, keep)
        states, weight, pooled = keep.pop()
        d = ((_sigmoid(logit) - label) / len(label)).astype(np.float32)
        g = {k: np.zeros_like(v) for k, v in p.items()}
        g["out"], g["bias"] = d @ pooled, d.sum(keepdims=True)
        dp = d[:, None] * p["out"]
        dw = np.einsum("nd,ntd->nt", dp, states)
        da = weight * (dw - (weight * dw).sum(axis=1, keepdims=True))
        g["attend"] = np.einsum("nt,ntd->d", da, states)
        ds = weight[:, :, None] * dp[:, None] + da[:, :, None] * p["attend"]
        df = np.zeros_like(features)
        gates = {way: np.zeros((*places.shape, 3 * WIDTH), np.float32) for way in "ab"}
        dh, current = None, ""
        for way, t, h, z, r, n, own in reversed(keep):
            if way != current:
                dh, current = np.zeros_like(h), way
            k = 0 if way == "a" else WIDTH
            dh = dh + ds[:, t, k:k + WIDTH]
            dn = dh * (1 - z) * (1 - n * n)
            dz, dr = dh * (h - n) * z * (1 - z), dn * own * r * (1 - r)
            gates[way][:, t] = np.concatenate([dz, dr, dn], axis=1)
            back = np.concatenate([dz, dr, dn * r], axis=1)
            g[f"back_{way}"] += h.T @ back
            dh = dh * z + back @ p[f"back_{way}"].T
        for way in "ab":
            own = _sum_rows(places.ravel() + 1, gates[way].reshape(-1, 3 * WIDTH), len(features) + 1)[1:]
            g[f"in_{way}"], g[f"at_{way}"] = features.T @ own, own.sum(axis=0)
            df += own @ p[f"in_{way}"].T
        sizes = np.diff(np.append(words.first, len(words.triples)))
        g["word"] = _sum_rows(self.rows(words), df[:, :WIDTH], len(self.known) + 1)
        g["triple"] = _sum_rows(words.triples, np.repeat(df[:, WIDTH:] / np.sqrt(sizes)[:, None], sizes, axis=0), TRIPLE_ROWS)
        return g

    def worst(self, texts: pa.Array) -> np.ndarray:
        """Logit of the worst window of each text."""
        out = np.zeros(len(texts), np.float32)
        for row, data, offsets in tokens.slices(texts):
            words, word, first = _distinct(data, offsets)
            places, text = _windows(first)
            word, features = np.append(word, -1), self.features(words)
            logit = np.concatenate([self.run(features, word[places[at:at + 4096]]) for at in range(0, len(places), 4096)])
            out[row:row + len(first) - 1] = np.maximum.reduceat(logit, np.searchsorted(text, np.arange(len(first) - 1)))
        return out

    def score(self, texts: pa.Array) -> np.ndarray:
        """Toxicity of each text, 0 to 1."""
        return _sigmoid(self.worst(texts).astype(np.float64) - self.border)


def _part(words: Words, chosen: np.ndarray) -> Words:
    """Some of the distinct words."""
    size = np.diff(np.append(words.first, len(words.triples)))[chosen]
    ends = np.cumsum(size)
    at = np.repeat(words.first[chosen] - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)
    return Words(words.hash[chosen], words.triples[at], ends - size)


def _all_distinct(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Like ``_distinct`` for many texts, a slice at a time."""
    parts = [_distinct(data, offsets) for _, data, offsets in tokens.slices(texts)]
    add = lambda sizes: np.concatenate([[0], np.cumsum(sizes)[:-1]])
    base = add([len(w.triples) for w, _, _ in parts])
    every = Words(*(np.concatenate(c) for c in zip(*((w.hash, w.triples, w.first + k) for k, (w, _, _) in zip(base, parts)))))
    _, chosen, number = np.unique(every.hash, return_index=True, return_inverse=True)
    word = np.concatenate([number[w + k] for k, (_, w, _) in zip(add([len(x.hash) for x, _, _ in parts]), parts)])
    places = add([len(w) for _, w, _ in parts])
    first = np.concatenate([f[:-1] + k for k, (_, _, f) in zip(places, parts)])
    return _part(every, chosen), word, np.append(first, len(word))


def train(texts: pa.Array, labels: np.ndarray, steps: int = 300, batch: int = 512, seed: int = 7) -> Network:
    """Fit a network on whole texts with labels 0 and 1.

    Without texts of both classes every text scores as the one class seen, and
    0 without any.
    """
    labels = np.asarray(labels, np.int64)
    if not 0 < labels.sum() < len(labels):
        net = Network(np.zeros(0, np.uint64), seed)
        net.border = -np.inf if labels.sum() else np.inf
        return net
    words, word, first = _all_distinct(texts)
    places, text = _windows(first)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    met = np.unique(owner * len(words.hash) + word) % max(len(words.hash), 1)
    net, rng = Network(words.hash[np.bincount(met, minlength=len(words.hash)) >= KNOWN_DOCS], seed), np.random.default_rng(seed)
    word = np.append(word, -1)
    # A fifth of each class only serves to place the border between the two.
    kept = np.zeros(len(labels), bool)
    for value in (0, 1):
        kept[np.flatnonzero(labels == value)[4::5]] = True
    clean, toxic = (np.flatnonzero((labels[text] == value) & ~kept[text]) for value in (0, 1))
    examples, hard = toxic, clean
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in net.p.items()}
    for step in range(1, steps + 1):
        if step in (steps // 4, steps // 2):
            features = net.features(words)
            logit = np.concatenate([net.run(features, word[places[at:at + 4096]]) for at in range(0, len(places), 4096)])
            begin = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
            most = np.repeat(np.maximum.reduceat(logit, begin), np.diff(np.append(begin, len(text))))
            examples = toxic[(logit[toxic] > 0.5) | (logit[toxic] == most[toxic])]
            hard = clean[logit[clean] == most[clean]]
        chosen = np.concatenate([rng.choice(clean, batch // 4), rng.choice(hard, batch // 4), rng.choice(examples, batch // 2)])
        used, inside = np.unique(word[places[chosen]], return_inverse=True)
        inside = inside.reshape(len(chosen), WINDOW) - (used[0] < 0)
        g = net.gradients(_part(words, used[used >= 0]), inside, labels[text[chosen]])
        rate = 0.02 * min(1, 2 * (1 - step / (steps + 1)))
        for k, v in net.p.items():
            m, s = moments[k]
            m += 0.1 * (g[k] - m)
            s += 0.01 * (g[k] ** 2 - s)
            v -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + (DAMPING if k in ('word', 'triple') else 1e-6))
    worst = net.worst(texts)
    net.border = _border(worst[kept], labels[kept]) if len(set(labels[kept])) == 2 else _border(worst, labels)
    return net


def _border(worst: np.ndarray, labels: np.ndarray) -> float:
    """The middle of the widest gap among those that tell the two classes apart best."""
    order = np.argsort(worst)
    worst, labels = worst[order], labels[order]
    share = np.cumsum(labels == 0) / (labels == 0).sum() - np.cumsum(labels) / labels.sum()
    best = np.flatnonzero(share[:-1] == share[:-1].max())
    at = best[np.argmax(worst[best + 1] - worst[best])]
    return float(worst[at] + worst[at + 1]) / 2


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
        sample_docs: int = SAMPLE_DOCS) -> Network:
    """Train on the labelled documents, at most ``sample_docs`` of each class (chosen by a hash of the id).

    Rows with a null id or label teach nothing. The sample is drawn from the
    narrow label table first, so the texts are read in one scan without a shuffle.
    """
    ids = labels.filter(F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")).distinct()
    part = lambda value: ids.filter(F.col("label") == value).orderBy(F.xxhash64("id"), "id").limit(sample_docs)
    chosen = part(0).union(part(1))
    rows = (docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
            .join(F.broadcast(chosen), "id").dropDuplicates(["id"]).orderBy("id").select("text", "label").toArrow())
    return train(rows["text"].combine_chunks(), rows["label"].to_numpy())


def toxicity(network: Network, text: Column) -> Column:
    """Column of scores from 0 to 1; a null text scores as an empty one."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(network.score(batch))

    return score(text)
