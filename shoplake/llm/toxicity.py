"""Toxicity of whole texts from subword embeddings.

A window of words is the mean of the embeddings of their character n-grams,
followed by a linear softmax; both are trained together. Misspelt words share
most n-grams with the words they stand for. A text is as toxic as its worst
window, so a few insults count in a text of any length. Labels are known for
texts only: training alternates between choosing each text's worst windows and
fitting on them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.common import packed, sample_of_each, unpacked
from shoplake.llm.ngrams import batches, grams

SIZES = (3, 4, 5)
BUCKETS = 1 << 17
DIMENSIONS = 8
#: Words in a window; windows begin every half window, so no insult is cut from its context.
WINDOW = 12
ROUNDS = 5
#: What it costs to mark a clean text as toxic, against 1 for missing a toxic one: clean texts are far more common.
CLEAN_COST = 3
HELD_BACK = 30
#: Texts of the sample that must hold an n-gram for it to be trained.
COMMON = 4


@dataclass
class ToxicityModel:
    """What each n-gram adds to a window's log-odds (embedding times softmax weights), and the scaling of a text's worst window."""

    weights: np.ndarray
    bias: float
    scale: float
    shift: float


def _windows(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text of each window, bucket, window) per batch; each word stands in two windows.

    Where a long text goes on in the next batch, its last two windows do too.
    """
    half = WINDOW // 2
    open_text, open_first = -1, 0
    open_bucket = open_window = np.zeros(0, np.int64)
    for words in batches(texts):
        if not len(words.start):
            continue
        # Windows of a text are numbered from 0, one for each half window of words.
        step = words.place // half
        starts = np.flatnonzero(np.r_[True, words.text[1:] != words.text[:-1]])
        text, first, last = words.text[starts], step[starts], step[np.r_[starts[1:], len(step)] - 1]
        if open_text == text[0]:
            first[0] = open_first
        elif open_text >= 0:
            yield _closed(open_text, open_first, open_bucket, open_window)
            open_bucket = open_window = np.zeros(0, np.int64)
        base = np.r_[0, np.cumsum(last - first + 1)]
        shift = np.repeat(base[:-1] - first, np.diff(np.r_[starts, len(step)]))
        found = [grams(words, n, BUCKETS) for n in SIZES]
        bucket, word = np.concatenate([b for b, _ in found]), np.concatenate([w for _, w in found])
        again = step[word] > 0  # the second half of the window that began one step earlier
        window = (step + shift)[word]
        bucket, window = np.r_[open_bucket, bucket, bucket[again]], np.r_[open_window - open_first, window, window[again] - 1]
        of_window = np.repeat(text, last - first + 1)
        open_text, open_bucket, open_window = -1, np.zeros(0, np.int64), np.zeros(0, np.int64)
        if words.goes_on:  # then the batch holds this text alone
            open_text, open_first = int(text[0]), int(max(last[0] - 1, first[0]))
            done = window < open_first - first[0]
            open_bucket, open_window = bucket[~done], window[~done] + first[0]
            bucket, window, of_window = bucket[done], window[done], of_window[: open_first - first[0]]
        if len(of_window):
            yield of_window, bucket, window
    if open_text >= 0:
        yield _closed(open_text, open_first, open_bucket, open_window)


def _closed(text: int, first: int, bucket: np.ndarray, window: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The last windows of a text that had no further word."""
    return np.full(window.max() - first + 1, text), bucket, window - first


def worst_windows(texts: list[str | None], weights: np.ndarray, bias: float) -> np.ndarray:
    """The highest log-odds of any window of each text; minus infinity if it has no word."""
    worst = np.full(len(texts), -np.inf)
    for text, bucket, window in _windows(texts):
        size = np.bincount(window, minlength=len(text))
        np.maximum.at(worst, text, bias + np.bincount(window, weights[bucket], len(text)) / np.maximum(size, 1))
    return worst


def _fit(bucket: np.ndarray, window: np.ndarray, label: np.ndarray, state: dict, rng: np.random.Generator, epochs: int = 10, rate: float = 100.0) -> None:
    """Train embeddings and softmax weights together on windows, by gradient descent over shuffled batches.

    All steps have one rate: an n-gram met by chance in a few toxic windows moves little.
    """
    order = np.argsort(window, kind="stable")
    bucket, size = bucket[order], np.bincount(window, minlength=len(label))
    start = np.r_[0, np.cumsum(size)]
    weight = np.where(label == 1, 0.5 / max(label.sum(), 1), 0.5 / max((1 - label).sum(), 1)) * len(label)
    for _ in range(epochs):
        for own in np.array_split(rng.permutation(np.flatnonzero(size)), max(1, len(label) // 256)):
            if not len(own):
                continue
            ids = np.concatenate([bucket[start[i] : start[i + 1]] for i in own])
            row = np.repeat(np.arange(len(own)), size[own])
            edges = np.r_[0, np.cumsum(size[own])[:-1]]
            mean = np.add.reduceat(state["embedding"][ids], edges) / size[own][:, None]
            odds = mean @ state["softmax"] + state["bias"]
            odds -= odds.max(axis=1, keepdims=True)
            wrong = np.exp(odds) / np.exp(odds).sum(axis=1, keepdims=True)
            wrong[np.arange(len(own)), label[own]] -= 1
            wrong *= weight[own][:, None] / len(own)
            used, slot = np.unique(ids, return_inverse=True)
            spread = (wrong @ state["softmax"].T / size[own][:, None])[row]
            slope = np.stack([np.bincount(slot, spread[:, k], len(used)) for k in range(DIMENSIONS)], axis=1)
            state["embedding"][used] -= rate * slope
            state["softmax"] -= mean.T @ wrong
            state["bias"] -= wrong.sum(axis=0)


def train(texts: list[str], toxic: list[int], seed: int = 5) -> ToxicityModel:
    """Fit on texts labelled 0 or 1; unless both occur, every text is clean. A fifth of them only scales the scores, if that holds ``HELD_BACK`` toxic ones."""
    rng = np.random.default_rng(seed)
    label = np.array(toxic)
    if len(set(toxic)) < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 0.0, 1.0, -20.0)
    fit = rng.random(len(label)) >= 0.2
    if label[~fit].sum() < HELD_BACK:
        fit[:] = True
    own_texts, own = [t for t, f in zip(texts, fit, strict=True) if f], label[fit]
    parts, texts_of, done = [], [], 0
    held = np.zeros((2, BUCKETS))
    for text, bucket, window in _windows(own_texts):
        # An n-gram counts once for each text that holds it.
        pairs = np.unique(text[window] * np.int64(BUCKETS) + bucket)
        for k in (0, 1):
            held[k] += np.bincount(pairs[own[pairs // BUCKETS] == k] % BUCKETS, minlength=BUCKETS)
        parts.append((bucket.astype(np.int32), (window + done).astype(np.int32)))
        texts_of.append(text)
        done += len(text)
    text = np.concatenate(texts_of)

    # To begin with, an n-gram weighs as much as it is commoner in toxic texts.
    weights = np.log((held[1] + 1) / (own.sum() + 2)) - np.log((held[0] + 1) / ((1 - own).sum() + 2))
    weights = np.where(held[0] + held[1] >= 5, weights, 0)
    usual = held[0] + held[1] >= COMMON
    state = {
        "embedding": np.zeros((BUCKETS, DIMENSIONS)),  # so an n-gram never trained on weighs nothing
        "softmax": rng.normal(0, 1, (DIMENSIONS, 2)),
        "bias": np.zeros(2),
    }
    bias = 0.0
    for _ in range(ROUNDS):
        odds = np.zeros(done)
        for bucket, window in parts:
            first, last = window.min(), window.max() + 1
            sums = np.bincount(window - first, weights[bucket], last - first)
            odds[first:last] = sums / np.maximum(np.bincount(window - first, minlength=last - first), 1)
        order = np.lexsort((-odds, text))
        rank = np.arange(done) - np.searchsorted(text[order], text[order])
        calm = own[text[order]] == 0
        chosen = order[np.where(calm, (rank < 6) | (rng.random(done) < 0.1), rank < 1)]
        slot = np.full(done, -1)
        slot[chosen] = np.arange(len(chosen))
        inside = [(slot[window] >= 0) & usual[bucket] for bucket, window in parts]
        bucket = np.concatenate([b[i] for (b, _), i in zip(parts, inside, strict=True)])
        window = np.concatenate([slot[w[i]] for (_, w), i in zip(parts, inside, strict=True)])
        _fit(bucket, window, own[text[chosen]], state, rng)
        weights = state["embedding"] @ (state["softmax"][:, 1] - state["softmax"][:, 0])
        bias = float(state["bias"][1] - state["bias"][0])
    rest = np.ones(len(fit), bool) if fit.all() else ~fit
    odds = worst_windows([t for t, r in zip(texts, rest, strict=True) if r], weights, bias)
    scale, shift = _scaled(odds[np.isfinite(odds)], label[rest][np.isfinite(odds)])
    return ToxicityModel(weights.astype(np.float32), bias, scale, shift)


def _scaled(odds: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Scale and shift that put the cheapest cut, halfway between its neighbours, at even odds."""
    if len(set(label.tolist())) < 2:
        return 1.0, 0.0
    order = np.argsort(odds)
    x, y = odds[order], label[order]
    missed = np.r_[0, np.cumsum(y)] + CLEAN_COST * np.r_[(1 - y).sum(), (1 - y).sum() - np.cumsum(1 - y)]
    best = np.flatnonzero(missed == missed.min())
    k = int(best[len(best) // 2])
    cut = (x[max(k - 1, 0)] + x[min(k, len(x) - 1)]) / 2
    scale = 4 / max(np.median(x[y == 1]) - cut, x.std() / 4, 1e-3)
    return float(scale), float(-cut * scale)


def train_on(docs: DataFrame, labels: DataFrame, per_label: int = 700) -> ToxicityModel:
    """Fit on the texts of a sample of ``labels`` (doc_id, toxic): about ``per_label`` rows for each value."""
    chosen = sample_of_each(labels, "toxic", per_label).toPandas().drop_duplicates("doc_id")
    of_doc = dict(zip(chosen["doc_id"].tolist(), chosen["toxic"].astype(int).tolist(), strict=True))
    found = docs.filter(F.col("doc_id").isin(list(of_doc)) & F.col("text").isNotNull()).select("doc_id", "text").toPandas() if of_doc else chosen
    found = found.sort_values("doc_id")
    return train(found["text"].tolist(), [of_doc[i] for i in found["doc_id"]])


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Every row of ``docs`` with ``toxicity`` from 0 to 1, from its whole ``text`` alone.

    A text that is null or has no word gets 0. Repeated rows score alike; no
    rows in, no rows out.
    """

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            odds = model.scale * worst_windows(texts.tolist(), model.weights, model.bias) + model.shift
            yield pd.Series(1 / (1 + np.exp(-np.clip(odds, -700, 700)))).where(np.isfinite(odds), 0.0)

    return unpacked(packed(docs).withColumn("toxicity", score(F.col("row.text"))), "toxicity")
