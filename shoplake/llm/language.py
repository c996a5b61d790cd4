"""Language of texts that may mix several.

Each word is scored per language by its character n-grams, among the languages
that use its script. A Viterbi path with a penalty for each switch then labels
the words, so single odd words don't break a span. A text's language is the one
with the most letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.common import packed, sample_of_each, unpacked
from shoplake.llm.ngrams import Words, batches, grams

#: First and last code point of ranges that belong to one script.
SCRIPTS = {
    "latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x530, 0x58F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0x8A0, 0x8FF), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "syriac": [(0x700, 0x74F), (0x860, 0x86F)],
    "thaana": [(0x780, 0x7BF)],
    "nko": [(0x7C0, 0x7FF)],
    "devanagari": [(0x900, 0x97F), (0xA8E0, 0xA8FF)],
    "bengali": [(0x980, 0x9FF)],
    "gurmukhi": [(0xA00, 0xA7F)],
    "gujarati": [(0xA80, 0xAFF)],
    "odia": [(0xB00, 0xB7F)],
    "tamil": [(0xB80, 0xBFF)],
    "telugu": [(0xC00, 0xC7F)],
    "kannada": [(0xC80, 0xCFF)],
    "malayalam": [(0xD00, 0xD7F)],
    "sinhala": [(0xD80, 0xDFF)],
    "thai": [(0xE00, 0xE7F)],
    "lao": [(0xE80, 0xEFF)],
    "tibetan": [(0xF00, 0xFFF)],
    "burmese": [(0x1000, 0x109F), (0xA9E0, 0xA9FF), (0xAA60, 0xAA7F)],
    "georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF), (0x2D00, 0x2D2F)],
    "hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "ethiopic": [(0x1200, 0x139F), (0x2D80, 0x2DDF), (0xAB00, 0xAB2F)],
    "cherokee": [(0x13A0, 0x13FF), (0xAB70, 0xABBF)],
    "canadian": [(0x1400, 0x167F), (0x18B0, 0x18FF)],
    "khmer": [(0x1780, 0x17FF)],
    "mongolian": [(0x1800, 0x18AF)],
    "ol chiki": [(0x1C50, 0x1C7F)],
    "tifinagh": [(0x2D30, 0x2D7F)],
    "kana": [(0x3040, 0x30FF), (0x31F0, 0x31FF)],
    "bopomofo": [(0x3100, 0x312F), (0x31A0, 0x31BF)],
    "han": [(0x3005, 0x3007), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
    "yi": [(0xA000, 0xA4CF)],
    "javanese": [(0xA980, 0xA9DF)],
    "meitei": [(0xAAE0, 0xAAFF), (0xABC0, 0xABFF)],
}
SIZES = (3, 4, 5)
BUCKETS = 1 << 18
#: Log-odds that a switch of language costs.
SWITCH = 8.0
#: Scores are sums of whole units, so that they don't depend on how a path is cut into blocks.
UNIT = 1024
#: Words of a block. All blocks advance together, also those of one path.
BLOCK = 256


def script_of(chars: np.ndarray) -> np.ndarray:
    """The number of each character's script in ``SCRIPTS``, or their count if it has none of them; all further scripts count as one."""
    ranges = sorted((first, last, i) for i, own in enumerate(SCRIPTS.values()) for first, last in own)
    first, last, script = map(np.array, zip(*ranges, strict=True))
    at = np.maximum(np.searchsorted(first, chars, side="right") - 1, 0)
    return np.where((chars >= first[at]) & (chars <= last[at]), script[at], len(SCRIPTS))


@dataclass
class LanguageModel:
    """Languages, log-probabilities (bucket, language) and whether a script (script, language) is used."""

    names: list[str]
    scores: np.ndarray
    uses: np.ndarray


def train(texts: list[str], langs: list[str]) -> LanguageModel:
    """Count n-grams and scripts of labelled texts."""
    names = sorted(set(langs))
    if not names:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros((len(SCRIPTS) + 1, 0), bool))
    of_text = np.array([names.index(x) for x in langs])
    counts = np.full((len(names), BUCKETS), 0.5)
    scripts = np.zeros((len(SCRIPTS) + 1, len(names)))
    for words in batches(texts):
        lang = of_text[words.text]
        np.add.at(scripts, (script_of(words.chars[words.start]), lang), 1)
        for n in SIZES:
            bucket, word = grams(words, n, BUCKETS)
            counts += np.bincount(lang[word] * BUCKETS + bucket, minlength=counts.size).reshape(counts.shape)
    scores = np.log(counts / counts.sum(axis=1, keepdims=True)).T
    uses = scripts >= np.maximum(1, 0.01 * scripts.sum(axis=0))
    return LanguageModel(names, (scores / len(SIZES)).astype(np.float32), uses)


def word_scores(model: LanguageModel, words: Words) -> np.ndarray:
    """(word, language): how well each word fits, and minus infinity in a language that doesn't use its script."""
    out = np.zeros((len(words.start), len(model.names)))
    for n in SIZES:
        bucket, word = grams(words, n, BUCKETS)
        for i in range(len(model.names)):
            out[:, i] += np.bincount(word, model.scores[bucket, i], len(out))
    fits = model.uses[script_of(words.chars[words.start])]
    out = np.where(fits, out, -np.inf)
    out[~fits.any(axis=1)] = 0
    return out


def _longer_than(sizes: np.ndarray) -> np.ndarray:
    """For each t below the first of the falling ``sizes``, how many of them exceed t."""
    return np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")


def best_path(scores: np.ndarray, path: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The language of each word on the best path through its text; ``path`` numbers the paths, in order.

    A path is cut into blocks that advance together, word by word. First, each
    block that has a successor finds its best score from every language to
    every other; these give each block the scores that it begins with. Going
    back, each block finds where each of its last languages came from. So the
    result is that of one uncut pass. Equal scores give the first language.
    """
    if not len(scores):
        return np.zeros(0, np.int64)
    scores, switch = np.rint(np.maximum(scores, -1e6) * UNIT).astype(np.int64), round(switch * UNIT)
    own = np.arange(scores.shape[1])
    place = np.arange(len(path)) - np.searchsorted(path, path)
    starts = np.flatnonzero(place % BLOCK == 0)
    sizes = np.diff(np.r_[starts, len(path)])
    later = np.flatnonzero(place[starts] > 0)  # blocks with another one before them

    enters = np.zeros((len(starts), len(own)), np.int64)
    through = np.where(own[:, None] == own, 0, -(1 << 45)) + np.zeros((len(later), 1, 1), np.int64)
    for t in range(BLOCK if len(later) else 0):
        np.maximum(through, through.max(axis=2, keepdims=True) - switch, out=through)
        through += scores[starts[later - 1] + t][:, None, :]
    for k, block in enumerate(later):
        enters[block] = (enters[block - 1][:, None] + through[k]).max(axis=0)

    order = np.argsort(-sizes, kind="stable")
    live = _longer_than(sizes[order])
    came = np.zeros(scores.shape, np.int8 if len(own) < 128 else np.int32)
    value = enters[order]
    for t, m in enumerate(live):
        v = value[:m]
        top = v.argmax(axis=1)
        jump = v[np.arange(m), top] - switch
        moves = jump[:, None] > v
        at = starts[order[:m]] + t
        came[at] = np.where(moves, top[:, None], own)
        value[:m] = np.where(moves, jump[:, None], v) + scores[at]

    last = np.zeros(len(starts), np.int64)
    last[order] = value.argmax(axis=1)
    if len(later):
        back = later[np.argsort(-sizes[later], kind="stable")]
        before = np.tile(own, (len(starts), 1))
        for t, m in reversed(list(enumerate(_longer_than(sizes[back])))):
            before[back[:m]] = came[(starts[back[:m]] + t)[:, None], before[back[:m]]]
        for block in later[::-1]:
            last[block - 1] = before[block, last[block]]

    label = np.zeros(len(scores), np.int64)
    now = last[order]
    for t, m in reversed(list(enumerate(live))):
        at = starts[order[:m]] + t
        label[at] = now[:m]
        now[:m] = came[at, now[:m]]
    return label


def _scored(model: LanguageModel, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text, letters, scores) of the words of whole texts, some at a time; of a long text, only these are held."""
    held = []
    for words in batches(texts):
        held.append((words.text, words.size, word_scores(model, words).astype(np.float32)))
        if not words.goes_on:
            text, size, scores = (np.concatenate(x) for x in zip(*held, strict=True))
            held = []
            if len(text):
                yield text, size, scores


def identify(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], np.ndarray, list[list[tuple[str, int]]]]:
    """Per text its language, the share of its letters in that language, and its spans as (language, words)."""
    if not model.names:
        return ["und"] * len(texts), np.zeros(len(texts)), [[] for _ in texts]
    inked = np.zeros((len(texts), len(model.names) + 1))
    spans: list[list[tuple[str, int]]] = [[] for _ in texts]
    for text, letters, scores in _scored(model, texts):
        label = best_path(scores, text)
        known = (scores != 0).any(axis=1)
        np.add.at(inked, (text, np.where(known, label, len(model.names))), letters)
        edge = np.flatnonzero(np.r_[True, (label[1:] != label[:-1]) | (text[1:] != text[:-1])])
        for at, size in zip(edge, np.diff(np.r_[edge, len(label)]), strict=True):
            spans[text[at]].append((model.names[label[at]], int(size)))
    top, total = inked[:, :-1].argmax(axis=1), inked.sum(axis=1)
    share = inked[np.arange(len(texts)), top] / np.maximum(total, 1)
    return [model.names[k] if n else "und" for k, n in zip(top, total, strict=True)], share, spans


def train_on(docs: DataFrame, per_language: int = 300) -> LanguageModel:
    """Fit on a sample of about ``per_language`` rows with text and ``lang`` for each language; without any, the model knows none."""
    labelled = docs.filter("lang is not null and text is not null").select("doc_id", "text", "lang")
    sample = sample_of_each(labelled, "lang", per_language).toPandas().sort_values(["doc_id", "text"])
    return train(sample["text"].tolist(), sample["lang"].tolist())


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Every row of ``docs`` with ``lang_pred``, ``score`` and ``lang_spans``, from its whole ``text`` alone.

    ``score`` is the share of letters in the predicted language. A text that is
    null or has no letter gets ``und``, 0 and no spans, and so does every text
    if the model knows no language. Repeated rows are
    labelled alike; no rows in, no rows out.
    """
    kind = "lang_pred string, score double, lang_spans array<struct<lang: string, words: int>>"

    @F.pandas_udf(kind)
    def label(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in parts:
            names, share, spans = identify(model, texts.tolist())
            yield pd.DataFrame({"lang_pred": names, "score": share, "lang_spans": [[{"lang": a, "words": b} for a, b in own] for own in spans]})

    found = packed(docs).withColumn("found", label(F.col("row.text"))).select("row", "found.*")
    return unpacked(found, "lang_pred", "score", "lang_spans")
