"""Find training texts that hold items of a benchmark.

Test items are the documents of an inverted index over word pairs, with BM25
weights as shares of what an item scores against itself. Every passage of every
training text is a query: block-max WAND skips items whose upper bound stays
under the threshold and returns all others. An item counts as leaked if its
question and its answer both stand in the text around the passage. Scripts that
leave no space between words are read character by character.
"""

from __future__ import annotations

import math
import re
import sys
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.common import packed, plain_words, stored, unpacked

#: Words of a passage; passages begin every half passage.
PASSAGE = 64
#: Share of its own score that an item must reach in a passage.
THRESHOLD = 0.4
#: Shares of the 5-word sequences of question and answer that the text must hold.
QUESTION, ANSWER = 0.6, 0.5
#: Items in one index; more items take further indexes, each queried by all texts in a pass of its own.
INDEX_ITEMS = 20_000
BLOCK = 32
K1, B = 1.2, 0.75


#: Characters of Thai, Lao, Burmese, Khmer, kana and Han, which are words of their own here.
_ALONE = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U000323af]")
#: Signs and white space beyond ASCII.
_SIGN = re.compile(f"[{''.join(c for c in map(chr, range(128, sys.maxunicode + 1)) if unicodedata.category(c)[0] in 'PZ')}]")
#: Ends of sentences.
_END = re.compile(r"[.?] |[\n。？｡។။]")


def split_words(text: str | None) -> list[bytes]:
    """The words of ``text``; they end at signs of any script, and each character of a script without spaces is one."""
    if text and not text.isascii():
        chars = "".join(set(text))
        for kind, new in ((_SIGN, " "), (_ALONE, r" \g<0> ")):
            held = kind.findall(chars)
            if len(held) > 16:
                text = kind.sub(new, text)
            else:  # faster for the few signs of most texts
                for c in held:
                    text = text.replace(c, new.replace(r"\g<0>", c))
    return plain_words(text)


def split_item(text: str) -> tuple[list[bytes], list[bytes]]:
    """Question and answer: the last sentence or line with words is the answer; a single one is both."""
    parts = [w for line in _END.split(text) if (w := split_words(line))]
    whole = [w for part in parts for w in part]
    return (whole[: -len(parts[-1])], parts[-1]) if len(parts) > 1 else (whole, whole)


def _sequences(words: list[bytes], n: int = 5) -> set[bytes]:
    return {b" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def _overlap(part: list[bytes], region: list[bytes]) -> float:
    n = min(5, len(part))
    own = _sequences(part, n)
    return len(own & _sequences(region, n)) / len(own)


class ItemIndex:
    """BM25 postings of test items, with the largest weight of each term in each block of entries."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = {i: split_item(text) for i, text in items if split_words(text)}
        entries = []  # an item longer than half a passage has several
        for i, (question, answer) in self.items.items():
            words = question if question is answer else question + answer
            half = PASSAGE // 2
            entries += [(i, words[at : at + half]) for at in range(0, len(words) if len(words) <= half else len(words) - half // 2, half)]
        self.item_of = [i for i, _ in entries]
        self.word_ids: dict[bytes, int] = {}
        for _, words in entries:
            for w in words:
                self.word_ids.setdefault(w, len(self.word_ids) + 1)
        terms = [Counter(self._terms(np.array([self.word_ids[w] for w in words]))) for _, words in entries]
        held = Counter(t for own in terms for t in own)
        usual = sum(map(len, terms)) / max(1, len(terms))
        postings = defaultdict(list)
        for k, own in enumerate(terms):
            size = sum(own.values())
            weight = {t: math.log(1 + (len(terms) - held[t] + 0.5) / (held[t] + 0.5)) * n * (K1 + 1) / (n + K1 * (1 - B + B * size / usual)) for t, n in own.items()}
            total = sum(weight.values())
            for t, w in weight.items():
                postings[t].append((k, w / total))
        self.terms = np.array(sorted(postings), np.int64)
        self.postings = [postings[int(t)] for t in self.terms]
        self.most = np.array([max(w for _, w in p) for p in self.postings] + [0.0])
        self.block_most: list[dict[int, float]] = [{} for _ in self.postings]
        for most, entries_of in zip(self.block_most, self.postings, strict=True):
            for k, w in entries_of:
                most[k // BLOCK] = max(w, most.get(k // BLOCK, 0.0))

    def _terms(self, ids: np.ndarray) -> np.ndarray:
        """Codes of an entry's neighbouring words, or of its only word."""
        ids = ids.astype(np.int64)
        return ids[:-1] << 32 | ids[1:] if len(ids) > 1 else -ids

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        """The places of ``codes`` among the terms, -1 for others."""
        at = np.minimum(np.searchsorted(self.terms, codes), len(self.terms) - 1)
        return np.where(self.terms[at] == codes, at, -1)

    def passages(self, words: list[bytes]) -> Iterator[tuple[int, list[int]]]:
        """(first word, terms) of the passages whose terms could reach the threshold with some item."""
        if not len(self.terms) or not words:
            return
        ids = np.fromiter(map(self.word_ids.get, words, repeat(0)), np.int64, len(words))
        slot = self._slots(ids << 32 | np.r_[ids[1:], 0])
        most = self.most[slot]
        alone = self._slots(-ids) if self.terms[0] < 0 else None  # only if an entry has a single word
        if alone is not None:
            most = most + self.most[alone]
        sums = np.r_[0, np.cumsum(most)]
        starts = np.arange(0, max(1, len(words) - PASSAGE // 2), PASSAGE // 2)
        ends = np.minimum(starts + PASSAGE, len(slot))
        for i in np.flatnonzero(sums[ends] - sums[starts] >= THRESHOLD - 1e-9):
            own = slot[starts[i] : ends[i]]
            own = np.unique(own if alone is None else np.r_[own, alone[starts[i] : ends[i]]])
            yield int(starts[i]), own[own >= 0].tolist()

    def search(self, terms: list[int]) -> dict[int, float]:
        """Every entry whose weights over ``terms`` sum to the threshold, by block-max WAND."""
        found: dict[int, float] = {}
        lists = [[self.postings[t], 0, t] for t in terms]
        while lists := [x for x in lists if x[1] < len(x[0])]:
            lists.sort(key=lambda x: x[0][x[1]][0])
            bound, pivot = 0.0, None
            for entries, at, t in lists:
                bound += self.most[t]
                if bound >= THRESHOLD - 1e-9:
                    pivot = entries[at][0]
                    break
            if pivot is None:
                break
            ahead = [x for x in lists if x[0][x[1]][0] <= pivot]
            if sum(self.block_most[x[2]].get(pivot // BLOCK, 0.0) for x in ahead) < THRESHOLD - 1e-9:
                goal = min([(pivot // BLOCK + 1) * BLOCK] + [x[0][x[1]][0] for x in lists if x[0][x[1]][0] > pivot])
            elif ahead[0][0][ahead[0][1]][0] == pivot:
                score = sum(x[0][x[1]][1] for x in ahead)
                if score >= THRESHOLD - 1e-9:
                    found[pivot] = score
                goal = pivot + 1
            else:
                goal = pivot
            for x in ahead:
                while x[1] < len(x[0]) and x[0][x[1]][0] < goal:
                    x[1] += 1
        return found

    def leaks(self, text: str | None) -> list[dict]:
        """The items that ``text`` holds, each once, with its best passage."""
        words = split_words(text)
        best: dict[int, dict] = {}
        for start, terms in self.passages(words):
            for entry, score in self.search(terms).items():
                item = self.item_of[entry]
                question, answer = self.items[item]
                reach = len(question) + len(answer)
                region = words[max(0, start - reach) : start + PASSAGE + reach]
                asked, answered = _overlap(question, region), _overlap(answer, region)
                if asked >= QUESTION and answered >= ANSWER and score > best.get(item, {"score": 0})["score"]:
                    best[item] = {"item_id": item, "score": score, "question_overlap": asked, "answer_overlap": answered, "first_word": start}
        return [best[i] for i in sorted(best)]


_LEAKS = "array<struct<item_id: bigint, score: double, question_overlap: double, answer_overlap: double, first_word: bigint>>"


def _searcher(index: Broadcast) -> Callable[[Column], Column]:
    @F.pandas_udf(_LEAKS)
    def leaks(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series([index.value.leaks(t) for t in texts])

    return leaks


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every row of ``docs`` with ``leaks``: the items of ``benchmark`` (item_id, text) that its whole text holds.

    A null or empty text has no leaks. Items without id or words match nothing,
    and an empty benchmark leaves all texts clean. Of items with one id, the
    one whose text sorts last counts. Repeated rows are judged alike.
    """
    items = benchmark.filter("item_id is not null and text is not null").groupBy("item_id").agg(F.max("text").alias("text"))
    parts = max(1, math.ceil(items.count() / INDEX_ITEMS))
    found = packed(docs).withColumn("leaks", F.array().cast(_LEAKS))
    for k in range(parts):
        own = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == k).collect()
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex([(r["item_id"], r["text"]) for r in own]))
        found = found.withColumn("leaks", F.concat("leaks", _searcher(index)(F.col("row.text"))))
        if k < parts - 1:  # written before the next index is sent, so that no worker holds two
            found = stored(found, "leaks")
    return unpacked(found, "leaks")
