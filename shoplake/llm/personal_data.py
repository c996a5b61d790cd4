"""Find personal data in whole texts.

Addresses, IP addresses, card and phone numbers in a strict format always
count. Looser patterns propose further, overlapping spans: numbers that may be
a contact's, spelt-out mail addresses, strings that may be credentials. Boosted
trees judge these by their format and the words before them, and a threshold
calibrated on examples held back from training selects among them.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.boosting import BoostedTrees
from shoplake.llm.common import packed, unpacked

KINDS = ("email", "ip", "card", "phone", "contact", "address", "credential")
#: Precision that accepted proposals must have on held-back examples.
PRECISION = 0.99
#: Proposals judged at once.
JUDGED = 1 << 14

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_PROPOSED = {
    "contact": re.compile(r"(?<![0-9])\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,14}(?![0-9])"),
    "address": re.compile(r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{1,64}\s?[\[(]\s?at\s?[\])]\s?[A-Za-z0-9-]{1,64}(?:\s?(?:\.|[\[(]\s?dot\s?[\])])\s?[A-Za-z0-9-]{1,64}){1,4}", re.I),
    "credential": re.compile(r"(?<![A-Za-z0-9_+/=-])[A-Za-z0-9_+/=-]{16,}"),
}
_NAMES_CONTACT = re.compile(r"(?:phone|mobile|cell|tel|telefon|call|fax|whatsapp|sms|contact|dial|reach)\w{0,8}\W{0,12}(?:\w{1,8}\W{1,3}){0,2}$", re.I)
_NAMES_CREDENTIAL = re.compile(r"(?:token|secret|passw\w*|pwd|api\W?key|key|auth\w*|bearer|credential\w*)\W{0,6}$", re.I)
_NAMES_NUMBER = re.compile(r"(?:order|invoice|isbn|page|item|total|year|sku|ref|version|id|no|nr)\W{0,4}$", re.I)


def _luhn(digits: str) -> bool:
    total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of a mail address. Each is looked for from its @, so long runs of letters cost nothing."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at - _LOCAL.match(text[done:at][::-1]).end()
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def strict_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of everything in a strict format; a match that fails its test is dropped."""
    found = [(a, "email", b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in m.group().split(".")):
            found.append((m.start(), "ip", m.end()))
    for kind, pattern, least, most in (("card", _CARD, 12, 19), ("phone", _PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = "".join(filter(str.isdigit, m.group()))
            if least <= len(digits) <= most and (kind == "phone" or _luhn(digits)):
                found.append((m.start(), kind, m.end()))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[1]), s[2]))


def proposed_spans(text: str) -> Iterator[tuple[int, str, int]]:
    """(start, kind, end) of everything that may be personal data; spans of different kinds may overlap."""
    for kind, pattern in _PROPOSED.items():
        for m in pattern.finditer(text):
            own = m.group()
            if kind != "credential" or (any(c.isdigit() for c in own) and any(c.isalpha() for c in own)):
                yield m.start(), kind, m.end()


def features(text: str, start: int, kind: str, end: int) -> list[float]:
    """Format of a proposed span and what stands around it."""
    own, before = text[start:end], text[max(0, start - 40) : start]
    groups = re.findall(r"[0-9]+", own)
    counts = Counter(own)
    mixed = sum(a.isdigit() != b.isdigit() for a, b in zip(own, own[1:], strict=False))
    return [
        KINDS.index(kind),
        len(own),
        sum(map(len, groups)),
        len(groups),
        max(map(len, groups), default=0),
        min(map(len, groups), default=0),
        sum(c.isupper() for c in own) / len(own),
        -sum(n / len(own) * math.log2(n / len(own)) for n in counts.values()),
        mixed / len(own),
        float(bool(re.fullmatch(r"[0-9a-fA-F]+", own))),
        float(bool(re.fullmatch(r"(?:19|20)[0-9]{2}\W[0-9]{1,2}\W[0-9]{1,2}.*|[0-9]{1,2}\W[0-9]{1,2}\W(?:19|20)[0-9]{2}.*", own))),
        float(bool(_NAMES_CONTACT.search(before))),
        float(bool(_NAMES_CREDENTIAL.search(before))),
        float(bool(_NAMES_NUMBER.search(before))),
        float(before[-1:] in ("=", ":", '"', "'") or before[-2:] in ("= ", ": ")),
        float(before.rstrip()[-1:] in ("$", "€", "£", "#")),
        float(own.count("/") + own.count("_") + own.count("=")),
    ]


def _examples(rng: np.random.Generator, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Made-up sentences with a proposed span each, and whether it is personal data: labelled ones don't exist."""

    def digits(k: int) -> str:
        return "".join(map(str, rng.integers(0, 10, k)))

    def word(k: int, letters: str = "abcdefghijklmnoprstuvw") -> str:
        return "".join(rng.choice(list(letters), k))

    def pick(*of: str) -> str:
        return str(rng.choice(of))

    hexed, mixed = "0123456789abcdef", "ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz0123456789"
    x, y = [], []
    for _ in range(n):
        filler = " ".join(word(int(k)) for k in rng.integers(2, 9, 5))
        makes = {
            0: lambda: (pick("call ", "phone: ", "tel. ", "mobile ", "reach me at ", "fax: "), pick(f"({digits(3)}) {digits(3)}-{digits(4)}", f"{digits(3)}-{digits(3)}-{digits(4)}", f"0{digits(2)} {digits(7)}", f"{digits(3)} {digits(2)} {digits(2)} {digits(3)}"), 1),
            1: lambda: (pick("write to ", "mail ", "", "contact "), f"{word(6)} {pick('(at)', '[at]')} {word(7)} {pick('(dot)', '[dot]', '.')} {pick('com', 'org', 'net')}", 1),
            2: lambda: (pick('token = "', "api_key: ", "password=", 'secret = "', "Bearer ", 'key = "'), pick(word(int(rng.integers(20, 48)), hexed), word(int(rng.integers(16, 48)), mixed)), 1),
            3: lambda: (pick("", "order ", "invoice ", "isbn ", "total $", "#", "in ", "ref "), pick(digits(7), digits(8), digits(10), digits(16), f"{digits(3)} {digits(3)} {digits(3)}", f"{digits(3)}-{digits(10)}"), 0),
            4: lambda: (pick("on ", "", "since ", "from "), pick(f"20{digits(2)}-0{rng.integers(1, 9)}-1{rng.integers(0, 9)}", f"1{rng.integers(0, 9)}.0{rng.integers(1, 9)}.20{digits(2)}", f"19{digits(2)} 20{digits(2)}"), 0),
            5: lambda: (pick("", "file ", "see ", "the "), pick(f"{word(9)}-{word(8)}-{digits(2)}", f"{word(8)}/{word(8)}{digits(1)}", f"{word(18)}{digits(1)}", f"{word(7)}_{word(6)}_{digits(4)}"), 0),
        }
        before, own, label = makes[int(rng.integers(0, 6))]()
        text = f"{filler} {before}{own}{pick(' ', '. ', chr(34) + ' ')}{filler}"
        at = len(filler) + 1 + len(before)
        for start, kind, end in proposed_spans(text):
            if start < at + len(own) and end > at:
                x.append(features(text, start, kind, end))
                y.append(label)
    return np.array(x), np.array(y)


@cache
def judge(seed: int = 17, examples: int = 2400) -> tuple[BoostedTrees, float]:
    """Trained trees, and the lowest threshold that keeps ``PRECISION`` on examples held back."""
    rng = np.random.default_rng(seed)
    trees = BoostedTrees(rounds=25).fit(*_examples(rng, examples))
    x, y = _examples(rng, examples // 2)
    odds = trees.odds(x)
    order = np.argsort(-odds)
    right = np.cumsum(y[order]) / np.arange(1, len(y) + 1)
    return trees, float(odds[order][np.flatnonzero(right >= PRECISION)[-1]])


def _odds(trees: BoostedTrees, texts: list[str | None], proposed: list[tuple[int, tuple[int, str, int]]]) -> np.ndarray:
    """What the trees say of each (text, span), judged some thousands at a time: a log file may hold a million."""
    parts = [proposed[k : k + JUDGED] for k in range(0, len(proposed), JUDGED)]
    return np.concatenate([trees.odds(np.array([features(texts[i], *s) for i, s in part])) for part in parts])


def find_spans(texts: list[str | None], trees: BoostedTrees, threshold: float) -> list[tuple[list[tuple[int, str, int]], list[tuple[int, str, int]]]]:
    """Per text, the spans in a strict format, and these with the accepted proposals.

    A proposal counts if no span in a strict format and no likelier proposal
    overlaps it. The characters taken so far are marked, so the time needed
    follows the length of a text, not the pairs of its spans.
    """
    strict = [strict_spans(t or "") for t in texts]
    taken: dict[int, bytearray] = {}
    proposed: list[tuple[int, tuple[int, str, int]]] = []
    for i, text in enumerate(texts):
        own = list(proposed_spans(text or ""))
        if own:
            marks = taken[i] = bytearray(len(text))
            for start, _, end in strict[i]:
                marks[start:end] = b"\1" * (end - start)
            proposed += [(i, s) for s in own if marks.find(1, s[0], s[2]) < 0]
    found = [list(s) for s in strict]
    if proposed:
        odds = _odds(trees, texts, proposed)
        for k in np.argsort(-odds, kind="stable"):
            i, (start, kind, end) = proposed[k]
            if odds[k] < threshold:
                break
            if taken[i].find(1, start, end) < 0:
                taken[i][start:end] = b"\1" * (end - start)
                found[i].append((start, kind, end))
        found = [sorted(s, key=lambda s: (s[0], KINDS.index(s[1]), s[2])) for s in found]
    return list(zip(strict, found, strict=True))


def joined(spans: list[tuple[int, str, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)


def with_personal_data(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with the personal data of its whole text.

    Adds ``spans`` (kind:start:end in code points, in order, joined by commas)
    and their count ``n_spans``, ``n_email``, ``n_ip``, ``n_card`` and
    ``n_phone`` (spans in a strict format) and ``base_sha256``, a digest of
    those spans alone. A null text counts as empty and has no spans. Repeated
    rows are read alike; no rows in, no rows out.
    """
    trees, threshold = judge()
    columns = ["n_email", "n_ip", "n_card", "n_phone", "n_spans", "base_sha256", "spans"]

    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, n_spans long, base_sha256 string, spans string")
    def find(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in parts:
            rows = []
            for strict, spans in find_spans(texts.tolist(), trees, threshold):
                count = Counter(kind for _, kind, _ in strict)
                rows.append([*(count[k] for k in KINDS[:4]), len(spans), hashlib.sha256(joined(strict).encode()).hexdigest(), joined(spans)])
            yield pd.DataFrame(rows, columns=columns)

    return unpacked(packed(docs).withColumn("found", find(F.col("row.text"))).select("row", "found.*"), *columns)


def redacted(text: str | None, spans: str) -> str | None:
    """``text`` with each span of a joined list replaced by its kind in brackets."""
    if not text or not spans:
        return text
    out, done = [], 0
    for kind, start, end in (s.split(":") for s in spans.split(",")):
        if int(start) >= done:
            out += [text[done : int(start)], f"[{kind}]"]
            done = int(end)
    return "".join([*out, text[done:]])
