"""Find license notices in texts by an exact set-similarity join.

All words of the notice templates are ordered by how many texts hold them,
rarest first. A block of text that holds at least ``CONTAINMENT`` of a template
must hold one of its first few words, which few blocks do. The first word that
both share also has a place among the block's own words in that order: if too
few follow it, the template is ruled out before words are counted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.common import packed, plain_words, unpacked

#: Phrases that alone state a license.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def _gnu(name: str, version: str) -> list[str]:
    """The notices of a GNU license: a short statement, the grant alone, and the grant with its disclaimer."""
    grants = [
        f"This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software Foundation, {which}"
        for what in ("program", "library")
        for which in (f"either version {version} of the License, or (at your option) any later version.", f"version {version} of the License.")
    ]
    rest = (
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY"
        f" or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details."
        f" You should have received a copy of the GNU {name} along with this program. If not, see <https://www.gnu.org/licenses/>."
    )
    return [f"licensed under the GNU {name}, version {version}", *grants, f"{grants[0]} {rest}"]


def _creative_commons(terms: str) -> list[str]:
    """The notices of all versions of a Creative Commons license."""
    versions = ("4.0 International", "3.0 Unported", "2.5 Generic", "2.0 Generic", "1.0 Generic")
    return [f"This work is licensed under a Creative Commons {terms} {v} License" for v in versions]


_AS_IS = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,'
    " FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER"
    " LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
#: Sentences that usually state a license, and standard notices in full, by its label.
TEMPLATES = {
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal"
        " in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies"
        " of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this"
        f" permission notice shall be included in all copies or substantial portions of the Software. {_AS_IS}",
    ],
    "apache-2": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the'
        " License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is"
        ' distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing'
        " permissions and limitations under the License.",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
        " Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
        " Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation"
        " and/or other materials provided with the distribution.",
    ],
    "cc-by": _creative_commons("Attribution"),
    "cc-by-nc": _creative_commons("Attribution-NonCommercial"),
    "cc-by-sa": _creative_commons("Attribution-ShareAlike"),
    "cc-by-nd": _creative_commons("Attribution-NoDerivatives") + _creative_commons("Attribution-NoDerivs"),
    "cc-by-nc-sa": _creative_commons("Attribution-NonCommercial-ShareAlike"),
    "cc-by-nc-nd": _creative_commons("Attribution-NonCommercial-NoDerivatives") + _creative_commons("Attribution-NonCommercial-NoDerivs"),
    "gpl-2": _gnu("General Public License", "2"),
    "gpl-3": _gnu("General Public License", "3"),
    "lgpl-2": _gnu("Library General Public License", "2"),
    "lgpl-2.1": _gnu("Lesser General Public License", "2.1"),
    "lgpl-3": _gnu("Lesser General Public License", "3"),
    "agpl-3": _gnu("Affero General Public License", "3"),
    "mpl-2": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file,"
        " You can obtain one at https://mozilla.org/MPL/2.0/.",
    ],
}
#: Share of a template's distinct words that a block must hold.
CONTAINMENT = 0.9
#: Least words of a block. Blocks begin every half block and are doubled until half a block holds the template, so its notice stands whole in one.
BLOCK = 48


def _half_block(size: int) -> int:
    half = BLOCK // 2
    while half < size:
        half *= 2
    return half


def _pairs(words: list) -> set[tuple]:
    return set(zip(words, words[1:], strict=False))


class Notices:
    """Templates ready for the join; ``held`` says in how many texts each word occurs."""

    def __init__(self, templates: dict[str, list[str]], held: dict[bytes, int]):
        texts = [(label, words) for label, own in templates.items() for words in {tuple(plain_words(t)): None for t in own} if words]
        phrases = [(p.encode().split(), label) for p, label in PHRASES.items()]
        vocabulary = sorted({w for _, words in texts for w in words} | {w for p, _ in phrases for w in p}, key=lambda w: (held.get(w, 0), w))
        self.ids = {w: i + 1 for i, w in enumerate(vocabulary)}
        self.phrases = [(np.array([self.ids[w] for w in p]), label) for p, label in phrases]
        texts = [(label, [self.ids[w] for w in words]) for label, words in texts]
        self.templates = []
        for label, words in texts:
            order = sorted(set(words))  # ids ascend with how many texts hold the word
            need = math.ceil(CONTAINMENT * len(order))
            # Another license's notice may hold enough of these words, such as one of another version: word pairs that it lacks tell them apart.
            alike = [_pairs(words) - _pairs(other) for name, other in texts if name != label and len(set(words) & set(other)) >= need]
            self.templates.append((label, order, need, [pairs for pairs in alike if pairs]))
        self.sizes: dict[int, tuple[dict[int, list[int]], np.ndarray]] = {}  # half a block: templates by each of their first words, and which words these are
        for k, (_, order, need, _) in enumerate(self.templates):
            starts, rare = self.sizes.setdefault(_half_block(len(texts[k][1])), ({}, np.zeros(len(vocabulary) + 1, bool)))
            for w in order[: len(order) - need + 1]:
                starts.setdefault(w, []).append(k)
                rare[w] = True

    def scan(self, text: str | None) -> dict:
        """Stated phrases and matching templates of a whole text."""
        words = plain_words(text)
        ids = np.fromiter(map(self.ids.get, words, repeat(0)), np.int64, len(words))
        places, base = [], set()
        for phrase, label in self.phrases:
            fits = np.ones(max(0, len(ids) - len(phrase) + 1), bool)
            for i, w in enumerate(phrase):
                fits &= ids[i : i + len(fits)] == w
            if fits.any():
                base.add(label)
                places += np.flatnonzero(fits).tolist()
        labels, score = set(base), 1.0 if base else 0.0
        for half, (starts, rare) in self.sizes.items():
            last = max(0, (len(ids) - 1) // half - 1)
            near = np.flatnonzero(rare[ids]) // half
            for block in np.unique(np.r_[near, near - 1]):
                if 0 <= block <= last:
                    line = ids[block * half : (block + 2) * half].tolist()
                    own = set(line) - {0}
                    first: dict[int, int] = {}  # templates by the place of the first word that they share with the block
                    for place, w in enumerate(sorted(own)):
                        for k in starts.get(w, ()):
                            first.setdefault(k, place)
                    for k, place in first.items():
                        label, order, need, alike = self.templates[k]
                        if len(own) - place >= need and (n := sum(w in own for w in order)) >= need and (not alike or all(map(_pairs(line).intersection, alike))):
                            labels.add(label)
                            score = max(score, n / len(order))
        return {
            "n_words": len(words),
            "n_base": len(places),
            "first_word": min(places, default=None),
            "last_word": max(places, default=None),
            "base_labels": ",".join(sorted(base)),
            "labels": ",".join(sorted(labels)),
            "score": score,
        }


def words_held(docs: DataFrame, words: set[bytes]) -> dict[bytes, int]:
    """In how many texts each of a few ``words`` occurs."""

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = dict.fromkeys(words, 0)
        for part in parts:
            for text in part["text"]:
                for w in words.intersection(plain_words(text)):
                    totals[w] += 1
        yield pd.DataFrame({"word": list(totals), "texts": list(totals.values())})

    found = docs.select("text").mapInPandas(count, "word binary, texts long").groupBy("word").agg(F.sum("texts").alias("texts"))
    return {bytes(r["word"]): r["texts"] for r in found.collect()}


def with_licenses(docs: DataFrame, templates: dict[str, list[str]] | None = None) -> DataFrame:
    """Every row of ``docs`` with the license notices of its whole text.

    Adds ``n_words``, ``n_base``, ``first_word`` and ``last_word`` (places of the
    stated phrases), ``base_labels`` (of the phrases), ``labels`` (also of the
    templates) and ``score`` (the best share of a template, 1 for a phrase). A
    null text counts as empty: no words, no labels, score 0. Repeated rows are
    labelled alike. No rows in, no rows out.
    """
    templates = TEMPLATES if templates is None else templates
    words = {w for texts in templates.values() for t in texts for w in plain_words(t)}
    notices = Notices(templates, words_held(docs, words))
    columns = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    kind = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"

    @F.pandas_udf(kind)
    def scan(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in parts:
            found = pd.DataFrame([notices.scan(t) for t in texts], columns=columns)
            yield found.astype({"first_word": "Int64", "last_word": "Int64"})

    return unpacked(packed(docs).withColumn("found", scan(F.col("row.text"))).select("row", "found.*"), *columns)
