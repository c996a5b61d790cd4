"""What each filter of a chain removes, for every order in which the filters can run.

A row is removed by the first filter that it fails. With the filters' places in
an order (the inverse of the permutation) as a matrix, and what a row fails as
a mask, that step is the smallest place among its failures: a product of two
matrices with minimum for sum. Rows with one mask leave at one step, so only
counts per mask are needed, however many rows there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.common import stored

#: Letters of the filters of ``text_failures``: short, repetitive, many capitals, signs of code, copy of an earlier text.
TEXT_FILTERS = "ABCDE"
#: All orders of more filters are too many to list.
MOST_FILTERS = 7


def removal_steps(filters: int) -> tuple[np.ndarray, np.ndarray]:
    """All orders of the filters (one per row), and the step from 0 at which each order removes each mask.

    Steps are (mask, order); a mask without failures gets the step after the last.
    """
    orders = np.array(list(permutations(range(filters))), np.int64).reshape(-1, filters)
    places = np.argsort(orders, axis=1)
    fails = np.arange(1 << filters)[:, None] >> np.arange(filters) & 1
    steps = np.full((1 << filters, len(orders)), filters, np.int64)
    for f in range(filters):
        steps = np.minimum(steps, np.where(fails[:, f, None], places[None, :, f], filters))
    return orders, steps


def audit_filters(rows: DataFrame, filters: str, lost: list[str]) -> DataFrame:
    """For each part, order and step: what the step's filter removes, alone and beside the others.

    ``rows`` has ``part``, ``mask`` (bit i is set if the row fails filter i, named
    by letter i of ``filters``) and whole-number columns ``lost``, 0 or 1. Per step
    the result counts rows ``kept`` after it, ``removed`` by it, ``redundant``
    (fail it, but left earlier), ``unique_fails`` (fail nothing else), for each
    column of ``lost`` the removed rows' sum as ``<column>_lost``, and ``shapley``,
    the filter's removals summed over all orders. An empty table has no parts.
    A null mask counts as no failure and a null ``lost`` value as 0.
    """
    if len(filters) > MOST_FILTERS:
        raise ValueError(f"{len(filters)} filters have too many orders; {MOST_FILTERS} at most")
    tally = rows.groupBy("part", F.coalesce("mask", F.lit(0)).cast("int").alias("mask")).agg(
        F.count("*").alias("n"), *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in lost]
    )
    of_part = tally.groupBy("part").agg(*[F.collect_list(F.struct("mask", F.col(c).alias("n"))).alias(c) for c in ("n", *lost)])
    figures = ["kept", "removed", "redundant", "unique_fails", *[f"{c}_lost" for c in lost], "shapley"]

    def audit(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        orders, steps = removal_steps(len(filters))
        names = ["".join(filters[f] for f in order) for order in orders]
        column = np.arange(len(orders))

        def removed(counts: list) -> np.ndarray:
            """Rows that leave at each (order, step); the last step holds those that stay."""
            out = np.zeros((len(orders), len(filters) + 1), np.int64)
            for x in counts:
                np.add.at(out, (column, steps[x["mask"]]), x["n"])
            return out

        for frame in parts:
            for _, row in frame.iterrows():
                all_rows = removed(row["n"])
                gone = all_rows[:, :-1]
                by_mask = {x["mask"]: x["n"] for x in row["n"]}
                failing = np.array([sum(n for m, n in by_mask.items() if m >> f & 1) for f in range(len(filters))], np.int64)
                alone = np.array([by_mask.get(1 << f, 0) for f in range(len(filters))], np.int64)
                shapley = np.bincount(orders.ravel(), gone.ravel(), len(filters)).astype(np.int64)
                found = {
                    "kept": all_rows.sum(1, keepdims=True) - np.cumsum(gone, 1),
                    "removed": gone,
                    "redundant": failing[orders] - gone,
                    "unique_fails": alone[orders],
                    **{f"{c}_lost": removed(row[c])[:, :-1] for c in lost},
                    "shapley": shapley[orders],
                }
                yield pd.DataFrame(
                    {
                        "part": row["part"],
                        "filter_order": np.repeat(names, len(filters)),
                        "step": np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), len(orders)),
                        **{c: v.ravel() for c, v in found.items()},
                    }
                )

    return of_part.mapInPandas(audit, f"part string, filter_order string, step int, {', '.join(f'{c} long' for c in figures)}")


def _text_mask(text: Column) -> Column:
    """Failures of the filters that look at one text alone."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    short = F.size(words) < 50
    repetitive = F.size(F.array_distinct(words)) * 100 < F.size(words) * 65
    shouting = F.regexp_count(text, F.lit("[A-Z]")) * 100 > F.length(text) * 5
    code = text.rlike(r"[#$%&*|]")
    return sum((F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate((short, repetitive, shouting, code))), F.lit(0))


def text_failures(docs: DataFrame) -> DataFrame:
    """(doc_id, part, mask) of each row: its source and the ``TEXT_FILTERS`` that its whole text fails.

    A text fails if it has under 50 words; if under 65 % of its words are
    distinct; if over 5 % of its characters are capitals A-Z; if it holds one of
    ``#$%&*|``; or if a row with a smaller ``doc_id`` has the very same text. A null
    text is empty, a null source the empty string, and a row without id comes
    after all others. Repeated rows don't make copies of each other.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), _text_mask(text).alias("mask"), F.unhex(F.sha2(text, 256)).alias("digest"))
    rows = stored(rows, "filter-audit-texts")
    first = rows.groupBy(F.col("digest").alias("of")).agg(F.min("doc_id").alias("first"), F.lit(0).alias("copy"))
    found = rows.join(first, (F.col("digest") == F.col("of")) & F.col("doc_id").eqNullSafe(F.col("first")), "left")
    return found.select("doc_id", "part", (F.col("mask") + F.coalesce("copy", F.lit(16))).cast("int").alias("mask"))
