"""Stretches of text that repeat themselves: every maximal run of words with a period.

A run is a stretch of consecutive words in which words one period apart are equal,
at least ``LEAST_WORDS`` words and ``LEAST_REPEATS`` smallest periods long, and which
no neighbouring word extends. Stuck generators, tiled boilerplate and spam look so.

Runs are found on a harmonic grid: for each period p, the places 0, p, 2p, ... are
compared with those p words later, n log n pairs in all, and each run with period p
holds such a pair near its start. Nearly all pairs differ within a few words. Only for
texts where some don't, the places of a difference cover are sorted by the words
that follow them. Two places then need at most six single comparisons to reach covered
ones, whose common length is a range minimum over neighbours in that order.

Null and empty texts have no words and no runs. Texts count whole, however long;
memory grows with the longest one. An empty table gives no rows, and repeated rows
get equal results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equiscope.llm.shared import text_slices

LEAST_WORDS = 24
LEAST_REPEATS = 3
PAIRS = 1 << 22
SPAN = 7
#: Any two places modulo 7 fall on members of this set after the same number of steps.
COVER = np.array([0, 1, 3])
STEPS = np.array(
    [[next(s for s in range(SPAN) if (a + s) % SPAN in COVER and (b + s) % SPAN in COVER) for b in range(SPAN)]
     for a in range(SPAN)]
)
FOUND = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class CommonLengths:
    """How many words two places of a text have in common, from where they stand to the right."""

    def __init__(self, words: np.ndarray) -> None:
        """``words`` are numbers from 1."""
        # Zeros end the text. They equal no word, so no comparison runs past the end.
        self.words = np.concatenate([words, np.zeros(2 * SPAN, np.int64)])
        places = np.flatnonzero(np.isin(np.arange(len(words) + 1) % SPAN, COVER))
        self.slot = np.zeros(len(words) + 1, np.int64)
        self.slot[places] = np.arange(len(places))
        rank, width = np.zeros(len(places), np.int64), int(self.words.max()) + 1
        for step in range(SPAN):
            rank = np.unique(rank * width + self.words[places + step], return_inverse=True)[1]
        # A covered place and the one a multiple of seven later are both covered, so ranks double their reach.
        levels = [rank]
        while rank.max() + 1 < len(places):
            later = places + (SPAN << len(levels) - 1)
            ahead = np.where(later <= len(words), rank[self.slot[np.minimum(later, len(words))]] + 1, 0)
            rank = np.unique(rank * (len(places) + 1) + ahead, return_inverse=True)[1]
            levels.append(rank)
        self.rank = rank
        order = np.argsort(rank)
        left, right = places[order[:-1]], places[order[1:]]
        common = np.zeros(len(left), np.int64)
        for level in range(len(levels) - 1, -1, -1):
            same = levels[level][self.slot[left + common]] == levels[level][self.slot[right + common]]
            common += same * (SPAN << level)
        common += self._agreeing(left + common, right + common, np.full(len(left), SPAN))
        self.minima = [common]
        while 2 << len(self.minima) - 1 <= len(common):
            last, size = self.minima[-1], 1 << len(self.minima) - 1
            self.minima.append(np.minimum(last[:-size], last[size:]))

    def _agreeing(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """The number of equal words from two places on, at most ``most``, compared one by one."""
        common = np.zeros(len(a), np.int64)
        for step in range(SPAN):
            common += (common == step) & (step < most) & (self.words[a + step] == self.words[b + step])
        return common

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The common length of each pair of different places."""
        steps = STEPS[a % SPAN, b % SPAN]
        common = self._agreeing(a, b, steps)
        met = np.flatnonzero(common == steps)
        ends = [self.rank[self.slot[x[met] + steps[met]]] for x in (a, b)]
        low, high = np.minimum(*ends), np.maximum(*ends)
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        for k in np.unique(level):
            own = level == k
            table = self.minima[k]
            common[met[own]] += np.minimum(table[low[own]], table[high[own] - (1 << int(k))])
        return common


def grid_pairs(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods that a run can start near: words one and two periods on are the same.

    Any run holds such a place less than a period after its start, followed by more than
    a period, and more than six words, that repeat.
    """
    periods = np.arange(1, len(words) // LEAST_REPEATS + 1)
    counts = (len(words) - 1) // periods - 1
    ends = np.cumsum(counts)
    first = 0
    while first < len(periods):
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + PAIRS, "right")))
        own = counts[first:last]
        period = np.repeat(periods[first:last], own)
        place = (np.arange(len(period)) - np.repeat(np.cumsum(own) - own, own)) * period
        kept = np.flatnonzero(words[place] == words[place + period])
        place, period = place[kept], period[kept]
        kept = words[place] == words[place + 2 * period]
        place, period = place[kept], period[kept]
        for step in range(1, SPAN):
            kept = place + period + step < len(words)
            place, period = place[kept], period[kept]
            kept = words[place + step] == words[place + period + step]
            place, period = place[kept], period[kept]
        if len(place):
            yield place, period
        first = last


def runs_of(words: np.ndarray) -> np.ndarray:
    """Start, length and smallest period of every run, by start and period; words are numbers from 1."""
    found = [np.zeros((0, 3), np.int64)]
    ahead = behind = None
    for place, period in grid_pairs(words):
        if ahead is None:
            ahead, behind = CommonLengths(words), CommonLengths(words[::-1])
        start = place.copy()
        inner = np.flatnonzero(place)
        mirrored = len(words) - place[inner]
        start[inner] -= behind(mirrored - period[inner], mirrored)
        # Each run is taken from the first place of the grid in it.
        first = place - start < period
        place, period, start = place[first], period[first], start[first]
        length = place + period + ahead(place, place + period) - start
        long = length >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
        found.append(np.stack([start, length, period], axis=1)[long])
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # The same stretch also turns up under multiples of its smallest period.
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def without_repetition(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words that no run holds after its first period."""
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]


def _find(column: pa.Array) -> pa.Array:
    n_words, sizes, runs, collapsed = [], [0], [np.zeros((0, 3), np.int64)], []
    for texts in text_slices(column):
        for text in texts:
            words = text.split()
            codes: dict[bytes, int] = {}
            own = runs_of(np.array([codes.setdefault(w, len(codes) + 1) for w in words], np.int64))
            n_words.append(len(words))
            sizes.append(len(own))
            runs.append(own)
            collapsed.append(b" ".join(without_repetition(words, own) if len(own) else words).decode())
    parts = np.concatenate(runs)
    structs = pa.StructArray.from_arrays([pa.array(parts[:, i]) for i in range(3)], fields=list(RUN))
    lists = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), structs)
    return pa.StructArray.from_arrays(
        [pa.array(n_words, pa.int64()), lists, pa.array(collapsed, pa.string())], ["n_words", "runs", "collapsed"]
    )


_find.__annotations__ = {"column": pa.Array, "return": pa.Array}


def periodic_runs(text: str | Column = "text") -> Column:
    """A column of ``FOUND``: the number of words of a text, its runs (by start and period; the
    first word is 0), and its words without repetition, joined by one space."""
    return F.arrow_udf(_find, FOUND)(text)


def strongest_run(runs: Column) -> Column:
    """The run with the most repeats, the earliest and then the shortest period if several have as many."""
    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    return F.reduce(
        runs, none,
        lambda best, run: F.when(
            best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run
        ).otherwise(best),
    )


def run_report(docs: DataFrame) -> DataFrame:
    """Per document of (doc_id, text): the number of runs, the strongest one, and digests.

    ``exponent_milli`` is a thousand times the number of repeats, rounded down. The digests
    are SHA-256 of all runs, one ``start,length,period`` a line, and of the collapsed text.
    """
    found = docs.select("doc_id", periodic_runs().alias("found"))
    told = found.select(
        "doc_id", "found.*", strongest_run(F.col("found.runs")).alias("best"),
        F.transform("found.runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
        .alias("lines"),
    )
    return told.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(F.col(f"best.{c}").alias(c) for c in ("start", "length", "period")),
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join("lines", ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
