"""Find and collapse periodic runs: stretches of words that repeat themselves at once.

Words are compared through a grammar. Recompression replaces blocks of one symbol, then pairs of
symbols, by new symbols until none occurs twice. Equal stretches get equal symbols but for
their ends, so how far two places agree is read off in one walk up and down the levels.

For every period q the places q, 2q, 3q ... of a text form a grid. A run of three periods holds
at least three of them in a row, so these are the only candidates, and the walks to the right
and to the left of one give the exact ends of its run. All texts of a batch share a grammar;
unique symbols between them stop each walk at the ends of its text.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlake.llm.common import WORD

#: A run has at least this many words, and at least this many periods.
LEAST_WORDS = 24
LEAST_PERIODS = 3
#: Characters of text and grid places that are worked on at once.
CHARACTERS_AT_ONCE = 4_000_000
PLACES_AT_ONCE = 2_000_000
RUN = "struct<start: long, length: long, period: long>"


@dataclass
class Level:
    """One step of the compression: symbols, the group each belongs to, and the groups' starts."""

    symbols: np.ndarray
    group: np.ndarray
    first: np.ndarray
    blocks: bool


def numbered(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Equal numbers for equal pairs of numbers."""
    return pd.factorize(left * (right.max() + 2) + right + 1)[0]


class Grammar:
    """Levels of a text's compression. The text must end in a symbol that occurs only there."""

    def __init__(self, symbols: np.ndarray):
        self.levels: list[Level] = []
        coin = np.random.default_rng(7)
        blocks = True
        while (kinds := int(symbols.max()) + 1) < len(symbols):
            starts = np.ones(len(symbols), bool)
            if blocks:
                starts[1:] = symbols[1:] != symbols[:-1]
            else:
                leads = coin.random(kinds) < 0.5
                starts[1:] = ~(leads[symbols[:-1]] & ~leads[symbols[1:]])
            first = np.append(np.flatnonzero(starts), len(symbols))
            self.levels.append(Level(symbols, np.cumsum(starts) - 1, first, blocks))
            size, head = np.diff(first), symbols[first[:-1]]
            symbols = numbered(head, size if blocks else np.where(size > 1, symbols[first[1:] - 1], -1))
            blocks = not blocks

    def agreement(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How many symbols from ``left`` and from ``right`` on are equal, for different places."""
        a, b = left.copy(), right.copy()
        differ = np.full(len(a), len(self.levels))
        for height, level in enumerate(self.levels):
            going = np.flatnonzero(differ > height)
            x, y = a[going], b[going]
            inside = (level.first[level.group[x]] != x) | (level.first[level.group[y]] != y)
            same = level.symbols[x] == level.symbols[y]
            if level.blocks:
                rest_x, rest_y = level.first[level.group[x] + 1] - x, level.first[level.group[y] + 1] - y
                step, stop = np.minimum(rest_x, rest_y), rest_x != rest_y
            else:
                step, stop = 1, False
            step = np.where(inside & same, step, 0)
            stop = inside & (~same | stop)
            x, y = x + step, y + step
            a[going], b[going] = np.where(stop, x, level.group[x]), np.where(stop, y, level.group[y])
            differ[going[stop]] = height
        for height in range(len(self.levels) - 1, -1, -1):
            level, going = self.levels[height], np.flatnonzero(differ > height)
            x, y = a[going], b[going]
            size = np.minimum(level.first[x + 1] - level.first[x], level.first[y + 1] - level.first[y]) if level.blocks else 1
            x, y = level.first[x], level.first[y]
            step = np.where(level.symbols[x] == level.symbols[y], size, 0)
            a[going], b[going] = x + step, y + step
        return a - left


def grid_places(symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place, period) of the grid places at which a run of that period can stand."""
    most = np.where(sizes >= LEAST_WORDS, sizes // LEAST_PERIODS, 0)
    period = np.arange(most.sum()) - np.repeat(np.cumsum(most) - most, most) + 1
    origin, count = np.repeat(starts, most), (np.repeat(sizes, most) - 1) // period - 1
    ends = np.append(0, np.cumsum(count))
    cuts = np.unique(np.append(np.searchsorted(ends, np.arange(0, ends[-1], PLACES_AT_ONCE)), len(count)))
    for low, high in itertools.pairwise(cuts):
        many, q = count[low:high], np.repeat(period[low:high], count[low:high])
        nth = np.arange(len(q)) - np.repeat(np.cumsum(many) - many, many)
        place = np.repeat(origin[low:high], many) + nth * q
        for ahead in (0, 1):
            fits = symbols[place + ahead] == symbols[place + ahead + q]
            place, q = place[fits], q[fits]
        fits = symbols[place + q] == symbols[place + 2 * q]
        yield place[fits], q[fits]


def runs_of(texts: list[list[str]]) -> list[np.ndarray]:
    """For each text, given as words, its runs as rows of (start, length, period), by start."""
    sizes = np.array([len(words) for words in texts], np.int64)
    starts = np.cumsum(sizes + 1) - sizes
    symbols = np.empty(int(sizes.sum()) + len(texts) + 1, np.int64)
    borders = np.append(starts - 1, len(symbols) - 1)
    inner = np.ones(len(symbols), bool)
    inner[borders] = False
    codes, kinds = pd.factorize(np.array([w for words in texts for w in words], object))
    symbols[inner], symbols[borders] = codes, len(kinds) + np.arange(len(borders))
    found = [np.concatenate(parts) for parts in zip(*grid_places(symbols, starts, sizes), strict=True)]
    if not found or not len(found[0]):
        return [np.empty((0, 3), np.int64)] * len(texts)

    # Only texts with candidates enter the grammar.
    place, period = found
    owner = np.searchsorted(starts, place, "right") - 1
    used = np.zeros(len(texts), bool)
    used[owner] = True
    taken = np.repeat(np.append(used, True), np.append(sizes + 1, 1))
    moved = place - np.cumsum(~taken)[place]
    part = pd.factorize(symbols[taken])[0]
    right = Grammar(part).agreement(moved, moved + period)
    left = Grammar(pd.factorize(part[::-1])[0]).agreement(len(part) - moved, len(part) - moved - period)
    runs = np.column_stack([owner, place - left - starts[owner], left + right + period, period])
    runs = runs[runs[:, 2] >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)]
    runs = runs[np.lexsort(runs.T[::-1])]
    # A multiple of a period gives the same stretch again.
    fresh = np.ones(len(runs), bool)
    fresh[1:] = (runs[1:, :3] != runs[:-1, :3]).any(1)
    runs = runs[fresh]
    return np.split(runs[:, 1:], np.searchsorted(runs[:, 0], np.arange(1, len(texts))))


def collapsed(words: list[str], runs: np.ndarray) -> str:
    """The words without those that repeat a run's first period."""
    if len(runs):
        depth = np.zeros(len(words) + 1, np.int64)
        np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
        np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
    return " ".join(words)


def slices(texts: pd.Series) -> Iterator[list[str]]:
    """The texts in order, in lists of bounded length; NULL is an empty text."""
    part, size = [], 0
    for text in texts:
        part.append(text or "")
        size += len(part[-1])
        if size > CHARACTERS_AT_ONCE:
            yield part
            part, size = [], 0
    if part:
        yield part


def periodic_runs(text: Column) -> Column:
    """struct(runs, strongest, collapsed) of a text.

    ``runs`` are all stretches of words, by start and then period, that repeat with a smallest
    period, last at least 24 words and three periods, and end where the next word breaks the
    period. ``strongest`` is the one with most periods (ties: the first, then the shorter
    period), NULL without any. ``collapsed`` joins by single blanks the words that stay when
    every run keeps its first period only. A NULL or empty text has no runs and collapses to an
    empty one; very long texts are treated like any other.
    """
    split = re.compile(WORD).findall

    @F.pandas_udf(f"struct<runs: array<{RUN}>, strongest: {RUN}, collapsed: string>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for part in slices(batch):
                texts = [split(text) for text in part]
                for words, runs in zip(texts, runs_of(texts), strict=True):
                    named = [{"start": s, "length": n, "period": p} for s, n, p in runs.tolist()]
                    best = max(named, key=lambda r: (Fraction(r["length"], r["period"]), -r["start"], -r["period"]), default=None)
                    rows.append((named, best, collapsed(words, runs)))
            yield pd.DataFrame(rows, columns=["runs", "strongest", "collapsed"], dtype=object)

    return found(text)


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Number of runs, the strongest one, and digests of the runs and the collapsed text, per row."""
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.col("strongest")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        best["start"].alias("start"),
        best["length"].alias("length"),
        best["period"].alias("period"),
        F.floor(best["length"] * 1000 / best["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
