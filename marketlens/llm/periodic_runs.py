"""Stretches of text that repeat a sequence of words several times in a row.

A run is a maximal stretch of words with a smallest period that it holds at least four times. All runs of a
text are found through their Lyndon roots: for both orders of the words, the longest Lyndon word at each place
is extended to both sides as far as its period lasts. How far is the longest common extension of two places,
read in constant time from the suffix tree (Ukkonen) of the words, and to the left from that of their
reversal, as the depth of the lowest common ancestor in an Euler tour.

Trees are built only over stretches in which word triples keep coming back at a short enough distance. Every
run lies whole in such a stretch, and most texts have none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.shingles import mix, text_slices

#: A run has at least so many words, and so many times its period.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Bytes of text handled at a time, unless one text has more.
BLOCK_BYTES = 2_000_000
END = -1


class SuffixTree:
    """The suffix tree of a sequence of numbers from 0 up, built from left to right by Ukkonen's algorithm.

    ``lowest`` and ``highest`` rank the suffixes by the order of the numbers and by its reverse; in both, a
    suffix comes before those that it begins. It takes some 500 bytes for each number while it is built.
    """

    def __init__(self, sequence: list[int]) -> None:
        self.text = [*sequence, END]
        self.start, self.stop = [0], [0]
        self.children: list[dict[int, int] | None] = [{}]
        self._build()
        self.lowest, turns = self._tour(backwards=False)
        # Between two leaves the Euler tour turns at their lowest common ancestor, and nowhere higher.
        self.least = [turns]
        width = 1
        while 2 * width <= len(turns):
            self.least.append(np.minimum(self.least[-1][:-width], self.least[-1][width:]))
            width *= 2

    def _add(self, start: int, stop: int, children: dict[int, int] | None) -> int:
        self.start.append(start)
        self.stop.append(stop)
        self.children.append(children)
        return len(self.start) - 1

    def _build(self) -> None:
        text, start, stop, children, end = self.text, self.start, self.stop, self.children, len(self.text)
        links = {}
        node = edge = length = waiting = 0
        for i, symbol in enumerate(text):
            waiting += 1
            unlinked = 0
            while waiting:
                if not length:
                    edge = i
                below = children[node]
                child = below.get(text[edge])
                if child is None:
                    below[text[edge]] = self._add(i, end, None)
                    if unlinked:
                        links[unlinked] = node
                        unlinked = 0
                else:
                    span = stop[child] - start[child]
                    if length >= span:
                        edge += span
                        length -= span
                        node = child
                        continue
                    cut = start[child] + length
                    if text[cut] == symbol:
                        length += 1
                        if unlinked:
                            links[unlinked] = node
                        break
                    inner = self._add(start[child], cut, {text[cut]: child, symbol: self._add(i, end, None)})
                    below[text[edge]] = inner
                    start[child] = cut
                    if unlinked:
                        links[unlinked] = inner
                    unlinked = inner
                waiting -= 1
                if node:
                    node = links.get(node, 0)
                elif length:
                    length -= 1
                    edge = i - waiting + 1

    def _tour(self, backwards: bool) -> tuple[np.ndarray, np.ndarray]:
        """Ranks of the suffixes in the order in which the tour meets their leaves, and the depth at which it
        turned before each leaf."""
        leaves, turns = [], []
        end = len(self.text)
        ahead = [(0, 0, 0)]
        while ahead:
            node, depth, turn = ahead.pop()
            depth += self.stop[node] - self.start[node]
            below = self.children[node]
            if below is None:
                leaves.append(end - depth)
                turns.append(turn)
                continue
            symbols = sorted(below, reverse=not backwards)
            if backwards and symbols[0] == END:
                symbols.append(symbols.pop(0))
            ahead += [(below[symbol], depth, depth) for symbol in symbols[:-1]]
            ahead.append((below[symbols[-1]], depth, turn))
        ranks = np.empty(end, np.int64)
        ranks[leaves] = np.arange(end)
        return ranks, np.array(turns, np.int32)

    def highest(self) -> np.ndarray:
        return self._tour(backwards=True)[0]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many numbers the suffixes at places ``a`` and ``b`` have in common at their beginning."""
        a, b = self.lowest[a], self.lowest[b]
        first, last = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((last - first).astype(float))[1] - 1
        found = np.empty(len(a), np.int64)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            found[at] = np.minimum(self.least[k][first[at]], self.least[k][last[at] - (1 << int(k))])
        return found


def _lyndon_ends(ranks: np.ndarray) -> np.ndarray:
    """Where the longest Lyndon word at each place ends: at the next smaller suffix."""
    order = ranks.tolist()
    ends = [len(order) - 1] * (len(order) - 1)
    open_places: list[int] = []
    for i, rank in enumerate(order):
        while open_places and order[open_places[-1]] > rank:
            ends[open_places.pop()] = i
        open_places.append(i)
    return np.array(ends, np.int64)


def runs_of(words: np.ndarray) -> np.ndarray:
    """All runs of a sequence of numbers, as rows of start, length and period, sorted by start and period."""
    codes = np.unique(words, return_inverse=True)[1]
    n = len(codes)
    tree = SuffixTree(codes.tolist())
    places = np.tile(np.arange(n), 2)
    ends = np.concatenate([_lyndon_ends(tree.lowest), _lyndon_ends(tree.highest())])
    short = LEAST_PERIODS * (ends - places) <= n
    places, ends = places[short], ends[short]
    ahead = tree.common(places, ends)
    del tree
    before = SuffixTree(codes[::-1].tolist()).common(n - places, n - ends)
    periods = ends - places
    found = np.stack([places - before, periods + ahead + before, periods], axis=1)
    long = found[:, 1] >= np.maximum(LEAST_WORDS, LEAST_PERIODS * periods)
    found = np.unique(found[long], axis=0)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _stretches(words: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int]]:
    """Disjoint stretches that hold all runs of several texts; ``bounds`` are the places where texts begin and end.

    In a run of period q every triple of words but the first q came at most q words before. Periods are taken
    together by powers of two, up to a limit: the stretch of triples that came back within it is long enough,
    and with as many words before it holds the run.
    """
    n = len(words) - 2
    if n < 1:
        return []
    codes = mix(words.astype(np.uint64))
    triples = mix(codes[:-2] + mix(codes[1:-1] + mix(codes[2:])))
    owner = np.searchsorted(bounds, np.arange(n), side="right")
    order = np.lexsort((triples, owner)) if len(bounds) > 2 else np.argsort(triples, kind="stable")
    again = (triples[order[1:]] == triples[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
    back = np.zeros(n, np.int64)
    back[order[1:][again]] = np.diff(order)[again]
    back[bounds[owner] < np.arange(n) + 3] = 0  # a triple over the end of a text
    places = np.flatnonzero(back)
    back = back[places]
    found = []
    limit = 1
    while len(places) >= max(LEAST_WORDS - 3, limit):
        near = places[back <= limit]
        if len(near):
            breaks = np.flatnonzero(np.diff(near) > 1)
            first, last = near[np.r_[0, breaks + 1]], near[np.r_[breaks, len(near) - 1]]
            enough = last - first + 1 >= max(LEAST_WORDS - 3, (LEAST_PERIODS - 1) * (limit // 2) + 1)
            first, last = first[enough], last[enough]
            found.append(np.stack([np.maximum(first - limit, bounds[owner[first] - 1]), last + 3], axis=1))
        limit *= 2
    if not found:
        return []
    found = np.concatenate(found)
    merged: list[tuple[int, int]] = []
    for start, stop in found[np.argsort(found[:, 0], kind="stable")].tolist():
        if merged and start < merged[-1][1]:
            merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
        else:
            merged.append((start, stop))
    return merged


RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _text_runs(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and the text without the repetitions."""
    words = [(text or "").encode().split() for text in texts.to_pylist()]
    bounds = np.cumsum([0, *map(len, words)])
    every = [word for text in words for word in text]
    codes = pa.array(every, pa.binary()).dictionary_encode().indices.to_numpy()
    runs: list[list[dict]] = [[] for _ in words]
    dropped = np.zeros(len(codes) + 1, np.int64)
    for start, stop in _stretches(codes, bounds):
        text = int(np.searchsorted(bounds, start, side="right")) - 1
        for at, length, period in runs_of(codes[start:stop]).tolist():
            dropped[start + at + period] += 1
            dropped[start + at + length] -= 1
            runs[text].append({"start": int(start + at - bounds[text]), "length": length, "period": period})
    kept = np.cumsum(dropped[:-1]) == 0
    left = [
        b" ".join([word for word, keep in zip(text, kept[first:].tolist()) if keep] if found else text).decode()
        for text, first, found in zip(words, bounds.tolist(), runs)
    ]
    return pa.array(runs, RUNS), pa.array(left, pa.string())


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch.column(1), BLOCK_BYTES):
            block = batch.slice(*part)
            runs, collapsed = _text_runs(block.column(1))
            yield pa.RecordBatch.from_arrays([block.column(0), runs, collapsed], ["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The runs of each row of ``docs(doc_id, text)``, and its text without the repetitions.

    Words are what stands between spaces and the characters 9 to 13. Returns ``doc_id``; ``runs``, an array of
    ``start`` (a word's number, from 0), ``length`` and ``period`` sorted by start and period; and
    ``collapsed``, the words joined by spaces, less those that lie in a run behind its first period.

    A missing or empty text has no runs and an empty ``collapsed``. Each row is read by itself, so repeated rows
    and missing ids make no difference. Other columns are ignored; an empty table gives no rows.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(
        _find, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """For each document the number of its runs, the one repeated most often, and digests of runs and rest.

    The run with the most repetitions comes as ``start``, ``length``, ``period`` and ``exponent_milli``, its
    length in thousandths of its period; of several the first counts, then the one with the shortest period.
    """
    rank = F.transform(
        "runs",
        lambda run: F.struct(
            (run["length"] / run["period"]).alias("exponent"), (-run["start"]).alias("a"), (-run["period"]).alias("b"), run.alias("run")
        ),
    )
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    found = periodic_runs(docs).withColumn("most", F.array_max(rank)["run"])
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
