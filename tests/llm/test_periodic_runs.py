"""Runs equal those of a plain search over all starts and periods."""

import hashlib
import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlens.llm.periodic_runs import LEAST_PERIODS, LEAST_WORDS, SuffixTree, _text_runs, periodic_runs, run_digests, runs_of


def _plain(words):
    """Every maximal stretch with each period; of those over the same words only the smallest period counts."""
    found = {}
    for q in range(1, len(words) // LEAST_PERIODS + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                if i - start >= max(LEAST_WORDS, LEAST_PERIODS * q):
                    # A multiple of the smallest period gives the same stretch again.
                    found.setdefault((start, i - start), q)
                start = i - q + 1
    return sorted((s, length, q) for (s, length), q in found.items())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=6), st.integers(1, 8)), max_size=6))
def test_equals_plain_search(parts):
    words = [w for part, times in parts for w in part * times]
    if words:
        assert sorted(map(tuple, runs_of(np.array(words)).tolist()), key=lambda r: (r[0], r[2])) == sorted(_plain(words), key=lambda r: (r[0], r[2]))
    texts = [" ".join(map(str, words)), None, "0 0 0", " ".join(map(str, words + words))]
    runs, _ = _text_runs(pa.array(texts, pa.string()))
    for text, got in zip(texts, runs.to_pylist()):
        assert sorted((r["start"], r["length"], r["period"]) for r in got) == _plain((text or "").split())


def test_common_extensions():
    pick = random.Random(5)
    text = [pick.randrange(3) for _ in range(200)]
    tree = SuffixTree(text)
    a, b = (np.array(x) for x in zip(*[(i, j) for i in range(0, 200, 7) for j in range(201) if i != j]))
    want = []
    for i, j in zip(a, b):
        k = 0
        while max(i, j) + k < len(text) and text[i + k] == text[j + k]:
            k += 1
        want.append(k)
    assert tree.common(a, b).tolist() == want
    suffixes = sorted(range(201), key=lambda i: text[i:])
    assert np.argsort(tree.lowest).tolist() == suffixes
    assert np.argsort(tree.highest()).tolist() == sorted(range(201), key=lambda i: [-x for x in text[i:]])


def test_documents(spark):
    """Made-up texts: odd white space, upper case, accents, a long repetition and rows without text or id."""
    long = "start " + "one two\tthree " * 20_000 + "end"
    rows = [(1, "a b c"), (2, "Go go go go go go go"), (3, "\x0bé é\né é é  é "), (4, long), (5, None), (6, ""), (None, "x x x x x x y"), (None, "x x x x x x y"), (7, "u\xa0u " * 6)]
    docs = spark.createDataFrame([(i, t, "z") for i, t in rows], "doc_id long, text string, runs string")
    got = {r.doc_id: r for r in periodic_runs(docs).collect()}
    assert {i: [tuple(run) for run in r.runs] for i, r in got.items()} == {
        1: [], 2: [(1, 6, 1)], 3: [(0, 6, 1)], 4: [(1, 60_000, 3)], 5: [], 6: [], None: [(0, 6, 1)], 7: [(0, 6, 1)],
    }
    assert got[2].collapsed == "Go go" and got[4].collapsed == "start one two three end" and got[None].collapsed == "x y"
    assert got[1].collapsed == "a b c" and got[5].collapsed == got[6].collapsed == ""
    digests = {r.doc_id: r for r in run_digests(docs).collect()}
    assert tuple(digests[4])[1:6] == (1, 1, 60_000, 3, 20_000_000)
    assert digests[2].runs_sha256 == hashlib.sha256(b"1,6,1\n").hexdigest()
    assert tuple(digests[5]) == (5, 0, None, None, None, None, hashlib.sha256(b"").hexdigest(), hashlib.sha256(b"").hexdigest())
    assert periodic_runs(docs).count() == len(rows) and run_digests(docs.limit(0)).count() == 0
