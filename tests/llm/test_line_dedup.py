"""Shared lines are dropped as a plain loop over all documents would drop them."""

import hashlib
import random
from collections import defaultdict

import duckdb

from marketlens.llm.line_dedup import deduplicated_documents, without_shared_lines


def _lower(line: str) -> str:
    return line.encode().strip().lower().decode()  # of bytes, only A to Z change


def _expected(rows, least_chars=20, least_documents=3):
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[_lower(line)].add(doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = []
        for line in lines:
            ids = holders[_lower(line)]
            last = max((i for i in ids if i is not None), default=None)
            if len(_lower(line)) < least_chars or len(ids) < least_documents or doc_id == last:
                kept.append(line)
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


def test_equals_a_plain_loop(spark):
    pick = random.Random(3)
    # Made-up lines: letter case, outer white space, accents and lengths around the limit.
    pool = ["All rights reserved, 2024.", " all RIGHTS reserved, 2024.\t", "É" * 20, "é" * 20, "x" * 19, "x" * 20, "", "  ",
            "\x0bunusual white space here\f", "unusual white space here", " unusual white space here", "One of a kind line."]
    rows = [(i, "\n".join(pick.choices(pool, k=pick.randint(1, 9)))) for i in range(60)]
    rows += [(7, rows[7][1]), (7, "All rights reserved, 2024."), (None, pool[0]), (None, f"{pool[0]}\nrest"), (None, None), (90, ""), (91, None)]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], "doc_id long, text string, h string, at string")
    got = without_shared_lines(docs)
    assert sorted(map(tuple, got.collect()), key=repr) == _expected(rows)
    assert without_shared_lines(docs.limit(0)).count() == 0


def test_very_long_text(spark):
    shared = "a line that is in every one of them\n" * 50_000
    docs = spark.createDataFrame([(i, f"{shared}own {i}") for i in range(3)], "doc_id long, text string")
    got = {r.doc_id: (len(r.text), r.n_dropped) for r in without_shared_lines(docs).collect()}
    assert got == {0: (5, 50_000), 1: (5, 50_000), 2: (len(shared) + 5, 0)}


def test_documents_table(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = duckdb.sql(f"SELECT doc_id, text FROM '{folder}/documents.parquet'").fetchall()
    want = [(i, n, dropped, hashlib.sha256(text.encode()).hexdigest()) for i, text, n, dropped in _expected(rows)]
    got = deduplicated_documents(spark, folder)
    assert got.columns == ["doc_id", "n_lines", "n_dropped", "kept_sha256"]
    assert sorted(map(tuple, got.collect()), key=repr) == want and any(row[2] for row in want)
