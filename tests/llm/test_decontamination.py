import random
import re

import pytest

from marketlens.llm import decontamination


def words_of(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute_force(docs, items, n):
    found = []
    for doc_id, text in docs:
        words, hit, names = words_of(text), set(), set()
        for item_id, passage in items:
            wanted = words_of(passage)
            length = min(n, len(wanted))
            for k in range(len(wanted) - length + 1) if length else ():
                for i in range(len(words) - length + 1):
                    if words[i : i + length] == wanted[k : k + length]:
                        hit |= set(range(i, i + length))
                        names.add("" if item_id is None else str(item_id))
        found.append((doc_id, len(words), len(hit), sorted(names)))
    return sorted(found, key=str)


def invented_rows():
    """Made-up documents of few distinct words, some with parts of the made-up items in them."""
    pick = random.Random(13)
    vocabulary = ["a", "b", "Ça", "d4", "the", "é", "語"]
    items = [(i, " ".join(pick.choices(vocabulary, k=pick.choice([1, 3, 5, 9, 14])))) for i in range(6, 13)]
    items += [(None, "Zed, zed-zed!"), (20, None), (21, " .. "), items[0]]
    docs = [(1, None), (2, ""), (3, "..."), (None, "zed zed zed zed"), (5, "ZED's zed")]
    for i in range(60):
        words = pick.choices(vocabulary, k=pick.randint(0, 60))
        if i % 3:
            words[5:5] = (pick.choice(items)[1] or "").split()[pick.randint(0, 3) :]
        docs.append((100 + i, pick.choice([" ", ", ", "\n"]).join(words)))
    return docs + docs[7:9], items


@pytest.mark.parametrize("segment,chars", [(1_000_000, 20_000_000), (20, 60)])
def test_matches_equal_brute_force(spark, scratch, monkeypatch, segment, chars):
    monkeypatch.setattr(decontamination, "SEGMENT_WORDS", segment)
    monkeypatch.setattr(decontamination, "PASS_CHARS", chars)
    docs, items = invented_rows()
    rows = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, row int").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.contamination(rows, benchmark, words=5, work_dir=f"{scratch}/{segment}").collect()
    assert sorted(map(tuple, got), key=str) == brute_force(docs, items, 5)


def test_proximity_and_empty_tables(spark, scratch):
    docs = spark.createDataFrame([(1, "x one two and three four y"), (2, "four three two one")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "one two three four")], "item_id long, text string")
    exact = decontamination.contamination(docs, items, 4, 0, f"{scratch}/exact").where("n_hit > 0")
    near = decontamination.contamination(docs, items, 4, 1, f"{scratch}/near").where("n_hit > 0")
    assert exact.count() == 0 and [r.doc_id for r in near.collect()] == [1]
    assert decontamination.contamination(docs.limit(0), items, work_dir=f"{scratch}/none").count() == 0
    assert decontamination.contamination(docs, items.limit(0), work_dir=f"{scratch}/free").where("n_hit = 0").count() == 2
