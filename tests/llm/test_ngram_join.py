import random

import numpy as np
import pyarrow as pa
import pytest

from marketlens.llm import ngram_join, shingles


def tuples(text, words):
    found = (text or "").encode().lower().split()
    if not found:
        return set()
    return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))}


def brute_force(rows, words, percent):
    """Smallest linked id and number of links of each row, by comparing all pairs."""
    sets = [tuples(text, words) for _, text in rows]
    label = list(range(len(rows)))
    links = [0] * len(rows)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                links[i] += 1
                links[j] += 1
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    least = {c: min((rows[i][0] for i in range(len(rows)) if label[i] == c and rows[i][0] is not None), default=None) for c in set(label)}
    return sorted(
        (str(rows[i][0]), len(sets[i]), least[label[i]], links[i]) for i in range(len(rows))
    )


def invented_rows(seed):
    """Made-up texts: chains of edited copies, exact copies, a shared passage, short and odd texts."""
    pick = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = pick.choices(vocabulary, k=40)
    texts = [None, "", " \n\t", "one", "ONE", "one two", "a b c d", "A b\vc d", "x\xa0y z", "word " * 50, "word " * 30]
    for _ in range(12):
        text = pick.choices(vocabulary, k=pick.choice([4, 8, 12, 40, 120, 300]))
        for _ in range(pick.randint(1, 9)):
            texts.append(pick.choice([" ", "\n"]).join(text))
            for _ in range(pick.randint(0, 1 + len(text) // 40)):
                text = list(text)
                text[pick.randrange(len(text))] = pick.choice(vocabulary)
    texts += [" ".join(passage + pick.choices(vocabulary, k=pick.choice([3, 10, 30]))) for _ in range(25)]
    base = pick.choices(vocabulary, k=150)
    for _ in range(60):  # copies with between none and a sixth of their words edited
        text = [w if pick.random() > edits else pick.choice(vocabulary) for edits in [pick.random() / 15] for w in base]
        texts.append(" ".join(text))
    ids = pick.sample(range(-50, 5000), len(texts))
    return [(None if i == 20 else ids[i], text) for i, text in enumerate(texts)]


@pytest.mark.parametrize("seed,words,percent,block", [(1, 4, 85, 500_000), (2, 5, 80, 2_000), (3, 1, 60, 700)])
def test_classes_equal_brute_force(spark, scratch, monkeypatch, seed, words, percent, block):
    monkeypatch.setattr(ngram_join, "BLOCK_TOKENS", block)
    rows = invented_rows(seed)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, set_key string").repartition(5)
    got = ngram_join.ngram_classes(docs, words, percent, f"{scratch}/{seed}").collect()
    assert sorted((str(r.doc_id), r.n_shingles, r.component_id, r.n_links) for r in got) == brute_force(rows, words, percent)


def test_empty_table(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert ngram_join.ngram_classes(docs, work_dir=f"{scratch}/none").count() == 0


def test_shared_parts_across_batches():
    pick = random.Random(5)
    rows = sorted((pick.randrange(40), pick.randrange(6)) for _ in range(150))
    runs = {}
    for part, key in rows:
        runs.setdefault(part, set()).add(key)
    want = sorted((p, s, min(keys)) for p, keys in runs.items() if len(keys) > 1 for s in keys)
    for size in (1, 2, 3, 7, 150):
        batches = [
            pa.RecordBatch.from_pydict({"part": np.array([r[0] for r in part]), "set_key": np.array([r[1] for r in part])})
            for part in (rows[i : i + size] for i in range(0, len(rows), size))
        ]
        got = [tuple(r.values()) for b in ngram_join._shared_parts(iter(batches)) for r in b.to_pylist()]
        assert sorted(got) == want


def test_word_hashes_do_not_depend_on_blocks(monkeypatch):
    texts = pa.array([t for _, t in invented_rows(4)] + ["long" * 40 + " end"])
    whole = [s.tolist() for s in shingles.shingle_sets(texts, 3)]
    monkeypatch.setattr(shingles, "BLOCK_BYTES", 16)
    assert [s.tolist() for s in shingles.shingle_sets(texts, 3)] == whole
    assert [len(s) for s in whole] == [len(tuples(t, 3)) for t in texts.to_pylist()]
