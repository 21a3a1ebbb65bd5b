"""The queries over whole tables, column by column, against plain Python (all rows are made up)."""

import os
import random
import re
from collections import Counter
from hashlib import sha256
from string import ascii_lowercase, ascii_uppercase
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketlens.llm import (
    compression_quality,
    decontamination,
    html_text,
    line_rules,
    ngram_join,
    packing,
    token_store,
    toxicity,
    url_reputation,
)

LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
ITEMS = {"b2": "One two THREE four five six seven eight nine ten eleven", "b10": "short item", "b3": "--", "b4": None}


def texts():
    pick = random.Random(3)
    vocabulary = ["".join(pick.choices(ascii_lowercase, k=pick.randint(2, 8))) for _ in range(300)]
    found = {}
    for i in range(80):
        words = pick.choices(vocabulary, k=pick.randint(1, 120))
        if i % 5 == 0:
            words[len(words) // 2 : len(words) // 2] = ["zorkling", "#%"]
        found[i] = pick.choice([" ", "  "]).join(words) + "\n" + " ".join(words[:9])
    for i in range(80, 100):  # near copies, exact copies and changed case
        words = found[i % 7].split(" ")
        words[i % len(words)] += "x" if i % 3 else ""
        found[i] = " ".join(words).upper() if i % 2 else " ".join(words)
    found |= {100: None, 101: "", 102: " \n\t", 103: "a b", 104: "A  b", 105: "same\nsame\n\nsame", 106: "ü é x" * 50}
    found |= {107: f"x {ITEMS['b2'][4:]} y", 108: f"x.{ITEMS['b2']} y SHORT, item", 109: "one two three four five six seven eight nine"}
    return found


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder, docs = str(tmp_path_factory.mktemp("tables")), texts()
    rows = [(i, text, "en", "web", 0) for i, text in docs.items()]
    frames = {
        "documents": (rows, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, int(i % 4 > 0), int(i % 5 == 0)) for i in range(80)], "doc_id long, quality int, toxic int"),
        "benchmark": (list(ITEMS.items()), "item_id string, text string"),
        "pages": ([
            (1, "http://Example.org/es/1", "<html><body><article><h1>Head</h1><p>One &amp; two\n three.</p></article></body></html>"),
            (2, None, None),
        ], "page_id long, url string, html string"),
    }
    for name, (data, schema) in frames.items():
        spark.createDataFrame(data, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder, docs


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def columns(df, *names):
    return {r.doc_id: tuple(r[n] for n in names) for r in df.collect()}


def test_near_copy_classes(spark, tables):
    folder, docs = tables
    sets = {}
    for i, text in docs.items():
        words = words_of((text or "").translate(LOWER))
        sets[i] = {tuple(words[at : at + 4]) for at in range(max(1, len(words) - 3))} if words else set()
    smallest = {i: i for i in docs}
    for _ in docs:
        for i in docs:
            for j in docs:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                    smallest[i] = smallest[j] = min(smallest[i], smallest[j])
        if all(smallest[smallest[i]] == smallest[i] for i in docs):
            break
    got = columns(ngram_join.near_copy_classes(spark, folder), "n_shingles", "component_id")
    assert got == {i: (len(sets[i]), smallest[i]) for i in docs}
    assert len(set(smallest.values())) < len(docs) - 5


def test_stored_and_packed_tokens(spark, tables):
    folder, docs = tables
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [0], "<u4") for i, t in docs.items()}
    want, start = {}, 0
    for i in sorted(docs):
        want[i] = (start, len(ids[i]), crc32(ids[i].tobytes()))
        start += len(ids[i])
    assert columns(token_store.token_store_digest(spark, folder), "start", "n_tokens", "ids_crc32") == want
    ends, sequences = Counter(), {}
    for r in sorted(packing.packed_documents(spark, folder).collect(), key=lambda r: (r.doc_id, r.start)):
        assert r.start == ends[r.doc_id] and r.doc_tokens == len(ids[r.doc_id])
        ends[r.doc_id] += r.length
        assert r.ids_crc32 == crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert ends == {i: len(x) for i, x in ids.items()}
    assert all(len(s) == 1 and s[0][0] == 0 and s[0][1] in {1 << b for b in range(11)} for s in sequences.values())


@pytest.mark.parametrize("query,label,folds,held,limit", [
    (toxicity.document_toxicity, "toxic", 3, 1, 0.7), (compression_quality.document_quality, "quality", 5, 0, 0.3),
])
def test_scores_do_not_depend_on_held_out_labels(spark, tables, tmp_path, query, label, folds, held, limit):
    folder, docs = tables
    got = columns(query(spark, folder), "held_out", "score", "predicted")
    assert set(got) == set(docs)
    for i, (held_out, score, predicted) in got.items():
        assert held_out == (crc32(str(i).encode()) % folds == held) and 0 <= score <= 1 and predicted == int(score >= limit)
    rows = [(r.doc_id, *(1 - x if got[r.doc_id][0] else x for x in (r.quality, r.toxic)))
            for r in spark.read.parquet(f"{folder}/labels.parquet").orderBy("doc_id").collect()]
    spark.createDataFrame(rows, "doc_id long, quality int, toxic int").repartition(3).write.parquet(f"{tmp_path}/labels.parquet")
    os.symlink(f"{folder}/documents.parquet", f"{tmp_path}/documents.parquet")
    again = columns(query(spark, str(tmp_path)), "score")
    assert all(abs(again[i][0] - got[i][1]) < 1e-9 for i in docs)


def test_benchmark_words(spark, tables):
    folder, docs = tables

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    want = {}
    for i, text in docs.items():
        words, hit, found = split(text), set(), set()
        for item, item_text in ITEMS.items():
            passage = split(item_text)
            n = min(10, len(passage))
            windows = {tuple(passage[at : at + n]) for at in range(len(passage) - n + 1)} if n else set()
            for at in range(len(words) - n + 1):
                if tuple(words[at : at + n]) in windows:
                    hit |= set(range(at, at + n))
                    found.add(item)
        want[i] = (len(words), len(hit), len(found), sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))
    got = columns(decontamination.document_contamination(spark, folder), "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert got == want and want[107][1] == 10 and want[108][2] == 2 and want[109][1] == 0


def test_figures_of_texts(spark, tables):
    folder, docs = tables
    want = {}
    for i, text in docs.items():
        words, lines = words_of(text), (text or "").split("\n")
        windows = [tuple(words[at : at + 3]) for at in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {at + k for at, window in enumerate(windows) if often[window] > 1 for k in range(3)}
        copies = sum(bool(words_of(line)) and line in lines[:at] for at, line in enumerate(lines))
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        want[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), copies, len(repeated), failed)
    found = line_rules.document_line_rules(spark, folder)
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert columns(found, *names) == want
    assert found.where("base_failed AND kept").count() == 0 < found.where("kept").count()


def test_pages(spark, tables):
    folder, _ = tables
    verdicts = url_reputation.page_verdicts(spark, folder).orderBy("page_id").collect()
    assert [(r.page_id, r.host, r.path, r.rule, r.verdict) for r in verdicts] == [
        (1, "example.org", "/es/1", "example.org/es/", "block"), (2, "", "", None, "allow")
    ]
    pages = html_text.page_texts(spark, folder).orderBy("page_id").collect()
    assert [(r.page_id, r.url, r.n_chars) for r in pages] == [(1, "http://Example.org/es/1", len(pages[0].text)), (2, None, 0)]
    assert pages[0].text == "Head One & two three." and pages[1].text == ""
