import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from marketlens.llm import packing, token_store, tokens

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Texts made up for the tests: odd white space, contractions, marks, scripts and an end marker as plain text.
TEXTS = [
    "Plain words, then more words.",
    "  two  spaces\n\n and \t tabs\r\n",
    "it's we'll 'quoted' don't!",
    "a<|endoftext|> b <|endoftext|>c",
    "naïve Übergröße ça\u00a0va \u2003wide \x1cfile\x1c sep \x85",
    "日本語のテキスト 😀😀 x",
    "***a*** b%%% c|d|e f.g.h",
    " ",
    "\n",
    "",
    None,
    "x" * 5000 + " " + "word " * 3000,
]


@pytest.fixture(scope="module")
def reference():
    plain = Tokenizer.from_file(FILE)
    return lambda text: plain.encode(text or "", add_special_tokens=False).ids


def test_cached_encoding_equals_one_call(reference):
    encoder = tokens.TextEncoder(open(FILE, encoding="utf-8").read())
    signs = "ab'stZé  \n\t.,!|$%9\u00a0\x1c\u2028"
    pick = random.Random(1)
    invented = ["".join(pick.choices(signs, k=pick.randint(1, 40))) for _ in range(3000)]
    for text in TEXTS + invented:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == reference(text), repr(text)


def test_elias_fano_round_trip_and_select():
    pick = random.Random(2)
    for n, top in [(0, 1), (1, 1), (1, 1 << 40), (5, 3), (700, 10), (3000, 10**9), (2000, 2000)]:
        values = sorted(pick.randrange(top) for _ in range(n))
        packed = token_store.EliasFano(token_store.EliasFano.pack(np.array(values, dtype=np.uint64)))
        assert packed.values().tolist() == values
        assert [packed[i] for i in range(0, n, 7)] == values[::7]


def rows(spark, texts, ids=(9, 3, 3, None, -5, 70, 71, 72, 2**40, 8, 6, 5)):
    return spark.createDataFrame(
        [(i, t, "x") for i, t in zip(ids, texts)], "doc_id long, text string, length string"
    ).repartition(3)


def test_store_keeps_every_id_in_order(spark, scratch, reference, monkeypatch):
    token_store.write_token_store(rows(spark, TEXTS), f"{scratch}/store", FILE)
    got = token_store.read_token_store(spark, f"{scratch}/store").orderBy("start").collect()
    order = [r.doc_id for r in got]
    assert order == sorted(order, key=lambda i: (i is not None, i or 0)) and len(order) == len(TEXTS)
    start = 0
    for row in got:
        assert row.start == start
        start += len(row.ids) // 4
    assert sorted(bytes(r.ids) for r in got) == sorted(np.array(reference(t) + [0], "<u4").tobytes() for t in TEXTS)
    empty = spark.createDataFrame([], "doc_id long, text string")
    token_store.write_token_store(empty, f"{scratch}/empty", FILE)
    assert token_store.read_token_store(spark, f"{scratch}/empty").count() == 0


def test_packing_cuts_documents_into_powers_of_two(spark, scratch, reference):
    got = packing.pack(rows(spark, TEXTS, (None, *range(11))), FILE, f"{scratch}/packed", context=64).collect()
    assert len({r.sequence_id for r in got}) == len(got)
    assert all(r.length <= 64 and r.length & (r.length - 1) == 0 and len(r.ids) == 4 * r.length for r in got)
    texts: dict = {}
    for row in sorted(got, key=lambda r: r.start):
        texts.setdefault((row.doc_id, row.doc_tokens), []).append(row)
    for (_, n_tokens), pieces in texts.items():
        assert [p.start for p in pieces] == np.cumsum([0] + [p.length for p in pieces])[:-1].tolist()
        assert sum(p.length for p in pieces) == n_tokens
    whole = [b"".join(bytes(p.ids) for p in pieces) for pieces in texts.values()]
    assert sorted(map(zlib.crc32, whole)) == sorted(
        zlib.crc32(np.array(reference(t) + [0], "<u4").tobytes()) for t in TEXTS
    )


def test_packing_an_empty_table(spark, scratch):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(empty, FILE, f"{scratch}/packed").count() == 0


def test_long_pieces_are_not_remembered():
    """Made-up texts without spaces, whose pieces never come again."""
    with open(FILE) as file:
        encoder = tokens.TextEncoder(file.read())
    text = " ".join(f"文字{i}" * 40 for i in range(50))
    assert encoder.encode(text) == np.array(encoder.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    assert max(map(len, encoder.known), default=0) <= tokens.REMEMBERED_CHARS


def test_packing_hands_over_small_batches():
    texts = [f"Text {i} is made up: " + "word " * 1000 for i in range(2000)]
    batch = pa.RecordBatch.from_pydict({"doc_id": pa.array(range(2000), pa.int64()), "text": texts})
    cut = list(packing._pieces(iter([batch]), open(FILE, encoding="utf-8").read(), 1024, 0))
    assert sum(out.column(3).to_numpy().sum() for out in cut) > 2_000_000
    assert max(out.nbytes for out in cut) < 2_000_000


def test_frequent_pieces_stay_known_when_memory_is_full(reference, monkeypatch):
    """Made-up words of all letters that count as plain, and then more words than are remembered."""
    monkeypatch.setattr(tokens, "REMEMBERED_PIECES", 1000)
    monkeypatch.setattr(tokens, "KEPT_PIECES", 500)
    encoder = tokens.TextEncoder(open(FILE, encoding="utf-8").read())
    letters = [chr(c) for c in [*range(65, 91), *range(97, 123), *range(0xC0, 0x250)] if c not in (0xD7, 0xF7)]
    frequent = "".join(f" {a}{b}" for a, b in zip(letters, reversed(letters[:400])))
    rare = "".join(f"\nW{chr(97 + i % 26)}{letters[i // 26]}x" for i in range(2000))
    for text in (frequent, rare, frequent + rare, frequent):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == reference(text)
        assert " A" + letters[399] in encoder.known
