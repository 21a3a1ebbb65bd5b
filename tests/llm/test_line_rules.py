import random
import re
from collections import Counter

from pyspark.sql import functions as F

from marketlens.llm.line_rules import judge_lines, without_lines


def figures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


def invented_rows():
    """Made-up texts: random words, repeats, symbols, and one notice under most texts of host h."""
    pick = random.Random(7)
    rows = [(1, "h", None), (2, None, ""), (3, "h", "a\x0bb  c\xa0d\r\n\n#*|"), (4, "h", "x " * 200), (5, None, "é😀 <b>\né😀 <b>")]
    for i in range(60):
        words = pick.choices([f"w{k}" for k in range(30 if i % 3 else 900)], k=pick.randint(40, 160))
        text = "\n".join(" ".join(words[j : j + 9]) for j in range(0, len(words), 9))
        rows.append((100 + i, "h", text + ("\nAll  rights\treserved" if i % 4 == 1 else "\nALL rights reserved " if i % 4 == 3 else "")))
    rows += [(300 + i, "h", "\n".join([f"{i} own words " * 2] + ["All rights reserved"] * 20)) for i in range(3)]
    return rows + rows[7:9]


def test_figures_and_boilerplate(spark, scratch):
    rows = invented_rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, host string, text string, n_words int").repartition(4)
    got = judge_lines(docs, 20, 0.1, 0.3, f"{scratch}/a")
    found = sorted((r[:6] for r in got.collect()), key=str)
    assert found == sorted(((i, *figures(text)) for i, _, text in rows), key=str)
    by_id = {r.doc_id: r for r in got.collect()}
    assert by_id[101].removed_lines == [len(rows[6][2].split("\n")) - 1] and not by_id[102].removed_lines
    assert by_id[300].n_words == 66 and by_id[300].n_words_left == 6 and not by_id[300].kept
    assert not by_id[4].kept and by_id[4].base_failed and not by_id[1].kept
    text = docs.where("doc_id = 101").join(got, "doc_id").select(without_lines(F.col("text"), F.col("removed_lines")))
    assert text.first()[0] == "\n".join(rows[6][2].split("\n")[:-1])
    plan = got._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_licence_line_in_a_small_part_of_a_large_host(spark, scratch):
    """Made-up texts: of 3,000 on one host, 25 end in a licence line and 20 in another line."""
    ends = {i: "Licensed under the MIT License" if i < 25 else "Seen in a few texts" for i in range(45)}
    rows = [(i, "h", " ".join(f"w{i}x{k}" for k in range(60)) + f"\n{ends.get(i, i)}") for i in range(3000)]
    got = judge_lines(spark.createDataFrame(rows, "doc_id long, host string, text string"), work_dir=f"{scratch}/c")
    removed = {r.doc_id: (r.removed_lines, r.n_words - r.n_words_left) for r in got.where("size(removed_lines) > 0").collect()}
    assert removed == {i: ([1], 5) for i in range(25)}


def test_empty_table(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, host string, text string")
    assert judge_lines(docs, work_dir=f"{scratch}/b").count() == 0
