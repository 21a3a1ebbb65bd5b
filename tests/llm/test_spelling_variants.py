"""Near words equal those of a comparison of all pairs."""

import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlens.llm.spelling_variants import choose_pivots, near_words, spelling_variants


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected(texts):
    runs = [r for text in texts for r in re.findall("[A-Za-zÀ-ÿ]+", text or "")]
    counts = Counter(r.encode().lower().decode() for r in runs)  # of bytes, only A to Z change
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    forms, near = {}, {w: [o for o in counts if _near(w, o)] for w in counts}
    for word, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        forms[word] = best if best and counts[best] >= 5 * counts[word] else None

    def root(word):
        return root(forms[word]) if forms[word] else word

    return sorted((w, forms[w], root(w), n, len(near[w]), counts.get(forms[w])) for w, n in counts.items())


@given(st.lists(st.tuples(st.integers(0, 20), st.integers(1, 9)), min_size=3, max_size=9, unique_by=lambda x: x[0]))
@settings(deadline=None)
def test_pivots_are_the_lightest_disjoint_pair(prefix):
    prefix.sort()
    pairs = [(a + b, i, j) for i, a in prefix for j, b in prefix if j >= i + 2]
    first, second = choose_pivots(prefix)
    weights = dict(prefix)
    assert second >= first + 2 and weights[first] + weights[second] == min(pairs)[0]


@pytest.mark.parametrize("letters", ["ab", "abcéß", "abcdefghij"])
def test_near_words_equal_all_pairs(spark, letters):
    pick = random.Random(7)
    words = {"".join(pick.choices(letters, k=pick.randint(4, 9))) for _ in range(250)}
    words |= {w[:i] + pick.choice(letters) + w[i + pick.randint(0, 1) :] for w in sorted(words) for i in (0, 3, len(w) - 1)}
    got = near_words(spark.createDataFrame([(w,) for w in sorted(words)], "word string"))
    assert sorted(map(tuple, got.collect())) == sorted((a, b) for a in words for b in words if _near(a, b))


def test_equals_plain_grouping(spark):
    # Made-up spellings: chains of forms, ties, upper case, accents and words too short or too rare.
    times = {"garden": 700, "gardens": 130, "gardenss": 20, "gardns": 5, "GARDEN": 3, "Gaarden": 140, "Étoile": 30, "étoile": 6,
             "colour": 50, "colours": 50, "coloured": 4, "colou": 90, "velvet": 25, "velvex": 5, "velvey": 125, "abcdefg": 9}
    texts = [" ".join(f"{w}{pick}" for w, n in times.items() for _ in range(n // 2)) for pick in ("", ",")]
    texts += ["-".join(w for w, n in times.items() if n % 2), None, "", "1234567 ab"]
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n long, word string")
    got = spelling_variants(docs)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, got.collect())) == _expected(texts)
    assert spelling_variants(docs.limit(0)).count() == 0
