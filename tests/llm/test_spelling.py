"""Spelling variants, compared with edit distances of all word pairs of invented vocabularies."""

import random
import re
from collections import Counter

import pytest

from tickbars.llm.spelling import spelling_variants, word_counts


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(counts, ratio=2):
    form, near = {}, {}
    for w, n in counts.items():
        others = [v for v in counts if one_edit_apart(w, v)]
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        near[w], form[w] = len(others), best if best is not None and counts[best] >= ratio * n else None

    def root(w):
        return w if form[w] is None else root(form[w])

    return {w: (n, near[w], form[w], form[w] and counts[form[w]], root(w)) for w, n in counts.items()}


@pytest.mark.parametrize("max_blocks", [3, 4_000_000])
def test_variants_match_all_pairs(spark, max_blocks):
    rng = random.Random(3)
    counts = {"".join(rng.choice("abàÿ") for _ in range(rng.randrange(1, 7))): 2 ** rng.randrange(12) for _ in range(500)}
    counts |= {"x" * n: 2 ** n for n in range(8, 20)} | {"q" * 5000: 9, "q" * 5001: 90}
    table = spark.createDataFrame([*counts.items(), (None, 5)], "word string, n long").repartition(5)
    got = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling_variants(table, max_blocks=max_blocks).collect()}
    assert got == brute_force(counts)
    assert got["x" * 8][4] == "x" * 19


def test_word_counts_of_odd_texts(spark):
    texts = ["The the THE Émile émile, naïve×2 _under_score don't", None, "", "日本語abcdeſabcde", "z" * 200_000, "\x00abc\x1fabc"] * 2
    got = {r.word: r.n for r in word_counts(spark.createDataFrame([(t, 1) for t in texts], "text string, n int"), min_length=2).collect()}
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    want = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) > 1)
    assert got == want and "Émile" in got
    empty = spark.createDataFrame([], "text string")
    assert spelling_variants(word_counts(empty)).count() == 0
