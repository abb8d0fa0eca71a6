"""Spelling variants against a comparison of every word with every other."""

from __future__ import annotations

import random

import pytest

from refinery.llm import spelling


def one_letter_apart(a, b):
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(short, long, strict=True)) == 1
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


@pytest.mark.parametrize("block_words", [4096, 3])
def test_variants_equal_brute_force(spark, monkeypatch, block_words):
    monkeypatch.setattr(spelling, "_BLOCK_WORDS", block_words)
    rng = random.Random(3)
    words = {"aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "ÿéaaaaa", "éaaaaa", "ab", "abc"}
    words |= {"".join(rng.choice("ab") for _ in range(rng.randrange(5, 9))) for _ in range(120)}
    counts = {word: rng.choice([2, 3, 3, 30, 35, 400, 5000]) for word in sorted(words)}
    rows = [*counts.items(), (None, 5), ("missing", None)]
    found = spelling.spelling_variants(spark.createDataFrame([(w, n, "x") for w, n in rows], "word string, n long, near string")).collect()
    near = {a: [b for b in counts if one_letter_apart(a, b)] for a in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best and counts[best] >= 10 * counts[word] else None
    assert len(found) == len(counts)
    for row in found:
        root = row.word
        while forms[root]:
            root = forms[root]
        form = forms[row.word]
        assert (row.form, row.root, row.n, row.n_near, row.form_n) == (form, root, counts[row.word], len(near[row.word]), form and counts[form])


def test_words_are_whole_latin_runs(spark):
    texts = [None, "", "LETTERS letters, Éclairs éclairs ÉCLAIRS", "1letters2 short кириллица", "lettersжletters", "once-only " + "z" * 100_000, "z" * 100_000]
    found = spelling.word_counts(spark.createDataFrame([(text, 1) for text in texts], "text string, n long")).collect()
    assert {r.word: r.n for r in found} == {"letters": 5, "Éclairs": 2, "z" * 100_000: 2}


def test_an_empty_table_has_no_variants(spark):
    words = spelling.word_counts(spark.createDataFrame([], "text string"))
    assert spelling.spelling_variants(words).count() == 0
