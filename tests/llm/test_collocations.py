"""Phrases against counting every run of words by its text."""

import re
from collections import Counter

import pytest

from vigil.llm.collocations import collocation_report, collocations

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, least=10, longest=3, contained=50, top=2000):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        own = counts.setdefault(lang, Counter())
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            own.update(tuple(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    found = []
    for lang, own in counts.items():
        candidates = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        dropped = {
            p[i : i + n]
            for p, a in candidates.items()
            for n in range(2, len(p))
            for i in range(len(p) - n + 1)
            if 100 * a >= contained * own[p[i : i + n]]
        }
        scored = []
        for p, a in candidates.items():
            if p not in dropped:
                score, k = min((1_000_000 * a * a // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


def documents(spark, rows):
    table = [(i, text, lang, 1, "x") for i, (lang, text) in enumerate(rows)]
    return spark.createDataFrame(table, "doc_id long, text string, lang string, count long, phrase string")


# Made up for the test.
ODD = [
    (None, None), ("en", ""), ("en", " \t "), ("en", "New York, new  york. NEW\tYORK! new york new york"), ("en", "new york " * 30),
    ("und", "new york"), (None, "a b c a b c a b c"), ("de", "é É é É.é É\né É"), ("de", "über uns; über uns, über\xa0uns"), ("", "a a a a a a a"),
    ("en", "new york city is new york city and new york city"), ("fr", ".,;:!?"), ("en", "word" * 3000 + " and more"),
]


@pytest.mark.parametrize("options", [{}, {"least": 2, "longest": 4, "top": 7}, {"least": 3, "contained": 90}])
def test_odd_texts(spark, options):
    named = {"contained_percent" if k == "contained" else k: v for k, v in options.items()}
    found = collocations(documents(spark, ODD * 3), **named)
    assert found.columns == COLUMNS
    assert sorted(map(tuple, found.collect())) == expected(ODD * 3, **options)


def test_phrases_with_equal_fingerprints_are_told_apart(spark, sf0001):
    rows = [(r.lang, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    found = collocations(documents(spark, rows), bits=12)
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_every_document(spark, sf001):
    rows = [(r.lang, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    assert sorted(map(tuple, collocation_report(spark, sf001).collect())) == expected(rows)


def test_empty_table(spark):
    assert collocations(documents(spark, ODD[:1]).limit(0)).count() == 0
