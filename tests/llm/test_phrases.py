"""Phrases against plain counting. All texts are made up for the tests."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskspark.llm import phrases, tables

SCHEMA = "text string, lang string, score string"


def expected(rows, least, most):
    counts, total = Counter(), Counter()
    for text, lang, _ in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 5):
                counts.update((lang or "und", *words[i:i + size]) for i in range(len(words) - size + 1))
    common = {p: n for p, n in counts.items() if n >= least}
    scored = []
    for (lang, *words), a in common.items():
        if len(words) < 2:
            continue
        score, cut = min((2_000_000 * a // (counts[lang, *words[:k]] + counts[lang, *words[k:]]), k) for k in range(1, len(words)))
        longer = [n for (other, *more), n in common.items() if other == lang and len(more) > len(words)
                  and any(more[i:i + len(words)] == words for i in range(len(more)))]
        if not any(100 * n >= 80 * a for n in longer):
            scored.append((lang, -score, -a, " ".join(words).encode(), counts[lang, *words[:cut]], counts[lang, *words[cut:]]))
    ranks = Counter()
    for lang, score, a, phrase, left, right in sorted(scored):
        ranks[lang] += 1
        if ranks[lang] <= most:
            yield lang, ranks[lang], phrase.decode(), -a, left, right, total[lang], -score


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    words = ["The", "the", "of", "a", "river", "Café", "中", "🙂", "stone", "quiet", "x" * 300]
    between = [" "] * 12 + ["  ", "\t", ", ", ".", "\n", "\r\n", "; "]
    texts = ["".join(draw.choice(words[:draw.randint(2, 11)]) + draw.choice(between) for _ in range(draw.randint(0, 60))) for _ in range(150)]
    texts += ["All rights reserved under the stated terms of the license and a thousand more words"] * 12
    texts += ["", None, " \t ", ".,.", "over and over " * 400]
    return [(t, draw.choice(["en", "de", "und", None]), None) for t in texts]


@pytest.mark.parametrize("settings", [{}, {"bits": 8}, {"most": 5}])
def test_phrases_equal_plain_counts(spark, rows, settings):
    found = phrases.collocations(spark.createDataFrame(rows, SCHEMA).repartition(5), least=6, **settings).collect()
    want = list(expected(rows, 6, settings.get("most", 2000)))
    assert len(want) > 10 and sorted(map(tuple, found)) == sorted(want)


def test_long_texts_and_paths_may_be_cut_anywhere(spark, rows, monkeypatch):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(phrases, "PATH_WORDS", 3)
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 50)
    found = phrases.collocations(spark.createDataFrame(rows, SCHEMA), least=6, bits=1 << 10).collect()
    assert sorted(map(tuple, found)) == sorted(expected(rows, 6, 2000))


def test_only_phrases_that_can_be_among_the_best_are_cut(spark, rows, monkeypatch):
    cut, scored = [], phrases._scored
    monkeypatch.setattr(phrases, "_scored", lambda table, common: cut.append(table.count()) or scored(table, common))
    table = spark.createDataFrame(rows, SCHEMA)
    found = phrases.collocations(table, least=6, most=1).collect()
    assert sorted(map(tuple, found)) == sorted(expected(rows, 6, 1))
    assert max(cut) < len(list(expected(rows, 6, 2000))) / 2


def test_scores_are_exact_beyond_64_bits(spark):
    rows = spark.createDataFrame([(9_000_000_000_000_001, 9_000_000_000_000_002, 9_000_000_000_000_003)], "a long, l long, r long")
    assert rows.select(F.expr(phrases.SCORE)).first()[0] == 2_000_000 * 9_000_000_000_000_001 // 18_000_000_000_000_005


def test_no_texts_have_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
