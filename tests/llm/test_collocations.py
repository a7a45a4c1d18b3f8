"""Phrase mining against counting every phrase in plain Python, on small texts made up for the test."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from cardwatch.llm import collocations as C

SHAPE = "doc_id long, text string, lang string, phrase string, n int"


def expected(rows, min_count, longest, cover, most):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang if lang is not None else "und"
        plain = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        totals[lang] += 0
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", plain):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, own in counts.items():
        ranked = []
        for phrase, a in own.items():
            if len(phrase) < 2 or a < min_count:
                continue
            k = len(phrase)
            if any(
                100 * n >= cover * a and len(p) > k and any(p[i : i + k] == phrase for i in range(len(p) - k + 1))
                for p, n in own.items()
                if n >= min_count
            ):
                continue
            cuts = [(1000 * a * totals[lang] // (own[phrase[:i]] * own[phrase[i:]]), i) for i in range(1, k)]
            score, i = min(cuts)
            ranked.append((-score, -a, " ".join(phrase).encode(), own[phrase[:i]], own[phrase[i:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:most], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    words = ["New", "York", "new", "è", "the", "of", "ÉTÉ", "a-b", "x", "日本"]
    ends = [" ", " ", " ", " ", "  ", "\t", " \t ", ".", ", ", "\n", "\r\n", "! ?", "\x1c", " "]
    odd = [(None, "en"), ("", None), (" ,. ", "de"), ("one two three four five six " * 300, None), ("same row same row", "en")]
    rows = odd + [("same row same row", "en")] * 12
    for i in range(300):
        size = int(rng.integers(1, 60))
        pairs = zip(rng.choice(words, size, p=rng.dirichlet(np.ones(10))), rng.choice(ends, size), strict=True)
        rows.append(("".join(w + e for w, e in pairs), ["en", "fr", None][i % 3]))
    return rows


@pytest.mark.parametrize(("cover", "shard"), [(100, 6_000_000), (60, 500), (1000, 6_000_000)])
def test_equals_counting_every_phrase(spark, rows, monkeypatch, cover, shard):
    monkeypatch.setattr(C, "SHARD_WORDS", shard)
    frame = spark.createDataFrame([(i, t, g, "", 0) for i, (t, g) in enumerate(rows)], SHAPE)
    found = C.collocations(spark, frame, min_count=12, cover_percent=cover, most=40)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == expected(rows, 12, 5, cover, 40)


def test_only_phrases_frequent_in_all_texts_are_kept(spark, monkeypatch):
    monkeypatch.setattr(C, "SHARD_WORDS", 500)
    texts = spark.range(2000).selectExpr("'en' lang", "concat('the of. a', id, ' b', id) text")
    table = C._frequent(C.Scratch(spark, "phrases"), texts, 100, 5)
    assert np.bitwise_count(table).sum() == 3  # the, of, the of


def test_counts_only_phrases_that_can_rank(spark, monkeypatch):
    rows = [("the of the of", "en")] * 200 + [("the aa bb", "en"), ("aa bb of", "en")] * 6 + [("cc dd", "en")] * 7
    counted, count = [], C.phrase_counts
    monkeypatch.setattr(C, "phrase_counts", lambda *given, **named: counted.append(count(*given, **named)) or counted[-1])
    frame = spark.createDataFrame([(i, t, g, "", 0) for i, (t, g) in enumerate(rows)], SHAPE)
    found = C.collocations(spark, frame, min_count=5, most=2)
    assert sorted(map(tuple, found.collect())) == expected(rows, 5, 5, 100, 2)
    phrases = {row.phrase for part in counted for row in part.where("length > 0").collect()}
    assert phrases == {"aa", "bb", "aa bb", "the aa bb", "aa bb of", "cc", "dd", "cc dd"}


def test_no_rows(spark):
    frame = spark.createDataFrame([], SHAPE)
    assert C.collocations(spark, frame).count() == 0
    assert C.collocations(spark, spark.createDataFrame([(1, None, None, "", 0)], SHAPE)).count() == 0


def test_products_beyond_64_bits(spark):
    # a count times the number of words times 1000 passes 2**63 in large corpora
    row = spark.createDataFrame([(10**9, 10**14, 2 * 10**9, 3 * 10**9)], "a long, total long, l long, r long")
    wide = "cast(1000 * a as decimal(19, 0)) * cast(total as decimal(19, 0)) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))"
    assert row.selectExpr(wide).first()[0] == 1000 * 10**23 // (6 * 10**18)
