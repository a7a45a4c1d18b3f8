"""Removed passages against a plain comparison of all windows."""

import random

import pytest

from cardwatch.llm.repeated_passages import remove_repeats


def expected(rows, window):
    owner = {}
    cut = {i: (text or "").encode().split() for i, text in rows}
    for i, words in cut.items():
        for start in range(len(words) - window + 1):
            key = tuple(words[start : start + window])
            owner[key] = min(i, owner.get(key, i))
    found = {}
    for i, words in cut.items():
        gone = set()
        for start in range(len(words) - window + 1):
            if owner[tuple(words[start : start + window])] < i:
                gone.update(range(start, start + window))
        found[i] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    return found


@pytest.mark.parametrize("window", [1, 3, 8, 50])
def test_windows_of_earlier_documents_go(spark, window):
    rng = random.Random(window)
    word = lambda: f"w{rng.randrange(4000)}"
    passages = [[word() for _ in range(window + extra)] for extra in (-1, 0, 0, 1, 5, 60) if window + extra > 0]
    texts = [None, "", " \n", "a", "A  a\ta", "a a a " * 60, "a " * 200]
    for _ in range(120):
        parts = [[word() for _ in range(rng.randrange(80))] for _ in range(3)]
        parts.insert(1, rng.choice(passages))
        parts.insert(3, rng.choice(passages))
        texts.append(" ".join(w for part in parts for w in part))
    texts += rng.sample(texts, 20) + [texts[50]] * 30 + [t.replace("w7", "v7") for t in rng.sample(texts[40:90], 20)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("text", "doc_id", "'x' as content", "1 as starts")
    found = remove_repeats(spark, frame.repartition(5), window)
    assert found.columns == ["text", "doc_id", "content", "starts", "n_words", "n_removed"]
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found.collect()} == expected(rows, window)


def test_no_documents(spark):
    assert remove_repeats(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0
