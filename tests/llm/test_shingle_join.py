"""Similar documents against all pairs compared in plain Python."""

import random
from fractions import Fraction

import pytest

from cardwatch.llm.shingle_join import similar_sets


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset()


def expected(rows, width, similarity):
    sets = {i: shingles(text, width) for i, text in rows}
    label = {i: i for i in sets}

    def find(i):
        while label[i] != i:
            i = label[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and sets[j]:
                both = len(sets[i] & sets[j])
                if both >= similarity * (len(sets[i]) + len(sets[j]) - both):
                    a, b = sorted((find(i), find(j)))
                    label[b] = a
    return {i: (len(s), find(i)) for i, s in sets.items()}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**9)}"
    return words


@pytest.mark.parametrize(("width", "similarity"), [(4, "17/20"), (5, "4/5"), (1, "1/2")])
def test_groups_equal_those_of_all_pairs(spark, width, similarity):
    rng = random.Random(width)
    texts = [None, "", " \t\n", "one", "ONE", "one two three", "One two\tthree", "one two three four"]
    for length in (9, 14, 30, 60, 200, 700):
        for _ in range(3):
            base = [f"w{rng.randrange(5000)}" for _ in range(length)]
            texts += [" ".join(base)] * 2
            copies = [edited(rng, base, rng.randrange(0, 2 + length // 25)) for _ in range(12)]
            # copies of copies: linked with their like, not always with the first text
            copies += [edited(rng, c, rng.randrange(0, 2 + length // 60)) for c in copies]
            texts += [" ".join(c[: rng.randrange(length - length // 12, length + 1)]) for c in copies]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as node", "1 as label", "2 as keys")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_sets(spark, frame, width, similarity).collect()}
    assert got == expected(rows, width, Fraction(similarity))


def test_no_documents(spark):
    assert similar_sets(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0
