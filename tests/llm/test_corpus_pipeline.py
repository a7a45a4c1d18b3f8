"""The whole way from documents to sequences, on texts made up for the test."""

import random
from collections import Counter

import corpus_pipeline

SHAPE = "doc_id long, text string, lang string, source string, n_chars long, n_words string, copies int, copy int, score double, words string"


def test_stages_do_their_work_and_keep_further_columns(spark, workdir):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(3000)]

    def text(size):
        return " ".join(rng.choices(words, k=size)) + "."

    passage = " ".join(rng.choices(words, k=80))
    texts = {i: text(120) for i in range(60)}
    texts |= {100: texts[3], 101: texts[3] + " end", 110: f"{text(90)} {passage} {text(90)}", 111: f"{text(90)} {passage} {text(90)}"}
    texts |= {200 + i: "### $$$ " * 60 for i in range(20)} | {300: None, 301: ""}
    rows = [(i, t, "en", "ab"[i % 2], len(t or ""), "own", 7, 8, 0.5, None) for i, t in texts.items()]
    rows.append((None, text(100), None, None, None, "own", 7, 8, 0.5, None))
    docs = spark.createDataFrame(rows, SHAPE)
    docs.write.parquet(f"{workdir}/documents.parquet")
    labels = [(i, int(i < 200)) for i in texts if i < 290]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{workdir}/labels.parquet")

    kept, left = [], docs
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, left, workdir).write.parquet(f"{workdir}/{number}")
        left = spark.read.parquet(f"{workdir}/{number}")
        assert left.columns == docs.columns and left.where("n_words = 'own' and copies = 7 and copy = 8 and score = 0.5").count() == left.count()
        kept.append({r.doc_id: r.text for r in left.collect()})
    good, single, cut, mixed = kept
    assert not set(range(200, 220)) & set(good) and set(range(60)) <= set(good) and None in good
    assert 3 in single and not {100, 101} & set(single) and {110, 111, None} <= set(single)
    assert passage in cut[110] and passage not in cut[111]
    assert set(mixed) <= set(cut)

    found = corpus_pipeline.run(spark, workdir).collect()
    pieces = Counter()
    for r in found:
        pieces[r.doc_id] += r.length
    copies = Counter(r.doc_id for r in left.collect())
    assert set(pieces) == set(copies)
    sizes = {r.doc_id: r.doc_tokens for r in found}
    assert all(pieces[i] == copies[i] * sizes[i] for i in pieces)


def test_no_documents(spark, workdir):
    spark.createDataFrame([], SHAPE).write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{workdir}/labels.parquet")
    assert corpus_pipeline.run(spark, workdir).count() == 0
