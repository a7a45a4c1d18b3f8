"""Packing, archives, mixing, url rules and both text models on small tables made up for the tests."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cardwatch.llm import language_model
from cardwatch.llm.bit_table import bit_table
from cardwatch.llm.language_model import score_texts
from cardwatch.llm.packing import encoder, pack_documents
from cardwatch.llm.quality_ranker import score_quality
from cardwatch.llm.source_mix import mix_sources
from cardwatch.llm.url_filter import judge_urls
from cardwatch.llm.web_archive import read_captures, write_archives

TEXTS = [None, "", " ", "A few words.", "the cat sat on the mat " * 900, "¿Qué? 日本\n\n| x |"] + ["one two three"] * 20


def documents(spark):
    rows = [(i, text, [None, "a", "b"][i % 3]) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_every_token_is_packed_once(spark):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    found, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(documents(spark).coalesce(1), f"{folder}/byte_bpe_50k.tiktoken").collect():
        found[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [i for _, piece in sorted(found[doc_id]) for i in piece] == ids
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048


@pytest.mark.parametrize("words", [(1, 2), (1, 29), (5, 4000)])
def test_sequences_have_little_padding(spark, words):
    rng = np.random.default_rng(1)
    rows = [(i, "the " * int(rng.integers(*words))) for i in range(9000 if words[1] < 100 else 300)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = pack_documents(frame, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken").toPandas()
    filled = found.groupby("sequence_id").length.sum()
    assert filled.max() <= 2048 and (filled < 2048).sum() <= 1


def test_limits_of_instruction_data(spark):
    rows = [(i, "answer " * (i % 300), "question " * (i % 70)) for i in range(800)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, prompt string").coalesce(1)
    vocabulary = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    found = pack_documents(frame, vocabulary, max_segments=8, max_loss_tokens=1000, prompt_column="prompt").toPandas()
    free = found.doc_tokens - found.doc_id % 300 - 1
    found["loss"] = found.length - np.clip(free - found.start, 0, found.length)
    sums = found.groupby("sequence_id").agg({"length": "sum", "loss": "sum", "doc_id": "count"})
    assert sums.length.max() <= 2048 and sums.loss.max() <= 1010 and sums.doc_id.max() <= 8


def test_long_white_space_and_names_of_special_tokens_are_encoded():
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    with open(f"{folder}/byte_bpe_50k.tiktoken", "rb") as file:
        encode = encoder(file.read())
    blanks = [" " * 1_000_000, "\n" * 1_000_000, " \n\t\u3000\x85" * 4_000, "\x1c" * 12_000, "\n" * 12_000 + "\x1f" + " " * 12_000]
    for text in ["a<|endoftext|>b", *blanks, *(f"a b{blank}c  d" for blank in blanks), f"{blanks[2]}'s{blanks[2]}."]:
        assert encode(text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_archives_round_trip(spark, workdir):
    page = "<p>WARC/1.1\r\n\r\n" + "x" * 100
    rows = [(1, "http://a/", page), (2, None, page), (3, "http://b/ c", None), (4, "http://d/", "é"), (5, "http://e/", "é")]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{workdir}/archives")
    captures = {int(r.metadata.fields["page-id"]): r for r in read_captures(spark, f"{workdir}/archives").collect()}
    assert {i: captures[i].response.kind for i in captures} == {1: "response", 2: "revisit", 3: "response", 4: "response", 5: "response"}
    assert captures[2].response.refers_to == captures[1].response.record_id
    assert captures[1].response.payload.decode() == page
    assert captures[3].response.payload == b""
    assert all(r.request.concurrent_to == r.capture_id for r in captures.values())


def test_mix_keeps_to_its_targets(spark):
    rows = [(i, "w " * (1 + i % 50), "abcd"[min(3, i % 9)]) for i in range(2000)]
    found = mix_sources(spark, spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    assert len(found) == 2000 and (found.taken <= 3 * found["size"]).all()
    for target, own in found.groupby("target"):
        assert abs(own.taken.sum() - target) <= 50
    assert abs(found.drop_duplicates("target").target.sum() - found["size"].sum()) < 1e-6 * found["size"].sum()


def test_the_longest_rule_decides(spark):
    urls = ["http://X.example.org/es/1", "http://x.org", "https://a.com/de/x", "https://com/fr/", "x", None, "http://badorg/x"]
    found = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    rules = {r.page_id: r.rule for r in found}
    assert [rules[i] for i in range(7)] == ["example.org/es/", None, "com/de/", "com/fr/", None, None, None]
    assert {r.verdict for r in found} <= {"allow", "block"}


def test_text_models_take_odd_texts(spark):
    frame = documents(spark)
    scored = score_texts(spark, frame, frame).toPandas().set_index("doc_id")
    assert len(scored) == len(TEXTS) and np.isfinite(scored.score).all() and (scored.score <= 0).all()
    assert scored.n_tokens[[0, 1, 3]].tolist() == [1, 1, 4]
    labels = spark.createDataFrame([(4, 0), (6, 1), (7, 1), (8, None)], "doc_id long, quality int")
    rated = score_quality(spark, frame, labels).toPandas().set_index("doc_id")
    assert rated.score.between(0, 1).all() and rated.score[4] < rated.score[6]
    assert score_quality(spark, frame, labels.limit(0)).where("score < 0.3").count() == 0


def test_every_label_counts_for_quality(spark):
    # made up: one bad text among 60,000 labelled ones
    rows = spark.range(60_000).selectExpr("id doc_id", "if(id = 5, '#$%& {{}} <<>>', concat('plain words ', id % 7)) text")
    rated = score_quality(spark, rows, rows.selectExpr("doc_id", "int(doc_id != 5) quality"))
    assert [r.doc_id for r in rated.where("score < 0.3").collect()] == [5]


def test_pairs_of_rare_words_are_learnt(spark):
    # 3,000 made-up words, each always followed by the next
    chains = [(" ".join(f"w{(i + k) % 3000}" for k in range(30)),) for i in range(0, 3000, 10)]
    training = spark.createDataFrame(chains, "text string")
    asked = spark.createDataFrame([(0, "w2000 w2001 w2002"), (1, "w2000 w2500 w1500"), (2, "new w5")], "doc_id long, text string")
    held = score_texts(spark, asked, training).toPandas().set_index("doc_id").sort_index()
    joined = score_texts(spark, asked, training, common_words=100, common_pairs=10).toPandas().set_index("doc_id").sort_index()
    assert held.score[0] > held.score[1] + 4
    assert held.n_known.tolist() == joined.n_known.tolist() == [4, 4, 2]
    assert np.allclose(held.base_score, joined.base_score) and np.allclose(held.score, joined.score, atol=1e-6)


def test_scores_follow_their_formulas(spark):
    rng = np.random.default_rng(5)
    texts = [None, "", "Never seen words"] + [" ".join(f"{'Ww'[k % 2]}{k}" for k in rng.zipf(1.3, 40) % 500) for _ in range(200)]
    rows = [(i, text, i % 3 > 0, "x") for i, text in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, learnt boolean, word string")
    found = score_texts(spark, frame, frame.where("learnt")).toPandas().set_index("doc_id").sort_index()
    told = score_texts(spark, frame, frame.where("learnt"), common_words=50, common_pairs=5, trained_column="learnt")
    told = told.toPandas().set_index("doc_id").sort_index()
    assert np.allclose(found.score, told.score) and np.allclose(found.base_score, told.base_score)

    tokens = [[*(text or "").lower().split(), None] for text in texts]
    counts = Counter(token for own, row in zip(tokens, rows, strict=True) if row[2] for token in own)
    total = counts.total()
    base = [sum(np.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own) for own in tokens]
    assert np.allclose(found.base_score, base) and set(found.train_tokens) == {total}
    assert found.n_known.tolist() == [sum(counts[t] > 0 for t in own) for own in tokens]


def test_steps_without_a_stored_table_limit_their_batches(spark, monkeypatch):
    setting, seen = "spark.sql.execution.arrow.maxBytesPerBatch", []
    before = spark.conf.get(setting)

    def watched(hashes, bits):
        seen.append(spark.conf.get(setting))
        return bit_table(hashes, bits)

    monkeypatch.setattr(language_model, "bit_table", watched)
    frame = documents(spark)
    scored = score_texts(spark, frame, frame)
    assert seen == [str(language_model.BATCH_BYTES)] and spark.conf.get(setting) == before
    # what is left to run later, under the caller's settings, calls no Python
    assert "MapInArrow" not in scored._jdf.queryExecution().executedPlan().toString()


def test_no_texts_to_score(spark):
    frame = documents(spark)
    assert score_texts(spark, frame.limit(0), frame).count() == 0
    assert np.isfinite(score_texts(spark, frame, frame.limit(0)).toPandas().score).all()
