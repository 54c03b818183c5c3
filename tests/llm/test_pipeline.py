"""The stages of the corpus pipeline on odd rows."""

import random

import numpy as np

import corpus_pipeline
from tillroll.llm import bpe

LONG = "one two three four five six seven eight nine ten eleven twelve"


def test_one_row_of_each_group_stays(documents):
    texts = [LONG, LONG, LONG, "alone", "alone", "another text", "also  alone", "also alone", "also alone"]
    docs = documents(texts, [1, 1, 2, None, None, 3, 5, 5, 3])
    kept = corpus_pipeline.one_of_equal(docs.sparkSession, docs, "")
    wanted = [(None, "alone"), (1, LONG), (3, "another text"), (5, "also  alone")]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(wanted, key=str)
    texts = [LONG, LONG.upper(), LONG, "alone", "ALONE", "another text here"]
    docs = documents(texts, [1, 1, 2, None, None, 2])
    kept = corpus_pipeline.one_of_similar(docs.sparkSession, docs, "").collect()
    assert sorted((r["doc_id"] or 0, r["text"].lower()) for r in kept) == [(0, "alone"), (1, LONG), (2, "another text here")]


def test_texts_in_other_languages_go(spark):
    """Three made-up languages with syllables of their own; one of them is in no label."""
    rng = random.Random(2)
    syllables = {"x": "ba bo ti tu ran", "y": "se sil ko kem lu", "z": "fi fol gu gam pe"}
    word = lambda lang: "".join(rng.choice(syllables[lang].split()) for _ in range(rng.randint(2, 4)))
    rows = [(i, " ".join(word("xyz"[i % 3]) for _ in range(80)), "xyz"[i % 3] if i % 3 < 2 else None) for i in range(240)]
    rows += [(900, "Привет, как дела у вас сегодня", None), (901, "今天天气很好，我们去公园吧", None), (902, "½ ②", None), (903, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert kept == {i for i in range(240) if i % 3 < 2}


def test_whole_run(spark, tmp_path):
    rng = random.Random(4)
    text = lambda: " ".join("".join(rng.choice("aeioubdgklmnrst") for _ in range(rng.randint(2, 8))) for _ in range(60))
    texts = [text() for _ in range(30)]
    texts += [texts[0], texts[1].replace(" ", "  "), f"{text()} anna.schmidt@mail.example.org {text()}", None, ""]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == {*range(33)} - {30} - ({1} if len(texts[31]) > len(texts[1]) else {31})
    words = bpe.Vocabulary(bpe.tokenizer_file()).bytes
    said = b"".join(words[i] for r in packed for i in np.frombuffer(r["ids"], "<u4").tolist() if i != 1)
    assert b"@" in said and b"anna.schmidt" not in said
