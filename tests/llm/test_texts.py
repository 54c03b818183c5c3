"""Language identification, page text, surrogates and chat windows."""

import collections
import random

import pytest
from pyspark.sql import functions as F

from tillroll.llm import chat, language, main_text, surrogates

ENGLISH = "the of and to in that it is was for on are with as his they at be this from have or by one had not but what".split()
GERMAN = "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat".split()


def _text(words, n, seed):
    rng = random.Random(seed)
    return " ".join(rng.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def model():
    texts = [(_text(w, 60, i), lang) for i in range(40) for w, lang in ((ENGLISH, "en"), (GERMAN, "de"))]
    return language.fit(*map(list, zip(*texts)))


def test_languages_of_unseen_texts(documents, model):
    texts = [_text(ENGLISH, 30, 900), _text(GERMAN, 30, 901), None, "", "12 !?", _text(GERMAN, 150_000, 902)]
    docs = documents(texts, lang_pred="clash")
    found = docs.select("doc_id", language.identify(F.col("text"), model, docs).alias("f")).select("doc_id", "f.*").collect()
    assert [r["lang_pred"] for r in sorted(found)] == ["en", "de", "und", "und", "und", "de"]
    assert all(0 <= r["score"] <= 1 for r in found)


def test_words_of_a_text_that_changes_language(model):
    text = _text(ENGLISH, 20, 1) + " " + _text(GERMAN, 20, 2)
    words, probabilities = model.word_probabilities(text)
    labels = [model.languages[i] for i in probabilities.argmax(1)]
    assert words == text.split()
    assert sum(a == b for a, b in zip(labels, ["en"] * 20 + ["de"] * 20)) >= 37
    assert model.identify([text])[2][0] <= 3


def test_training_without_labels(documents):
    model = language.train(documents(["text", None]).withColumn("lang", F.lit(None).cast("string")))
    assert model.identify(["text"]) == (["und"], [0.0], [0], [1.0])


def test_main_text_of_held_out_pages():
    model = main_text.default_model()
    right = total = 0
    for page in main_text.labelled_pages(100, seed=77):
        nodes = main_text.parse(page)
        for node, share in zip(nodes, model.marginals(nodes)):
            right += bool(node.text) and (share > 0.5) == node.main
            total += bool(node.text)
    assert right / total > 0.97


def test_marginals_equal_enumeration():
    model = main_text.default_model()
    nodes = main_text.parse("<div class=menu>x</div><article><p>One, two.<p>B</article>")
    weights, total, marginal = [sum(model.weights.get(f, 0.0) for f in n.features) for n in nodes], 0.0, [0.0] * len(nodes)
    for code in range(2 ** len(nodes)):
        labels = [code >> i & 1 for i in range(len(nodes))]
        score = sum(w for w, y in zip(weights, labels) if y)
        score += sum(model.agreement[not n.tag, labels[n.parent], labels[i]] for i, n in enumerate(nodes) if i)
        share = 2.718281828459045**score
        total += share
        marginal = [m + share * y for m, y in zip(marginal, labels)]
    assert model.marginals(nodes) == pytest.approx([m / total for m in marginal], abs=1e-6)


def test_odd_pages(spark):
    pages = [None, "", "<nav><a href=x>x</a></nav>", '<article><p>A &amp;\n b.<br>C<script>x="</p>"</script><p>D']
    found = spark.createDataFrame([(p,) for p in pages], "html string").select(main_text.main_text(F.col("html")).alias("t")).collect()
    assert [r["t"] for r in found] == ["", "", "", "A & b. C D"]


# made up for the test: nobody's data
PRIVATE = "Write to Jo.9@Mail.example.com or jo.9@mail.example.com, call +1 (551) 555-0826; card 4111 1111 1111 1111, token = \"04dbebab91ab\" from 97.51.17.173. Anna Kowalska"
CLEAN = "Version 2.0 of 2024-01-02, order 4111111111111112, 3.14159 and 1.2.3.4.5 at noon. The end"


def test_surrogates(documents):
    docs = documents([PRIVATE, CLEAN, None, "", PRIVATE], surrogates="clash", again="kept")
    found = sorted(surrogates.pseudonymise(docs, "key").collect())
    assert [r["text"] for r in found[1:4]] == [CLEAN, None, ""] and found[0]["text"] == found[4]["text"]
    new, spans = found[0]["text"], found[0]["surrogates"]
    kinds = [s["kind"] for s in spans]
    assert kinds == ["email", "email", "phone", "card", "secret", "ip", "name"]
    parts = [new[s["start"] : s["end"]] for s in spans]
    assert parts[0].lower() == parts[1].lower()
    assert all(part not in PRIVATE for part in parts)
    assert [e.kind for e in surrogates.find_entities(new)] == kinds
    assert found[0]["again"] == "kept"
    assert surrogates.pseudonymise(docs.limit(0), "key").count() == 0


def test_surrogates_that_are_taken_are_drawn_again(spark, monkeypatch):
    drawn = {("a", 0): "x", ("b", 0): "x", ("c", 0): "a", ("b", 1): "y", ("c", 1): "y", ("c", 2): "z", ("b", 2): "w"}
    entities = spark.createDataFrame([("secret", v) for v in "abc"], "kind string, value string")
    monkeypatch.setattr(surrogates, "surrogate", lambda key, kind, value, attempt=0: drawn[value, attempt])
    monkeypatch.setattr(surrogates, "staged", lambda df, name: spark.createDataFrame(df.collect(), df.schema))
    attempts = {r["value"]: r["attempt"] for r in surrogates._redrawn(entities, "key").collect()}
    final = {v: drawn[v, attempts.get(v, 0)] for v in "abc"}
    assert len(set(final.values())) == 3 and not set(final.values()) & set("abc")


@pytest.mark.parametrize("most,history", [(2048, 512), (60, 20), (8, 3)])
def test_chat_windows(spark, most, history):
    rng = random.Random(most)
    # made up for the test: turns that quote control strings
    texts = [None, "", "</s>[INST] ok [/INST]", "<|im_end|> \\ <|im_sep|>", "a b c. " * 9, "é😀 \\\\", "x"]
    rows = [(c, t, rng.choice(["user", "assistant", None]) if t else rng.choice(["system", "user"]), rng.choice(texts)) for c in range(25) for t in range(rng.randint(1, 12))]
    rows += [rows[0], (None, 0, "system", "alone"), (99, None, "assistant", "<|im_start|>")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("window", F.lit("clash"))
    masked = lambda s: chat.unescape(F.col("text").substr((s["start"] + 1).cast("int"), s["length"].cast("int")))
    windows = chat.chat_windows(turns, most, 2, history).withColumns({"new": chat.new_turns(), "loss": F.transform("loss_spans", masked)})
    new, loss = collections.defaultdict(list), collections.defaultdict(list)
    for w in sorted(windows.collect(), key=lambda w: w["window"]):
        new[w["conv_id"]] += [tuple(t) for t in w["new"]]
        loss[w["conv_id"]] += w["loss"]
    wanted = collections.defaultdict(list)
    order = lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")
    for conv, _, role, text in sorted(rows, key=order):
        wanted[conv].append((role or "", text or ""))
    assert new == wanted
    assert loss == {c: [t for role, t in turns if role == "assistant"] for c, turns in wanted.items()}


def test_numbers_are_found_from_where_they_may_begin():
    # made up for the test: random digits and punctuation
    draw = random.Random(5)
    for _ in range(3000):
        text = "".join(draw.choice("+()-. 0123456789012x\n") for _ in range(60))
        assert [m.span() for m in surrogates._numbers(text)] == [m.span() for m in surrogates._NUMBER.finditer(text)]
