"""Nothing is cut at a fixed length or number."""

import pytest
from tokenizers import Tokenizer

from tillroll.llm import bpe, chat, language
from tillroll.llm.surrogates import find_entities


def test_long_address_is_found_whole():
    address = "anna.schmidt." + "very." * 20 + "long@mail.example.org"
    (found,) = find_entities(f"Write to {address}, please.")
    assert (found.start, found.end) == (9, 9 + len(address))
    assert not find_entities("a.@example.org @example.org")


def test_numerals_are_no_letters():
    model = language.fit(["the cat sat on the mat and the dog"] * 3 + ["der Hund und die Katze auf der Matte"] * 3, ["en"] * 3 + ["de"] * 3)
    assert model.identify(["½ ² ①", "½ the cat"])[0] == ["und", "en"]


def test_too_many_languages_are_refused(spark):
    docs = spark.createDataFrame([("a text", "x"), ("ein Text", "y"), ("un texte", "z")], "text string, lang string")
    with pytest.raises(ValueError, match="over 2 languages"):
        language.train(docs, most_languages=2)


def test_windows_keep_their_limit_in_every_script(spark):
    said = {1: "the cat sat on the mat " * 9, 2: "猫坐在垫子上，狗在门口。" * 9, 3: "½②🙂 " * 20}
    turns = [(c, t, "user" if t % 2 == 0 else "assistant", text) for c, text in said.items() for t in range(40)]
    windows = chat.chat_windows(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), max_tokens=2048).collect()
    tokenizer = Tokenizer.from_file(bpe.tokenizer_file())
    sizes = [len(tokenizer.encode(w["text"], add_special_tokens=False).ids) for w in windows]
    assert len(windows) > 6 and max(sizes) <= 2048
