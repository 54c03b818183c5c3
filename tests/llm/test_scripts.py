"""Languages that are written without spaces."""

import random

import numpy as np

from tillroll.llm import language

LETTERS = {
    "zh": "的一是不了在人有我他这中大来上国个到说们为子和你地出道也时年得就那要下以生会自着去之过家学对可",
    "ja": "のにはをたがでてとしれさいるなもこかすらりっまよくうけあきせつそだちどめやわんロスイルトンラア",
    "th": "กขคงจชซญดตถทธนบปผพภมยรลวศสหอะาิีึืุูเแโใไ่้๊์ำ",
}


def _text(lang, n, seed):
    rng = random.Random(seed)
    return "".join(rng.choice(LETTERS[lang]) for _ in range(n))


def test_training_on_long_texts_without_spaces():
    texts = [(_text(lang, 6000, i), lang) for i in range(20) for lang in LETTERS]
    model = language.fit(*map(list, zip(*texts)), rounds=5)
    unseen = [_text(lang, n, 99) for lang in LETTERS for n in (20, 300_000)]
    assert model.identify(unseen)[0] == [lang for lang in LETTERS for _ in range(2)]


def test_long_runs_of_letters_are_cut_between_characters():
    text = "a" + _text("zh", 500, 1) + " " + "b" * 64 + " é" + "c" * 200
    words = language._words(np.frombuffer(text.encode(), np.uint8))
    assert "".join(w.decode() for w in words) == text.replace(" ", "")
    assert max(map(len, words)) <= language.LONGEST and b"b" * 64 in words
    assert language._words(np.frombuffer(b" ".join(words), np.uint8)) == words
