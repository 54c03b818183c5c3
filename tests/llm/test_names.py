"""Names of persons and their surrogates."""

import pytest

from tillroll.llm import surrogates


# made up for the test: nobody's names
@pytest.mark.parametrize(
    "text,names",
    [
        ("We met Jennifer Smith.", ["Jennifer Smith"]),
        ("Ask Dr. Weber or Prof. Dr. Ngozi Adeyemi today", ["Weber", "Ngozi", "Adeyemi"]),
        ("John McDonald, Sean O'Brien and Lena Meyer-Landrut", ["John McDonald", "Sean O'Brien", "Lena Meyer-Landrut"]),
        ("Ludwig and Anna Maria von Berg. The end", ["Anna Maria von Berg"]),
        ("Here Robert F. Miller Jr. The end", ["Robert F. Miller"]),
        ("Anna Schmidt came. Later Schmidt left, and Schmidt's dog, not Schmidtchen", ["Anna Schmidt", "Schmidt", "Schmidt"]),
        ("Вчера Ирина Соколова и Фёдор Ёлкин", ["Ирина Соколова", "Фёдор Ёлкин"]),
        ("The New York Times. In May The Hague was Great", []),
    ],
)
def test_names_are_found(text, names):
    assert [text[e.start : e.end] for e in surrogates.find_entities(text)] == names


def test_a_surname_has_one_surrogate_in_all_texts(documents):
    real = surrogates.surrogate("key", "surname", "Schmidt")
    texts = ["Anna Schmidt and Peter Schmidt. Schmidt said", "Frau Schmidt", f"Herr {real}"]
    found = [r["text"] for r in sorted(surrogates.pseudonymise(documents(texts), "key").collect())]
    new = found[1].removeprefix("Frau ")
    assert new not in ("Schmidt", real) and found[0].count(new) == 3
    assert not any(name in text for name in ("Schmidt", real) for text in found)


def test_many_persons_with_one_surname_have_different_names(documents):
    givens = [name for name in surrogates.given_names.FEMALE if name.isascii()][:120]
    found = surrogates.pseudonymise(documents([f"so {name} Weber" for name in givens]), "key").collect()
    assert len({r["text"] for r in found}) == len(givens)


# made up for the test: nobody's names
def test_all_mentions_of_a_person_get_the_same_names():
    text = "Anna Schmidt came. Later Anna left with Peter Weber; Anna and SCHMIDT. Anna Weber: Anna"
    new, _ = surrogates.replace_entities(text, "key")
    one, other = (surrogates.surrogate("key", "name", name).split() for name in ("Anna Schmidt", "Anna Weber"))
    assert new.startswith(f"{' '.join(one)} came. Later {one[0]} left") and new.endswith(f"{' '.join(other)}: {other[0]}")


def test_capitals_and_surnames_first():
    text = "Signed: ANNA SCHMIDT\nWeber, Peter\nIn Paris, Anna said: RED ALERT"
    assert [text[e.start : e.end] for e in surrogates.find_entities(text)][:2] == ["ANNA SCHMIDT", "Weber, Peter"]
    new, _ = surrogates.replace_entities(text, "key")
    given, family = surrogates.surrogate("key", "name", "Peter Weber").split()
    assert f"\n{family}, {given}\nIn Paris, " in new and surrogates.surrogate("key", "name", "Anna Schmidt").upper() in new
