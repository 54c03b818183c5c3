"""Replacing personal data by invented data of the same kind.

Each entity gets a surrogate derived from a secret key, so the same entity gets the same
one in every document, written the way the entity was. Surrogates are compared over the
whole corpus: one that two entities share, or that is itself somebody's data, is drawn
again for all but one of them.
"""

from __future__ import annotations

import ipaddress
import re
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import given_names
from tillroll.llm.staging import bound_batches, staged
from tillroll.operators.keys import broadcast_if_small

#: Given names of surrogates by script and gender; surnames are built from syllables.
GIVEN_NAMES = {
    ("latin", "female"): "Anna Maria Emma Laura Julia Sofia Clara Elena Alice Sarah Emily Claire Camille Lucía Carmen Hannah Katharina Ingrid Olivia Charlotte".split(),
    ("latin", "male"): "Peter Thomas John James Robert Michael William David Pierre Julien Antoine Carlos Miguel Javier Stefan Jürgen Wolfgang Henrik Oliver Daniel".split(),
    ("cyrillic", "female"): "Анна Мария Елена Ольга Наталья Ирина Татьяна Светлана Екатерина Юлия".split(),
    ("cyrillic", "male"): "Иван Пётр Сергей Алексей Дмитрий Михаил Николай Андрей Владимир Павел".split(),
}
SYLLABLES = {
    "latin": "ba be bo da de do fa fe ga ha ka ke la le lo ma me mo na ne ra re ro sa se ta te to va wa".split(),
    "cyrillic": "ба бо ва во га го да до за ка ко ла ло ма мо на но па ра ро са со та то".split(),
}
#: Words before a name.
TITLES = frozenset(
    "Mr Mr. Mrs Mrs. Ms Ms. Miss Dr Dr. Prof Prof. Professor Doctor Rev. Sir Lord Lady Herr Herrn Frau Fräulein Monsieur Madame Mme Mlle Señor Señora Señorita Sr. Sra. Don Doña Signor Signora"
    " Господин Госпожа".split()
)
#: What may follow a name and isn't part of it.
SUFFIXES = frozenset("Jr Jr. Sr Sr.".split())
_GENDER = {name: gender for gender, names in (("female", given_names.FEMALE), ("male", given_names.MALE)) for name in names}
_GENDER |= {name: gender for (_, gender), names in GIVEN_NAMES.items() for name in names}

_LETTERS = [chr(c) for c in range(0x500) if chr(c).isalpha()]
_UPPER, _LOWER = "".join(filter(str.isupper, _LETTERS)), "".join(filter(str.islower, _LETTERS))
_PART = rf"[{_UPPER}](?:['’][{_UPPER}])?[{_LOWER}]+(?:[{_UPPER}][{_LOWER}]+)*+"
#: A capitalised word: "Weber", "McDonald", "O'Brien", "Meyer-Landrut".
_CAPITALISED = re.compile(rf"(?<!\w){_PART}(?:-{_PART})*+(?!\w)")
#: Such words, or initials, in a row; small words may stand before a surname.
_TOKEN = rf"(?:{_PART}(?:-{_PART})*+(?!\w)\.?|[{_UPPER}]\.)"
_ROW = re.compile(rf"(?<!\w){_TOKEN}(?:[ \xa0](?:(?:von|van|der|den|de|del|della|di|da|do|dos|du|la|le|zu|zur|bin|ibn|al|el|ter|ten)[ \xa0]){{0,3}}{_TOKEN})++")
_IN_ROW = re.compile(rf"(?<!\S){_TOKEN}")
#: "ANNA WEBER"
_CAPITALS = re.compile(rf"(?<!\w)([{_UPPER}]{{2,}}+) ([{_UPPER}]{{2,}}+(?:-[{_UPPER}]{{2,}}+)*+)(?!\w)")
#: "Weber, Anna" as a line or an entry of its own
_TURNED = re.compile(rf"(?m)(?:^|[:;])[ \t]*({_PART}(?:-{_PART})*+), ({_PART}(?:-{_PART})*+)(?=[ \t\r]*(?:$|;))")
_NUMBER = re.compile(
    r"(?P<phone>(?<![\w.])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\) ?\d{3}-\d{4}|\d{3}-\d{3}-\d{4}"
    r"|0\d{2,4}[ /-]\d{5,8}|[2-9]\d\d(?: [2-9]\d\d |\.[2-9]\d\d\.)\d{4})(?!\w|\.\d))"
    r"|(?P<ip>(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d))"
    r"|(?P<ssn>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))"
    r"|(?P<card>(?<!\w)(?:\d{13,19}|\d{4}([ -])\d{4}\5\d{4}\5\d{4}|3[47]\d\d([ -])\d{6}\6\d{5})(?!\w))"
)
#: Where a number may begin: trying the patterns above only there is several times faster.
_NUMBER_START = re.compile(r"[+(\d](?<!\w.)(?=[\d .()/-]{5})")
#: Bank accounts (IBAN), alone or in groups of four.
_ACCOUNT = re.compile(r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)")
_IPV6 = re.compile(r"(?<![\w:.])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:])")
_DOMAIN = re.compile(r"[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,}")
_SECRET = re.compile(
    r"(?i:\b(?:token|secret|passw(?:or)?d|api[_-]?key|access[_-]?key))[\"']?\s*[:=]\s*[\"']?(?P<value>[^\s\"',;]{8,})"
    r"|\b(?P<known>AKIA[0-9A-Z]{16}|gh[opsu]_\w{36})\b"
    r"|\b(?i:bearer)\s+(?P<bearer>[\w.~+/-]{16,}+=*)"
    r"|-----BEGIN [A-Z ]*PRIVATE KEY-----(?P<pem>(?:\s*[A-Za-z0-9+/=]{16,}+)+(?:\s+[A-Za-z0-9+/=]+(?=\s*-----END))?)"
)
#: Every secret that is found has one of these in it or before it.
_SECRET_HINTS = ("token", "secret", "passw", "key", "akia", "gho_", "ghp_", "ghs_", "ghu_", "bearer")


def _replaceable(text: str) -> int:
    """How many letters and digits a text has."""
    return sum(c.isalpha() or c.isdigit() for c in text)


class Entity(NamedTuple):
    """A stretch of text, its kind, and the value that all its spellings share."""

    start: int
    end: int
    kind: str
    value: str


def _luhn(digits: str) -> int:
    """The checksum that is 0 for valid card numbers."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10


def _account(text: str) -> str:
    """The beginning of ``text``, cut between groups, that is a valid account number; else empty."""
    while text:
        digits = text.replace(" ", "")
        if 15 <= len(digits) < 35 and int("".join(str(int(c, 36)) for c in digits[4:] + digits[:4])) % 97 == 1:
            return text
        text = text.rpartition(" ")[0]
    return ""


def _is_ipv6(text: str) -> bool:
    """Whether it is such an address; names such as "abc::def" in source code aren't."""
    try:
        return bool(ipaddress.IPv6Address(text)) and any(map(str.isdigit, text)) and text.strip(":").count(":") > 1
    except ValueError:
        return False


def _numbers(text: str) -> Iterator[re.Match]:
    """What ``_NUMBER.finditer`` finds."""
    end = 0
    for start in _NUMBER_START.finditer(text):
        if start.start() >= end and (found := _NUMBER.match(text, start.start())):
            end = found.end()
            yield found


def _names(row: re.Match) -> Iterator[Entity]:
    """Names in a row of capitalised words: after a title, or beginning with a given name."""
    words = [(row.start() + m.start(), m[0]) for m in _IN_ROW.finditer(row[0])]
    given = lambda word: word.partition("-")[0] in _GENDER
    initial = lambda word: len(word) == 2 and word[1] == "."
    i = 0
    while i < len(words):
        titled = False
        while i < len(words) and words[i][1] in TITLES:
            i, titled = i + 1, True
        if i == len(words):
            return
        start, first = words[i]
        last = i + 1
        if given(first) and last < len(words):
            while last + 1 < len(words) and (given(words[last][1]) or initial(words[last][1])) and words[last + 1][1] not in SUFFIXES:
                last += 1
            at, family = words[last]
            if not initial(family):
                family = family.rstrip(".")
                yield Entity(start, at + len(family), "name", f"{first} {family}")
            i = last + 1
        elif titled:
            # a given name that isn't known is replaced like a surname
            for at, word in words[i : i + 2]:
                if word in TITLES or word in SUFFIXES:
                    break
                i += 1
                if not initial(word):
                    yield Entity(at, at + len(word.rstrip(".")), "surname", word.rstrip("."))
                    if word[-1] == ".":
                        break
        else:
            i += 1
        if i < len(words) and words[i][1] in SUFFIXES:
            i += 1


def _listed_names(text: str) -> Iterator[Entity]:
    """Names in capitals, and names with the surname first, if the given name is known."""
    for m in _CAPITALS.finditer(text):
        if m[1].capitalize() in _GENDER:
            yield Entity(*m.span(), "name", f"{m[1].capitalize()} {m[2].title()}")
    for m in _TURNED.finditer(text):
        if m[2].partition("-")[0] in _GENDER:
            yield Entity(m.start(1), m.end(), "name", f"{m[2]} {m[1]}")


def _later_mentions(text: str, names: list[Entity]) -> Iterator[Entity]:
    """Surnames and given names of ``names`` wherever they stand in the text.

    A given name alone ("given") means the person of that name who was last named in full,
    and has that person's full name as its value.
    """
    surnames = {name.value.rpartition(" ")[2] for name in names}
    persons = defaultdict(list)
    for name in sorted(names):
        if name.kind == "name":
            persons[name.value.partition(" ")[0]].append(name)
    for m in _CAPITALISED.finditer(text):
        if m[0] in surnames:
            yield Entity(*m.span(), "surname", m[0])
        elif same := persons.get(m[0]):
            yield Entity(*m.span(), "given", same[max(bisect(same, m.span()) - 1, 0)].value)


def find_entities(text: str | None) -> list[Entity]:
    """E-mail and IP addresses, phone, account, card and social security numbers, secrets and names.

    Persons are found by a title or a known given name beside the surname; either name is
    then found everywhere in the text.
    Entities come in order and don't overlap. Card numbers need a right checksum.
    """
    if not text:
        return []
    found, at = [], text.find("@")
    while at >= 0:
        start, domain = at, _DOMAIN.match(text, at + 1)
        while domain and start and (text[start - 1].isalnum() or text[start - 1] in "_.+-"):
            start -= 1
        if domain and start < at and text[at - 1] != ".":
            found.append(Entity(start, domain.end(), "email", text[start : domain.end()].lower()))
        at = text.find("@", at + 1)
    lower = text.lower()
    for m in _SECRET.finditer(text) if any(hint in lower for hint in _SECRET_HINTS) else ():
        group = m.lastgroup
        # a few signs again and again, as in "********", hide a secret or draw a line
        if _replaceable(m[group]) or len(set(m[group])) > 3:
            found.append(Entity(*m.span(group), "secret", m[group]))
    for m in _numbers(text):
        kind, digits = m.lastgroup, re.sub(r"\D", "", m[0])
        fits = {
            "card": len(set(digits)) > 1 and not _luhn(digits),
            "phone": 7 < len(digits) < 16,
            "ip": all(int(x) < 256 for x in m[0].split(".")) if kind == "ip" else False,
            "ssn": True,
        }
        if fits[kind]:
            found.append(Entity(*m.span(), kind, m[0] if kind == "ip" else digits))
    for m in _ACCOUNT.finditer(text):
        if account := _account(m[0]):
            found.append(Entity(m.start(), m.start() + len(account), "account", account.replace(" ", "")))
    if text.count(":") > 1:
        found += [Entity(*m.span(), "ip", m[0].lower()) for m in _IPV6.finditer(text) if _is_ipv6(m[0])]
    if names := [*(name for row in _ROW.finditer(text) for name in _names(row)), *_listed_names(text)]:
        found += names
        found += _later_mentions(text, names)
    found.sort(key=lambda e: (e.start, -e.end))
    kept: list[Entity] = []
    for entity in found:
        if not kept or entity.start >= kept[-1].end:
            kept.append(entity)
    return kept


class _Draw:
    """Choices that depend on the key, the entity and the attempt alone."""

    def __init__(self, key: str, *what):
        self.seed = blake2b("\0".join(map(str, what)).encode(), key=blake2b(key.encode()).digest()).digest()
        self.left, self.round = 0, 0

    def below(self, n: int) -> int:
        if self.left < 1 << 64:
            self.round += 1
            self.left = int.from_bytes(blake2b(self.seed + self.round.to_bytes(8, "big")).digest(), "big")
        self.left, choice = divmod(self.left, n)
        return choice

    def of(self, choices):
        return choices[self.below(len(choices))]

    def like(self, text: str) -> str:
        """Letters and digits replaced by others of their sort; hexadecimal stays so."""
        letters = "abcdef" if re.fullmatch(r"[0-9a-fA-F]+", text) else "abcdefghijklmnopqrstuvwxyz"
        sorts = ((str.isdigit, "0123456789"), (str.isupper, letters.upper()), (str.isalpha, letters))
        return "".join(next((self.of(x) for is_, x in sorts if is_(c)), c) for c in text)


def surrogate(key: str, kind: str, value: str, attempt: int = 0) -> str:
    """The value that stands for an entity's value."""
    draw = _Draw(key, kind, value, attempt)
    if kind == "email":
        local = value.partition("@")[0]
        return f"{draw.like(local)}@{''.join(draw.of(SYLLABLES['latin']) for _ in range(5))}.example.{draw.of(['com', 'net', 'org'])}"
    if kind == "ip" and ":" in value:  # from the range for examples
        return str(ipaddress.IPv6Address((0x20010DB8 << 96) + draw.below(1 << 96)))
    if kind == "account":
        body = draw.like(value[4:])
        return f"{value[:2]}{98 - int(''.join(str(int(c, 36)) for c in f'{body}{value[:2]}00')) % 97:02d}{body}"
    if kind == "ip":  # from the range that no host on the internet has
        return str(ipaddress.IPv4Address((240 << 24) + draw.below((15 << 24) - 1) + 1))
    if kind == "card":
        body = value[0] + "".join(draw.of("0123456789") for _ in value[2:])
        return next(body + d for d in "0123456789" if not _luhn(body + d))
    if kind == "phone":
        country = len(value) - 10 if len(value) > 10 else 0
        if value[0] == "0":  # an area code
            country = 1
        # area codes and what follows them don't begin with 0 or 1
        return value[:country] + "".join(draw.of("23456789" if i in (0, 3) else "0123456789") for i in range(len(value) - country))
    if kind == "ssn":  # numbers that begin with 9 are never issued
        return "9" + "".join(draw.of("0123456789") for _ in value[1:])
    if kind == "secret":
        # punctuation stays, so a value of little else is drawn as letters; further attempts
        # are longer, so there are always choices left
        return draw.like((value if _replaceable(value) >= 8 else "x" * len(value)) + "a" * attempt)
    given, _, family = value.rpartition(" ")
    script = "cyrillic" if re.search("[А-яЁё]", family) else "latin"
    # one surname for all who share it, also where it stands alone; further attempts at a
    # full name have more given names
    surname = _Draw(key, "surname", family, 0 if given else attempt)
    built = "".join(surname.of(SYLLABLES[script]) for _ in range(4 if given else 4 + attempt)).capitalize()
    if not given:
        return built
    names = GIVEN_NAMES[script, _GENDER[given.partition("-")[0]]]
    return " ".join([*(draw.of(names) for _ in range(1 + attempt)), built])


def _written_like(original: str, kind: str, value: str) -> str:
    """A surrogate's value with the punctuation and letter case of the entity it replaces."""
    if kind in ("card", "phone", "ssn", "account"):
        signs = iter(value)
        return re.sub("[0-9A-Z]", lambda _: next(signs), original)
    if kind == "name" and "," in original:
        given, _, family = value.rpartition(" ")
        return f"{family}, {given}"
    return value.upper() if kind in ("email", "name") and original.isupper() else value


@lru_cache(maxsize=10_000)
def _first_surrogate(key: str, kind: str, value: str) -> str:
    return surrogate(key, kind, value)


def replace_entities(text: str | None, key: str, attempts: dict[tuple[str, str], int] | None = None) -> tuple[str | None, list[Entity]]:
    """The text with surrogates, and the entities of the new text."""
    parts, done, length, new = [], 0, 0, []
    for e in find_entities(text):
        kind = "name" if e.kind == "given" else e.kind
        attempt = (attempts or {}).get((kind, e.value), 0)
        value = surrogate(key, kind, e.value, attempt) if attempt else _first_surrogate(key, kind, e.value)
        if e.kind == "given":
            value = value.rpartition(" ")[0]
        surname = e.value.rpartition(" ")[2]
        if e.kind == "name" and (taken := (attempts or {}).get(("surname", surname), 0)):
            value = f"{value.rpartition(' ')[0]} {surrogate(key, 'surname', surname, taken)}"
        written = _written_like(text[e.start : e.end], e.kind, value)
        start = length + e.start - done
        parts += [text[done : e.start], written]
        new.append(Entity(start, start + len(written), e.kind, value))
        done, length = e.end, start + len(written)
    return ("".join([*parts, text[done:]]) if new else text), new


def _compared(entities: list[Entity]) -> set[tuple[str, str]]:
    """Kinds and values that need a surrogate of their own; a name's surname is one too."""
    persons = {e.value for e in entities if e.kind in ("name", "given")}
    others = {(e.kind, e.value) for e in entities if e.kind not in ("name", "given")}
    return others | {("name", person) for person in persons} | {("surname", person.rpartition(" ")[2]) for person in persons}


_ENTITIES = "array<struct<kind:string,value:string>>"


def _redrawn(entities: DataFrame, key: str) -> DataFrame:
    """``kind``, ``value`` and ``attempt`` of the entities whose first surrogate was taken."""

    @F.arrow_udf("string")
    def draw(kinds: pa.Array, values: pa.Array, attempts: pa.Array) -> pa.Array:
        return pa.array([surrogate(key, *x) for x in zip(kinds.to_pylist(), values.to_pylist(), attempts.to_pylist())], pa.string())

    waiting, settled, attempt = entities, None, 0
    real = entities.select("kind", F.col("value").alias("surrogate"))
    while True:
        drawn = staged(waiting.select("kind", "value", F.lit(attempt).alias("attempt")).withColumn("surrogate", draw("kind", "value", "attempt")), "surrogates")
        free = drawn.join(real, ["kind", "surrogate"], "left_anti")
        if settled is not None:
            free = free.join(settled, ["kind", "surrogate"], "left_anti")
        first = free.groupBy("kind", "surrogate").agg(F.min("value").alias("value"), F.min("attempt").alias("attempt"))
        settled = first if settled is None else settled.unionByName(first)
        waiting = staged(drawn.join(first, ["kind", "value"], "left_anti"), "surrogates-taken")
        if waiting.isEmpty():
            return settled.where("attempt > 0").select("kind", "value", "attempt")
        settled, attempt = staged(settled, "surrogates-settled"), attempt + 1


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text``, and a column ``surrogates`` that lists them.

    ``surrogates`` has each one's ``start``, ``end`` (in code points of the new text) and
    ``kind``. Texts without entities, null and empty ones included, stay as they are. All
    other columns and rows stay; only a column named ``surrogates`` is replaced.
    """

    bound_batches()

    @F.arrow_udf(_ENTITIES)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("value", pa.string())]))
        for batch in batches:
            yield pa.array([[{"kind": k, "value": v} for k, v in _compared(find_entities(x.as_py()))] for x in batch], kind)

    text_key = F.xxhash64("text")
    found = docs.select(text_key.alias("text_key"), find("text").alias("found")).where("size(found) > 0")
    found = staged(found.select("text_key", F.explode("found").alias("e")).select("text_key", "e.*").distinct(), "entities")
    redrawn = _redrawn(found.select("kind", "value").distinct(), key)
    again = found.join(redrawn, ["kind", "value"]).groupBy("text_key")
    again = staged(again.agg(F.collect_list(F.struct("kind", "value", "attempt")).alias("again")), "redrawn")

    @F.arrow_udf("struct<text:string,surrogates:array<struct<start:int,end:int,kind:string>>>")
    def replace(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
        def some(texts: pa.Array, others: pa.Array) -> pa.Array:
            attempts = [{(x["kind"], x["value"]): x["attempt"] for x in a or []} for a in others.to_pylist()]
            new = [replace_entities(text.as_py(), key, a) for text, a in zip(texts, attempts)]
            spans = [[{"start": e.start, "end": e.end, "kind": e.kind} for e in s] for _, s in new]
            return pa.StructArray.from_arrays([pa.array([t for t, _ in new], pa.string()), pa.array(spans, kind)], ["text", "surrogates"])

        for texts, others in batches:
            # few texts at a time, so a batch isn't in memory twice
            yield pa.concat_arrays([some(texts[i : i + 500], others[i : i + 500]) for i in range(0, max(1, len(texts)), 500)])

    # renamed, as the documents may have columns of these names
    again = again.select(F.col("text_key").alias("_text_key"), F.col("again").alias("_again"))
    joined = docs.join(broadcast_if_small(again), text_key == F.col("_text_key"), "left")
    new = joined.withColumn("_new", replace("text", "_again"))
    return new.withColumns({"text": F.col("_new.text"), "surrogates": F.col("_new.surrogates")}).drop("_new", "_text_key", "_again")
