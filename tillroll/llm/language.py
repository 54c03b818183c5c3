"""Language identification with a linear-chain conditional random field over words.

Hashed features of a word (the word itself, its beginnings, endings and letter
trigrams) score each language, learned transitions score a change of language between
neighbours, and the forward-backward algorithm gives every word's probability of each
language. A text's language is the one with the largest share of its words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.staging import bound_batches

#: Most labelled texts of one language, and words of one text, that a model is fitted on.
TEXTS_PER_LANGUAGE, WORDS_PER_TEXT = 150, 150
BUCKETS = 1 << 16
#: Words of one chain. Longer texts are labelled chain by chain.
CHAIN = 128
#: Bytes of text whose features are computed at once.
BLOCK = 1 << 19
#: Longer runs of letters, as in scripts without spaces, are cut into words of about PIECE bytes.
LONGEST, PIECE = 64, 48
UNKNOWN = "und"
#: A text is hardly in one of the model's languages if it has a smaller share of familiar letter
#: trigrams than this, compared with the languages' own texts.
FAMILIAR = 0.8
_TRIGRAM_BITS = 20

_MAYBE_LETTER = re.compile(r"[^\W\d_]")
_P = 0x9E3779B97F4A7C15 | 1
_PRIME = np.uint64(_P)


def has_letter(text: str) -> bool:
    """Whether a text has a letter; numerals such as ``½`` or ``②`` are none."""
    return any(m[0].isalpha() for m in _MAYBE_LETTER.finditer(text))


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0, base ** 1, ... modulo 2 ** 64."""
    return np.cumprod(np.r_[np.uint64(1), np.full(n, np.uint64(base), np.uint64)], dtype=np.uint64)


_UP, _DOWN = _powers(_P, BLOCK + 8), _powers(pow(_P, -1, 1 << 64), BLOCK + 8)
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = True


def _bucket(code: np.ndarray, kind: int) -> np.ndarray:
    mixed = (code + np.uint64(kind)) * np.uint64(0xD6E8FEB86659FD93)
    return ((mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(48)).astype(np.int32)


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of lower-cased UTF-8 bytes start and end.

    A word is a run of letters; all characters beyond ASCII count as letters here. Runs of
    more than LONGEST bytes are cut between characters.
    """
    inside = np.r_[False, _IN_WORD[data], False]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    size = ends - starts
    pieces = np.where(size > LONGEST, -(-size // PIECE), 1)
    if pieces.sum() == len(pieces):
        return starts, ends
    place = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begins = np.repeat(starts, pieces) + PIECE * place
    for _ in range(3):
        begins -= (place > 0) & (data[begins] & 0xC0 == 0x80)
    last = np.cumsum(pieces) - 1
    stops = np.r_[begins[1:], 0]
    stops[last] = ends
    return begins, stops


def word_features(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of lower-cased UTF-8 bytes: starts, feature buckets of each word, trigram buckets, each one's word."""
    starts, ends = word_bounds(data)
    inside = _IN_WORD[data]
    codes = data.astype(np.uint64) + np.uint64(1)
    hashes = np.r_[np.uint64(0), np.cumsum(codes * _UP[: len(codes)], dtype=np.uint64)]
    part = lambda a, b: (hashes[b] - hashes[a]) * _DOWN[a]
    features = [_bucket(part(starts, ends), 1)]
    for n in (1, 2, 3, 4):
        features.append(_bucket(part(starts, np.minimum(starts + n, ends)), 1 + n))
        features.append(_bucket(part(np.maximum(ends - n, starts), ends), 5 + n))
    begun = np.zeros(len(data), bool)
    begun[starts] = True
    word = np.cumsum(begun) - 1
    middle = np.flatnonzero(inside[:-2] & inside[1:-1] & inside[2:]) if len(data) > 2 else np.zeros(0, int)
    trigrams = _bucket(codes[middle] | codes[middle + 1] << np.uint64(9) | codes[middle + 2] << np.uint64(18), 10)
    return starts, np.stack(features, 1), trigrams, word[middle]


def _trigrams(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the byte trigrams within words, and a number of _TRIGRAM_BITS bits for each."""
    inside, code = _IN_WORD[data], data.astype(np.uint32)
    at = np.flatnonzero(inside[:-2] & inside[1:-1] & inside[2:]) if len(data) > 2 else np.zeros(0, int)
    code = code[at] | code[at + 1] << np.uint32(8) | code[at + 2] << np.uint32(16)
    return at, (code * np.uint32(2654435769)) >> np.uint32(32 - _TRIGRAM_BITS)


def _emissions(weights: np.ndarray, features: np.ndarray, trigrams: np.ndarray, of: np.ndarray) -> np.ndarray:
    scores = weights[features[:, 0]]
    for column in features.T[1:]:
        scores = scores + weights[column]
    sums = np.concatenate([np.zeros((1, weights.shape[1])), np.cumsum(weights[trigrams], 0, dtype=np.float64)])
    first = np.searchsorted(of, np.arange(len(features) + 1))
    return scores + sums[first[1:]] - sums[first[:-1]]


def marginals(scores: np.ndarray, there: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains: (chain, word, language) scores to probabilities.

    ``there`` marks the words of each chain; they come before the padding. Also returns
    the expected number of changes from each language to each other.
    """
    chains, length, k = scores.shape
    local = np.exp(np.clip(scores - scores.max(2, keepdims=True), -60, 0)) + 1e-30
    local[~there] = 1
    step = np.exp(transitions - transitions.max())
    ahead, back = np.empty_like(local), np.empty_like(local)
    now = local[:, 0] / local[:, 0].sum(1, keepdims=True)
    ahead[:, 0], back[:, -1] = now, 1
    for t in range(1, length):
        now = (now @ step) * local[:, t]
        now /= now.sum(1, keepdims=True)
        ahead[:, t] = now
    later = back[:, -1]
    for t in range(length - 2, -1, -1):
        # padding says nothing about the words before it
        later = np.where(there[:, t + 1, None], (later * local[:, t + 1]) @ step.T, 1)
        later /= later.sum(1, keepdims=True)
        back[:, t] = later
    both = ahead * back
    both /= both.sum(2, keepdims=True)
    before, after = ahead[:, :-1], (local * back)[:, 1:]
    weight = there[:, 1:] / ((before @ step) * after).sum(2)
    return both, step * np.einsum("cti,ctj->ij", before * weight[..., None], after)


@dataclass
class LanguageModel:
    """Feature weights (bucket, language) and transition scores between languages."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    #: which letter trigrams the training texts have, and their share in a new text of these languages
    seen: np.ndarray = field(default_factory=lambda: np.zeros(1 << _TRIGRAM_BITS, bool))
    usual: float = 0.0

    def word_probabilities(self, text: str) -> tuple[list[str], np.ndarray]:
        """The words of a text in lower case, and each one's probability of every language."""
        data = np.frombuffer(text.lower().encode(), np.uint8)
        found = [data[a:b] for a, b in _blocks(data)]
        words, rows = [], []
        for block in found:
            words += [w.decode("utf-8", "replace") for w in _words(block)]
            rows.append(self._label(block, np.zeros(1, int)))
        return words, np.concatenate([r[1] for r in rows]) if rows else np.zeros((0, len(self.languages)))

    def _label(self, data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's text (by where the texts begin in ``data``) and probabilities."""
        starts, *features = word_features(data)
        scores = _emissions(self.weights, *features)
        text = np.searchsorted(begins, starts, "right") - 1
        if not len(text):
            return text, scores
        place = np.arange(len(text)) - np.searchsorted(text, text)
        chain = np.cumsum(place % CHAIN == 0) - 1
        padded = np.zeros((chain[-1] + 1, min(CHAIN, place.max() + 1), scores.shape[1]))
        there = np.zeros(padded.shape[:2], bool)
        padded[chain, place % CHAIN], there[chain, place % CHAIN] = scores, True
        return text, marginals(padded, there, self.transitions)[0][chain, place % CHAIN]

    def identify(self, texts: list[str | None]) -> tuple[list[str], list[float], list[int], list[float]]:
        """Language, its share of the words, changes of language, and share of familiar trigrams, for each text."""
        n, k = len(texts), len(self.languages)
        sums, switches, trigrams = np.zeros((n, k)), np.zeros(n, int), np.zeros((2, n))
        group: list[tuple[int, np.ndarray]] = []
        held = 0

        def label() -> None:
            lengths = [len(x) + 1 for _, x in group]
            data = np.frombuffer(b" ".join([*(x.tobytes() for _, x in group), b""]), np.uint8)
            begins, owners = np.cumsum([0, *lengths[:-1]]), np.array([i for i, _ in group])
            at, found = _trigrams(data)
            of = owners[np.searchsorted(begins, at, "right") - 1]
            trigrams[:] += np.bincount(of, minlength=n), np.bincount(of, self.seen[found], n)
            text, found = self._label(data, begins)
            rows = owners[text]
            for j in range(k):
                sums[:, j] += np.bincount(rows, found[:, j], n)
            best = found.argmax(1)
            changed = (best[1:] != best[:-1]) & (rows[1:] == rows[:-1])
            switches[:] += np.bincount(rows[1:][changed], minlength=n)

        for i, text in enumerate(texts):
            if not k or not text or not has_letter(text):
                continue
            data = np.frombuffer(text.lower().encode(), np.uint8)
            for a, b in _blocks(data):
                if group and held + b - a + 1 > BLOCK:
                    label()
                    group, held = [], 0
                group.append((i, data[a:b]))
                held += b - a + 1
        if group:
            label()
        total, best = sums.sum(1), sums.argmax(1) if k else np.zeros(n, int)
        known = total > 0
        return (
            [self.languages[j] if there else UNKNOWN for j, there in zip(best, known)],
            [min(1.0, sums[i, j] / total[i]) if known[i] else 0.0 for i, j in enumerate(best)],
            switches.tolist(),
            np.where(trigrams[1] < self.usual * trigrams[0], trigrams[1] / np.maximum(self.usual * trigrams[0], 1e-9), 1.0).tolist(),
        )


def _words(data: np.ndarray) -> list[bytes]:
    raw = data.tobytes()
    return [raw[a:b] for a, b in zip(*(x.tolist() for x in word_bounds(data)))]


def _blocks(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pieces of at most BLOCK - 1 bytes, cut between words where there is a place to cut."""
    begin = 0
    while len(data) - begin >= BLOCK:
        window = data[begin : begin + BLOCK - 1]
        gaps = np.flatnonzero(~_IN_WORD[window[-4096:]])
        end = begin + len(window) - (4096 - int(gaps[-1]) if len(gaps) else 0)
        yield begin, max(end, begin + 1)
        begin = max(end, begin + 1)
    if begin < len(data):
        yield begin, len(data)


def fit(texts: list[str], labels: list[str], rounds: int = 30, seed: int = 7) -> LanguageModel:
    """Fits the random field by gradient ascent on the texts' words.

    Half of the chains stay as they are; the others join spans of 5 to 40 words from
    several texts, which teaches the model how text changes between languages.
    """
    languages = sorted(set(labels))
    k, rng = len(languages), np.random.default_rng(seed)
    pieces, golds = [], []
    for text, label in zip(texts, labels):
        words = _words(np.frombuffer(text.lower().encode(), np.uint8))
        begin = int(rng.integers(max(1, len(words) - WORDS_PER_TEXT)))
        if words := words[begin : begin + WORDS_PER_TEXT]:
            pieces.append(words)
            golds.append(languages.index(label))
    if not pieces:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros((0, 0)))
    order = rng.permutation(len(pieces))
    spans: list[tuple[list[bytes], int]] = []
    for i in order[len(order) // 2 :]:
        begin = 0
        while begin < len(pieces[i]):
            end = begin + int(rng.integers(5, 41))
            spans.append((pieces[i][begin:end], golds[i]))
            begin = end
    mixed = [spans[i] for i in rng.permutation(len(spans))]
    whole = [(pieces[i], golds[i]) for i in order[: len(order) // 2]]
    words = [w for part, _ in whole + mixed for w in part]
    gold = np.concatenate([np.full(len(part), g) for part, g in whole + mixed])
    # texts that stay whole begin a chain each; the mixed spans form one long text
    begins = np.r_[np.cumsum([0, *(len(p) for p, _ in whole)])].astype(int)
    text = np.searchsorted(begins, np.arange(len(words)), "right") - 1
    place = np.arange(len(words)) - np.searchsorted(text, text)
    chain, at = np.cumsum(place % CHAIN == 0) - 1, place % CHAIN
    parts, most = [], BLOCK // (LONGEST + 1)
    for i in range(0, len(words), most):
        parts.append(word_features(np.frombuffer(b" ".join(words[i : i + most]) + b" ", np.uint8))[1:] + (i,))
    features = np.concatenate([p[0] for p in parts])
    trigrams, of = np.concatenate([p[1] for p in parts]), np.concatenate([p[2] + p[3] for p in parts])
    there = np.zeros((chain[-1] + 1, CHAIN), bool)
    there[chain, at] = True
    weights, transitions = np.zeros((BUCKETS, k)), np.zeros((k, k))
    same = (chain[1:] == chain[:-1]).nonzero()[0]
    changes = np.zeros((k, k))
    np.add.at(changes, (gold[same], gold[same + 1]), 1)
    seen, seen_changes = np.full((BUCKETS, k), 1e-8), np.full((k, k), 1e-8)
    for _ in range(rounds):
        scores = np.zeros((*there.shape, k))
        scores[chain, at] = _emissions(weights, features, trigrams, of)
        likely, expected = marginals(scores, there, transitions)
        miss = -likely[chain, at]
        miss[np.arange(len(gold)), gold] += 1
        slope = np.empty_like(weights)
        for j in range(k):
            slope[:, j] = np.bincount(trigrams, miss[of, j], BUCKETS)
            for column in features.T:
                slope[:, j] += np.bincount(column, miss[:, j], BUCKETS)
        slope -= 0.5 * weights
        seen += slope**2
        weights += 0.3 * slope / np.sqrt(seen)
        slope = changes - expected - 0.5 * transitions
        seen_changes += slope**2
        transitions += 0.3 * slope / np.sqrt(seen_changes)
    model = LanguageModel(languages, weights.astype(np.float32), transitions)
    halves = [
        np.concatenate([_trigrams(np.frombuffer(b" ".join(pieces[i]), np.uint8))[1] for i in half] or [np.zeros(0, np.uint32)])
        for half in (order[: len(order) // 2], order[len(order) // 2 :])
    ]
    model.seen[halves[0]] = True
    model.usual = float(model.seen[halves[1]].mean()) if len(halves[1]) else 0.0
    model.seen[halves[1]] = True
    return model


def train(labelled: DataFrame, most_languages: int = 1000) -> LanguageModel:
    """Fits a model on ``text``, ``lang`` rows; rows with a null in either are passed over.

    The rows come from a random sample of at most about TEXTS_PER_LANGUAGE texts of each
    language. Without labelled rows the model knows no language. The model grows with the
    number of languages; more than ``most_languages`` raise an error.
    """
    rows = labelled.where("text is not null and lang is not null and text rlike '\\\\p{L}'").select("text", "lang")
    counts = rows.groupBy("lang").count().limit(most_languages + 1).collect()
    if len(counts) > most_languages:
        raise ValueError(f"over {most_languages} languages are labelled; raise most_languages if they are real")
    if not counts:
        return fit([], [])
    shares = {r["lang"]: min(1.0, TEXTS_PER_LANGUAGE / r["count"]) for r in counts}
    # of a very long text, a stretch of words is enough
    begin = F.floor(F.rand(3) * F.greatest(F.length("text") - 20 * WORDS_PER_TEXT, F.lit(1))) + 1
    stretch = F.col("text").substr(begin.cast("int"), F.lit(40 * WORDS_PER_TEXT))
    sample = rows.sampleBy("lang", shares, seed=11).select(stretch.alias("text"), "lang")
    found = sorted(tuple(r) for r in sample.limit(2 * TEXTS_PER_LANGUAGE * len(counts)).collect())
    return fit([t for t, _ in found], [label for _, label in found])


def identify(text: Column, model: LanguageModel, df: DataFrame) -> Column:
    """Struct of ``lang_pred``, ``score`` (0 to 1), ``switches`` and ``familiar`` for every whole text.

    A text that is null or has no letter gets ``und`` and 0. ``switches`` counts the
    places where the most likely language changes from one word to the next. ``familiar`` is 1
    if the text has as many letter trigrams of the training texts as these share with each
    other, and less if it has fewer; below FAMILIAR it is probably in another language.
    """
    bound_batches()
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred:string,score:double,switches:long,familiar:double>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            # few texts at a time, so a batch isn't in memory twice
            parts = [shared.value.identify(batch[i : i + 500].to_pylist()) for i in range(0, len(batch), 500)]
            names, scores, switches, familiar = ([x for part in parts for x in part[i]] for i in range(4))
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(switches, pa.int64()), pa.array(familiar, pa.float64())],
                ["lang_pred", "score", "switches", "familiar"],
            )

    return found(text)
