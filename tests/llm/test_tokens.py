"""Encoding, decoding and packing against the tokenizers library."""

import collections

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import bpe, packing

# made up for the test: odd white space, control strings, scripts and a very long word
TEXTS = [
    "The cat, it's 12 o'clock!", None, "", " ", "a  b", "a \n b ", "\n ", "x\n  y", "<|endoftext|> a <|endoftext|>",
    "日本語 😀 Ελλάδα", "a" * 3000, "word " * 5000, "\t\tx  y", "The cat, it's 12 o'clock!", "'s't _a_ 1_000",
]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(bpe.tokenizer_file())


def test_ids_and_text_equal_the_library(documents, library):
    docs = documents(TEXTS, back="clash")
    found = docs.select("text", bpe.encode(F.col("text")).alias("ids")).withColumn("back", bpe.decode(F.col("ids"))).collect()
    assert len(found) == len(TEXTS)
    for row in found:
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["ids"] == ids
        assert row["back"] == library.decode(ids, skip_special_tokens=False) == (row["text"] or "")


@pytest.mark.parametrize("size,partitions", [(2048, 1), (64, 5)])
def test_every_id_is_packed_once(documents, library, size, partitions):
    docs = documents(TEXTS).repartition(partitions)
    pieces = packing.pack(docs, size=size, open_windows=3, end_id=1).collect()
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append((p["start"], np.frombuffer(p["ids"], "<u4").tolist(), p["doc_tokens"]))
        by_sequence[p["sequence_id"]].append((p["offset"], p["length"]))
    for doc, text in enumerate(TEXTS):
        wanted = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        found = []
        for start, ids, total in sorted(by_doc[doc]):
            assert start == len(found) and total == len(wanted)
            found += ids
        assert found == wanted
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= size
    assert sum(sum(n for _, n in parts) < size for parts in by_sequence.values()) <= 1


def test_packing_nothing(documents):
    assert packing.pack(documents([]).limit(0)).count() == 0
