"""Word BPE ids and texts against the tokenizers library."""

import os
from array import array

import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from mkopo.llm.word_bpe import WordTokenizer, encode_and_decode

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def both():
    with open(FILE, encoding="utf-8") as file:
        return tokenizers.Tokenizer.from_file(FILE), WordTokenizer(file.read())


ODD = [
    "ΟΔΥΣΣΕΥΣ İstanbul ǅ ß ﬁ",
    "é ạ̈ ́",
    "end<|endoftext|>start <|startoftext|><|endoftext| >",
    "don't WE'LL 'S 1234 ½ ²",
    "a\x1cb\x85c d　e​f\x00",
    "漢字かな交じり文" * 50,
    "ab" * 5000,
    "x" * 64 + " " + "x" * 65,
    "new letters \U000107bb Ƛ࢏",
    " \n\t ",
]


@pytest.mark.parametrize("text", ODD)
def test_odd_texts(both, text):
    compare(both, text)


@settings(max_examples=300, deadline=None)
@given(st.text())
def test_any_text(both, text):
    compare(both, text)


def compare(both, text):
    library, own = both
    expected = library.encode(text, add_special_tokens=False).ids
    ids = own.encode(text)
    assert list(array("I", ids)) == expected
    assert own.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_short_and_long_words_merge_alike(both):
    own = both[1]
    for word in ("internationalisation", "aaaaaaaaaaaaaaaa", "thethethethe", "mississippi"):
        data = word.encode()
        assert own.word(word) == own.long_word([*(own.first[b] for b in data[:-1]), own.last[data[-1]]])


def test_table_with_nulls_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, None, 5), (1, "", 5), (None, "hello", 5), (None, "hello", 5)], "doc_id long, text string, ids int")
    rows = [(r.doc_id, bytes(r.ids), r.decoded) for r in encode_and_decode(docs, FILE).collect()]
    assert rows[:2] == [(1, b"", "")] * 2
    assert rows[2] == rows[3] and rows[2][2] == "hello</w>"
    assert encode_and_decode(docs.limit(0), FILE).collect() == []
