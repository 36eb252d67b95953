"""BPE with word ends: encoding by a contiguous rank array, and decoding.

Vocabularies of this kind lower-case the text, drop white space and mark the
last token of each word.  A word starts as one part for each byte.  Next to the
parts lies an array with the merge rank of each neighbouring pair.  The lowest
rank is found by a scan, the boundary between its two parts goes, and only the two
ranks beside it are looked up again.  For short words this beats any heap.
Long words do get a heap, as scans would take quadratic time.

Words are encoded one by one, as no token spans two, and the frequent ones are
remembered.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby

import pandas as pd
import regex
import tokenizers
from pyspark.sql import DataFrame

from mkopo.llm.documents import small_batches
from mkopo.llm.remember import Remember

#: words of more bytes than this are merged with a heap
SHORT = 64
#: words remembered per Python worker, and the longest of them
REMEMBERED, LONGEST = 300_000, 32
#: the rank of a pair that does not merge
NEVER = 1 << 60


def unassigned() -> re.Pattern:
    """Finds characters that Python's character tables do not know, but newer ones may call letters."""
    codes = (c for c in range(0x110000) if unicodedata.category(chr(c)) == "Cn")
    runs = ([c for _, c in run] for _, run in groupby(enumerate(codes), lambda pair: pair[1] - pair[0]))
    return re.compile("[{}]".format("".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in runs)))


class UnknownCharacter(ValueError):
    """A word with a character newer than Python's tables."""


class WordTokenizer:
    """Encodes as the ``tokenizers`` library does, from the JSON of its file."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model = parts["model"]
        steps = [step["type"] for step in (parts["normalizer"] or {}).get("normalizers", [])]
        splits = (parts["pre_tokenizer"] or {}).get("pretokenizers", [])
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or steps != ["NFC", "Replace", "Lowercase"] or [s["type"] for s in splits] != ["Split", "ByteLevel"]:
            raise ValueError("a lower-casing BPE tokenizer with word ends is needed")
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] or t["normalized"] for t in parts["added_tokens"]):
            raise ValueError("added tokens that depend on the text around them are not supported")
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        self.added = {t["content"]: t["id"] for t in parts["added_tokens"]}
        # of several that start at one place, the longest counts
        self.special = re.compile("({})".format("|".join(map(re.escape, sorted(self.added, key=len, reverse=True))))) if self.added else None
        self.split = regex.compile(splits[0]["pattern"]["Regex"]).findall
        self.library, self.unknown = tokenizers.Tokenizer.from_str(definition), unassigned()
        # the file writes printable bytes as themselves and the others as characters from 256 on
        plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = iter(range(256, 512))
        letters = [chr(b if b in plain else next(others)) for b in range(256)]
        self.first = [vocab[letter] for letter in letters]
        self.last = [vocab[letter + end] for letter in letters]
        #: of each pair of tokens that merges: its rank, and the token it becomes
        self.rank: dict[tuple[int, int], int] = {}
        self.joint: list[int] = []
        for rank, (left, right) in enumerate(model["merges"]):
            self.rank[vocab[left], vocab[right]] = rank
            self.joint.append(vocab[left + right])
        names = {i: token for token, i in vocab.items()} | {i: token for token, i in self.added.items()}
        self.names = [names.get(i) for i in range(max(names) + 1)]
        self.words = Remember(self.packed_word, REMEMBERED, LONGEST)

    def word(self, text: str) -> list[int]:
        """Token ids of one word."""
        data = text.encode()
        parts = [self.first[b] for b in data]
        parts[-1] = self.last[data[-1]]
        if len(parts) > SHORT:
            return self.long_word(parts)
        rank = self.rank.get
        ranks = [rank(pair, NEVER) for pair in zip(parts, parts[1:], strict=False)]
        while ranks:
            lowest = min(ranks)
            if lowest == NEVER:
                break
            i = ranks.index(lowest)
            parts[i : i + 2] = [self.joint[lowest]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((parts[i - 1], parts[i]), NEVER)
            if i < len(ranks):
                ranks[i] = rank((parts[i], parts[i + 1]), NEVER)
        return parts

    def long_word(self, parts: list[int]) -> list[int]:
        """The same merges in the same order, by a heap over linked parts."""
        after, before = [*range(1, len(parts)), -1], [*range(-1, len(parts) - 1)]
        heap = [(self.rank[pair], i) for i, pair in enumerate(zip(parts, parts[1:], strict=False)) if pair in self.rank]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            # either part may have merged since
            if parts[i] < 0 or j < 0 or self.rank.get((parts[i], parts[j])) != rank:
                continue
            parts[i], parts[j] = self.joint[rank], -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right >= 0 and (parts[left], parts[right]) in self.rank:
                    heapq.heappush(heap, (self.rank[parts[left], parts[right]], left))
        return [part for part in parts if part >= 0]

    def packed_word(self, text: str) -> bytes:
        if not text.isascii() and self.unknown.search(text):
            raise UnknownCharacter
        return array("I", self.word(text)).tobytes()

    def stretch(self, text: str) -> bytes:
        """Packed ids of a text without added tokens."""
        # each letter is lower-cased by itself, also a sigma at the end of a word
        plain = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        try:
            return b"".join(map(self.words.__getitem__, self.split(plain)))
        except UnknownCharacter:
            # the library's own tables tell what is a letter
            plain = self.library.normalizer.normalize_str(text)
            spans = (span for _, span in self.library.pre_tokenizer.pre_tokenize_str(plain))
            return array("I", chain.from_iterable(self.word(plain[start:end]) for start, end in spans)).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids as little-endian 32-bit numbers."""
        # every second part is an added token
        parts = self.special.split(text) if self.special else [text]
        return b"".join(array("I", [self.added[part]]).tobytes() if i % 2 else self.stretch(part) for i, part in enumerate(parts))

    def decode(self, ids: bytes) -> str:
        """The tokens as the vocabulary writes them, separated by spaces."""
        return " ".join(map(self.names.__getitem__, array("I", ids)))


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per Python worker."""
    return WordTokenizer(definition)


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id``, ``ids`` and ``decoded`` for each row of ``docs``.

    ``ids`` holds the token ids as little-endian 32-bit numbers.  ``docs`` has
    ``doc_id`` and ``text``; other columns are ignored.  A null or empty text has no
    ids and decodes to an empty text.  Repeated rows each get a row.
    ``tokenizer_file`` is a JSON file of the ``tokenizers`` library, on the machine
    that starts the job.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(definition.value)
        for batch in small_batches(batches):
            ids = [tokenizer.encode(text) if text else b"" for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": ids, "decoded": [tokenizer.decode(x) for x in ids]})

    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary, decoded string")
