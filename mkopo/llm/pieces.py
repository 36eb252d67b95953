"""SentencePiece BPE encoding by prefix tables, and decoding.

For merge-type vocabularies, the tokens of a prefix are its unique last token
and the tokens of what precedes it.  So one pass over a word stores the last
token of each prefix: among the pieces that an Aho-Corasick automaton finds to
end there, it is the one that forms a compatible pair with the last token
before it.  Two tokens are compatible if merging their joint text gives the
same two tokens.  The ids are then read backwards from the end of the word.

No piece of such a vocabulary has white space after another character, so words
can be encoded one by one and remembered.  The model file is read where the job
starts and reaches the executors as a broadcast of its bytes.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame

from mkopo.llm.documents import small_batches
from mkopo.llm.remember import Remember, UnevenSpaces

#: SentencePiece writes a space as this character
SPACE = "▁"
#: words remembered per Python worker, the longest of them, and pairs of tokens
REMEMBERED, LONGEST, PAIRS = 600_000, 32, 250_000


class PieceCodec:
    """Encodes as the model's own library does, without begin or end ids."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        ordinary = [i for i in range(size) if not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i))]
        self.ids = {self.library.id_to_piece(i): i for i in ordinary}
        if any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece in self.ids):
            raise ValueError("the model has pieces across words or lines")
        self.score = {piece: self.library.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.runs = max(len(piece) for piece in self.ids if not piece.strip(SPACE))
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            # a piece that its own text does not merge into never ends a prefix
            if len(piece) == 1 or (piece.strip(SPACE) and self.merge(piece) == [piece]):
                self.automaton.add_word(piece, (piece, len(piece)))
        self.automaton.make_automaton()
        #: whether two tokens stay as they are when their joint text is merged
        self.compatible = Remember(lambda pair: self.merge("".join(pair)) == [*pair], PAIRS)
        self.words = Remember(self.after_space, REMEMBERED, LONGEST)

    def merge(self, text: str) -> list[str]:
        """The pieces of a short text by merging the best neighbours until none is left."""
        parts = list(text)
        while True:
            best = max(((self.score[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in self.score), default=None)
            if best is None:
                return parts
            i = -best[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def word(self, text: str) -> list[int]:
        """Ids of one word, which may start with one space mark."""
        last = [""] * len(text)  # of the prefix up to and with each character
        compatible = self.compatible
        for end, (piece, size) in self.automaton.iter(text):
            if not last[end]:
                before = last[end - size] if size <= end else ""
                if not before or compatible[before, piece]:
                    last[end] = piece
        ids: list[int] = []
        end = len(text) - 1
        while end >= 0:
            piece = last[end]
            if piece:
                ids.append(self.ids[piece])
                end -= len(piece)
            else:  # a character outside the vocabulary stands for its bytes
                ids.extend([self.bytes[b] for b in reversed(text[end].encode())])
                end -= 1
        return ids[::-1]

    def spaced_word(self, text: str) -> list[int]:
        """Ids of a word with any number of space marks before it."""
        bare = text.lstrip(SPACE)
        spaces = len(text) - len(bare)
        if spaces < 2 and bare:
            return self.word(text)
        ids = self.word(SPACE + bare) if bare else []
        if ids[:1] == [self.ids[SPACE]]:
            ids = ids[1:]
        elif bare:
            spaces -= 1
        # spaces merge last, from the left, into the longest run there is
        full, rest = divmod(spaces, self.runs)
        return [self.ids[SPACE * self.runs]] * full + ([self.ids[SPACE * rest]] if rest else []) + ids

    def line(self, text: str) -> list[int]:
        """Ids of a text in which space marks have taken the place of spaces."""
        words = re.findall(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n", text)
        return list(chain.from_iterable(map(self.spaced_word, words)))

    def after_space(self, text: str) -> bytes:
        """Packed ids of a word and the one space before it, which may share a piece with other spaces."""
        if not text or SPACE in text:
            raise UnevenSpaces
        return array("i", self.word(SPACE + text) if "\n" not in text else self.line(SPACE + text)).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        if not text:
            return np.empty(0, np.int32)
        try:
            return np.frombuffer(b"".join(map(self.words.__getitem__, text.split(" "))), np.int32)
        except UnevenSpaces:
            return np.array(self.line(SPACE + text.replace(" ", SPACE)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist())


@lru_cache(maxsize=1)
def codec(model: bytes) -> PieceCodec:
    """One codec per Python worker."""
    return PieceCodec(model)


def encode_and_decode(docs: DataFrame, model_file: str) -> DataFrame:
    """Return ``doc_id``, ``ids`` (array of int) and ``decoded`` for each row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A null or
    empty text has no ids and decodes to an empty text.  Repeated rows each get
    a row.  ``model_file`` is a SentencePiece model of type BPE with byte
    fallback and without text normalisation, on the machine that starts the job.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = codec(model.value)
        for batch in small_batches(batches):
            ids = [pieces.encode(text) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": ids, "decoded": [pieces.decode(x) for x in ids]})

    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded string")
