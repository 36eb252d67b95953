"""Packing tokenised documents into fixed windows with little padding.

Each document is cut into whole windows and a remainder.  The remainders'
lengths form a histogram of at most ``window`` counts, whatever the number of
documents.  Combinations of up to three lengths that fill a window exactly are
enumerated; non-negative least squares finds how often to use each so that
together they reproduce the histogram.  The repeats are rounded down, and what
is left of the counts is packed greedily, longest first.

The resulting plan says how often to repeat which lengths.  A document's rank
among the pieces of its length then gives its place, by look-up.
"""

from __future__ import annotations

import json
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mkopo.llm.remember import Remember, UnevenSpaces
from mkopo.operators.ranking import rank_rows
from mkopo.session import materialize

#: how byte-level BPE splits a text into words before merging
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: words remembered per Python worker
REMEMBERED = 500_000

#: three-length combinations enumerated for each longest length
TRIPLES = 64

Plan = list[tuple[tuple[int, ...], int]]


class ByteTokenizer:
    """Token ids of a byte-level BPE vocabulary, packed as little-endian 32-bit numbers.

    Words after single spaces are encoded one by one, as no token crosses such a
    space, and the frequent ones are remembered.  ``definition`` is the JSON of a ``tokenizers``
    file.  Where a text has the content of an added token, such as ``<|endoftext|>``, it
    gets that token's id, and the stretches around it are encoded on their own.
    """

    def __init__(self, definition: str):
        parts = json.loads(definition)
        if parts["model"]["type"] != "BPE" or parts["pre_tokenizer"]["type"] != "ByteLevel" or parts["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError("a byte-level BPE tokenizer without a prefix space is needed")
        # the file writes printable bytes as themselves and the others as characters from 256 on
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in parts["added_tokens"]):
            raise ValueError("added tokens that depend on the text around them are not supported")
        special = {t["content"]: array("I", [t["id"]]).tobytes() for t in parts["added_tokens"]}
        # of several that start at one place, the longest counts
        self.added, self.special = special, re.compile(f"({'|'.join(map(re.escape, sorted(special, key=len, reverse=True)))})") if special else None
        ranks = {bytes(byte[c] for c in token): i for token, i in parts["model"]["vocab"].items() if token not in special}
        self.library = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.words = Remember(self.word, REMEMBERED)

    def stretch(self, text: str) -> bytes:
        return array("I", self.library.encode_ordinary(text)).tobytes()

    def word(self, text: str) -> bytes:
        """The ids of a word after a space; that space may share a token with white space after it."""
        if not text or text[0].isspace():
            raise UnevenSpaces
        return self.stretch(f" {text}")

    def encode(self, text: str) -> bytes:
        if not self.special or not self.special.search(text):
            return self.ordinary(text)
        # every second part is an added token
        parts = self.special.split(text)
        return b"".join(self.added[part] if i % 2 else self.ordinary(part) for i, part in enumerate(parts))

    def ordinary(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        try:
            return self.stretch(first) + b"".join(map(self.words.__getitem__, rest))
        except UnevenSpaces:
            return self.stretch(text)


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> ByteTokenizer:
    """One tokenizer per Python worker."""
    return ByteTokenizer(definition)


def cut_documents(docs: DataFrame, tokenizer_file: str, window: int = 1024, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Tokenise each text, add ``end_id`` and cut it into windows and a remainder.

    Returns a row per piece: ``doc_id``, ``start``, ``length``, ``ids_crc32``
    (of the ids as little-endian 32-bit numbers), ``doc_tokens``, and the
    ``ids`` themselves if asked for.  A null or empty text is ``end_id`` alone.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(definition.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = (tokenizer.encode(text) if text else b"") + end
                for start in range(0, len(ids), 4 * window):
                    piece = ids[start : start + 4 * window]
                    rows.append((doc_id, start // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, *([np.frombuffer(piece, "<i4")] if with_ids else ())))
            yield pd.DataFrame(rows, columns=names)

    end = np.array([end_id], "<u4").tobytes()
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", *(["ids"] if with_ids else [])]
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInPandas(cut, schema)


def combinations(lengths: np.ndarray, window: int) -> list[tuple[int, ...]]:
    """Pairs, and for each longest length up to ``TRIPLES`` triples, of lengths that sum to the window."""
    have = set(lengths.tolist())
    found = [(window - a, a) for a in sorted(have) if 2 * a <= window and window - a in have]
    for a in sorted(have):
        rest = window - a
        pairs = [(a, b, rest - b) for b in range((rest + 1) // 2, min(a, rest - 1) + 1) if b in have and rest - b in have]
        found += pairs[:: max(1, len(pairs) // TRIPLES)][:TRIPLES]
    return found


def solve_repeats(patterns: list[tuple[int, ...]], counts: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Non-negative least squares by accelerated projected gradients: repeats that reproduce the counts."""
    slots = np.array([(*p, *[len(counts)] * (3 - len(p))) for p in patterns])
    goal = np.append(counts, 0).astype(float)
    real = slots < len(counts)
    # the largest row sum times the largest column sum bounds the gradient's slope
    slope = 9 * np.bincount(slots[real], minlength=1).max()
    x = ahead = np.zeros(len(patterns))
    pace = 1.0
    for _ in range(rounds):
        made = np.bincount(slots.ravel(), np.repeat(ahead, 3), len(counts) + 1)
        short = goal - made
        short[-1] = 0
        following = np.maximum(0, ahead + short[slots].sum(1) / slope)
        faster = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead = np.maximum(0, following + (pace - 1) / faster * (following - x))
        x, pace = following, faster
    return x


def plan_windows(counts: dict[int, int], window: int) -> Plan:
    """How often to put which lengths together; uses every piece exactly once."""
    left = np.zeros(window + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan: Plan = [((window,), int(left[window]))] if left[window] else []
    left[window] = 0
    patterns = combinations(np.flatnonzero(left), window)
    if patterns:
        repeats = solve_repeats(patterns, left)
        for i in np.argsort(-repeats, kind="stable"):
            lengths, uses = np.unique(patterns[i], return_counts=True)
            times = int(min(np.floor(repeats[i]), (left[lengths] // uses).min()))
            if times:
                left[lengths] -= uses * times
                plan.append((patterns[i], times))
    while left.any():
        free, chosen, rest = left.copy(), [], window
        while (fits := np.flatnonzero(free[: rest + 1])).size:
            length = int(fits[-1])
            chosen.append(length)
            free[length] -= 1
            rest -= length
        lengths, uses = np.unique(chosen, return_counts=True)
        times = int((left[lengths] // uses).min())
        left[lengths] -= uses * times
        plan.append((tuple(chosen), times))
    return plan


def _places(plan: Plan) -> tuple[np.ndarray, ...]:
    """For each slot of the plan, sorted by length and first rank: its length, first rank, first sequence, offset."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            rows.append((length, used.get(length, 0), sequence, offset))
            used[length] = used.get(length, 0) + times
            offset += length
        sequence += times
    rows.sort()
    return tuple(np.array(column, np.int64) for column in zip(*rows, strict=True)) if rows else (np.empty(0, np.int64),) * 4


def pack(pieces: DataFrame, window: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``window`` tokens.

    ``pieces`` has ``doc_id``, ``start`` and ``length``; other columns are kept.
    Sequences are numbered from 0 and have no gaps between their pieces.
    Repeated rows are packed like any others.  An empty table gives an empty one.
    """
    ranked = materialize(rank_rows(pieces, ["doc_id", "start"], ["length"], "rank"), "pieces")
    counts = {r["length"]: r["n"] for r in ranked.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = pieces.sparkSession.sparkContext.broadcast(_places(plan_windows(counts, window)))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        lengths, first, sequence, offset = places.value
        # slots of one length follow each other by first rank
        begin = np.searchsorted(lengths, length.to_numpy(), "left")
        key, step = lengths * (1 << 42) + first, length.to_numpy() * (1 << 42) + rank.to_numpy() - 1
        slot = np.maximum(begin, np.searchsorted(key, step, "right") - 1)
        return pd.DataFrame({"sequence_id": sequence[slot] + rank.to_numpy() - 1 - first[slot], "offset": offset[slot]})

    return ranked.withColumn("place", place("length", "rank")).select(*pieces.columns, "place.sequence_id", "place.offset")
