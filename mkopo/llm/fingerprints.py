"""Document fingerprints that tell which paragraphs differ: invertible Bloom lookup sketches.

A sketch has a fixed number of cells.  Each paragraph's digest is added to three
of them, by count, exclusive-or of digests and exclusive-or of check hashes.
Subtracting two sketches cancels what both texts hold.  Peeling then recovers
the digests that differ: a cell with one digest left gives it away, and removing
it frees others.  When too many differ for the cells, the digests are spread over
several sketches, more of them on each further try.

Everything is SQL expressions on arrays, a row for each pair of texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mkopo.session import materialize

#: cells are in three parts of this size, one for each place of a digest
PART = 8
#: long paragraphs are cut after so many characters, so that an edit leaves their start alone
LONGEST = 240
#: digests that one sketch holds on a further try, on average
LOAD = 8

# whether digest k is in cell i: each part of the cells takes other bits of it
_PLACED = "pmod(shiftright({k}, 20 * (i div {part})), {part}) = i % {part}"


def paragraph_digests(text: str) -> Column:
    """Distinct 64-bit digests of the paragraphs of a text column; a null or empty text has none."""
    parts = F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(f"[^\\n]{{1,{LONGEST}}}"), F.lit(0))
    return F.array_distinct(F.transform(parts, lambda p: F.xxhash64(p)))


def sketch(digests: str, part: int = PART) -> Column:
    """The cells of an array column of digests."""
    return F.expr(f"""
        element_at(transform(array({digests}), digests -> transform(sequence(0, {3 * part - 1}), i ->
            aggregate(filter(digests, k -> {_PLACED.format(k="k", part=part)}),
                named_struct('n', 0, 'k', 0L, 'h', 0),
                (c, k) -> named_struct('n', c.n + 1, 'k', c.k ^ k, 'h', c.h ^ hash(k))))), 1)""")


def subtract(a: str, b: str) -> Column:
    """Cell by cell, what one sketch holds more than another."""
    return F.expr(f"zip_with({a}, {b}, (x, y) -> named_struct('n', x.n - y.n, 'k', x.k ^ y.k, 'h', x.h ^ y.h))")


def peel(cells: str, part: int = PART) -> Column:
    """The digests in a subtracted sketch; null if some cannot be recovered."""
    inside = _PLACED.format(k="p.k", part=part)
    return F.expr(f"""
        aggregate(
            sequence(1, greatest(1, size(filter({cells}, c -> c.n != 0 OR c.k != 0)))),
            named_struct('cells', {cells}, 'found', cast(array() AS array<bigint>)),
            (s, step) -> element_at(transform(
                array(get(filter(s.cells, c -> abs(c.n) = 1 AND hash(c.k) = c.h), 0)),
                p -> if(p IS NULL, s, named_struct(
                    'cells', transform(s.cells, (c, i) ->
                        if({inside}, named_struct('n', c.n - p.n, 'k', c.k ^ p.k, 'h', c.h ^ p.h), c)),
                    'found', array_append(s.found, p.k)))), 1),
            s -> if(forall(s.cells, c -> c.n = 0 AND c.k = 0), s.found, NULL))""")


def fingerprint(cells: str) -> Column:
    """A sketch as text: count, digests and checks of each cell in hexadecimal."""
    return F.expr(f"array_join(transform({cells}, c -> concat_ws(':', hex(c.n), hex(c.k), hex(c.h))), ' ')")


def differing(pairs: DataFrame) -> DataFrame:
    """Count the paragraphs that differ between two texts, by their sketches.

    ``pairs`` has ``pair`` (a key without repeats), and ``a`` and ``b``, the
    digests of two texts.  Returns ``pair`` and ``differ``.  The first try uses
    one sketch of each text; where that fails, digests are spread over more.
    """
    first = (
        pairs.withColumn("cells_a", sketch("a"))
        .withColumn("cells_b", sketch("b"))
        .withColumn("cells", subtract("cells_a", "cells_b"))
        .select("pair", "a", "b", peel("cells").alias("found"))
    )
    tried = materialize(first.select("pair", F.when(F.col("found").isNull(), F.struct("a", "b")).alias("again"), F.size("found").alias("differ")), "sketches")
    done = tried.filter("again IS NULL").select("pair", F.col("differ").cast("long").alias("differ"))
    left = tried.filter("again IS NOT NULL").select("pair", "again.a", "again.b")
    part, load = PART, LOAD
    while not left.isEmpty():
        # a digest's other bits choose its sketch, so equal digests meet in the same one
        spread = left.withColumn("parts", F.ceil((F.size("a") + F.size("b")) / load).cast("int")).select(
            "pair", "a", "b", "parts", F.explode(F.expr("sequence(0, parts - 1)")).alias("at")
        )
        mine = "filter({side}, k -> pmod(hash(k, {part}), parts) = at)"
        split = spread.select("pair", F.expr(mine.format(side="a", part=part)).alias("a"), F.expr(mine.format(side="b", part=part)).alias("b"))
        found = (
            split.withColumn("cells_a", sketch("a", part))
            .withColumn("cells_b", sketch("b", part))
            .withColumn("cells", subtract("cells_a", "cells_b"))
            .select("pair", "a", "b", peel("cells", part).alias("found"))
        )
        tried = materialize(found.select("pair", F.when(F.col("found").isNull(), F.struct("a", "b")).alias("again"), F.size("found").alias("differ")), "sketches")
        done = done.union(tried.filter("again IS NULL").select("pair", F.col("differ").cast("long")))
        left = tried.filter("again IS NOT NULL").select("pair", "again.a", "again.b")
        part *= 2
    return done.groupBy("pair").agg(F.sum("differ").alias("differ"))


def likeness(differ: str, a: str, b: str) -> Column:
    """The share of paragraphs that two texts have in common, from how many differ; 1 for two empty texts."""
    every = F.col(a) + F.col(b)
    return F.when(every == 0, 1.0).otherwise((every - F.col(differ)) / (every + F.col(differ)))
