"""Removing lines that repeat, exactly or nearly, across and within documents.

A line's signature comes from its character shingles: their hashes are ordered,
and every three of the four smallest, and of the four largest, make a band. Two
lines of which 80% is alike share a band with a probability of 97%, with 90% of
99.7%. Lines in one band are compared by the exact Jaccard similarity of all
their five-character shingles. Linked lines form components, of which the first
line stays.

Lines that are almost similar enough share bands too, and a much edited line can
have thousands of them. Most such pairs are ruled out by odd sketches (Mitzenmacher
et al., "Efficient Estimation for High Similarities using Odd Sketches", 2014): one
bit for each of 2,048 classes of shingles, set if the line has an odd number of them.
Two sketches never differ in more bits than the lines do in shingles, so this loses
no link.

To keep the signature cheap it uses the shingles that start a word; lines of few
words, and text written without spaces, also get one from all shingles.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.hashing import NOT_SPACE, pieces, text_bytes, xxhash_numbers, xxhash_texts
from orderlake.llm.linking import joined_few, let, linked_groups
from orderlake.session import spool

CHARACTERS = 5  # characters of a shingle
PERCENT = 80  # least similarity, in percent
_FEW_WORDS = 8
_SKETCH = 32  # numbers of 64 bits in a sketch
_REST = (1 << 31) - 1  # as many characters as there are
_START = 8  # most characters of a shingle that starts a word; it may go on into the next
_CHOSEN = tuple((end, chosen) for end in (1, -1) for chosen in combinations(range(1, 5), 3))


def shingles(line: Column) -> Column:
    """Hashes of the line's distinct shingles; a shorter line is its own only one."""
    from_place = lambda k: F.regexp_extract_all(F.substring(line, k + 1, _REST), F.lit(rf"(?s).{{{CHARACTERS}}}"), F.lit(0))
    every = F.concat(*[from_place(k) for k in range(CHARACTERS)])
    held = F.when(F.length(line) < CHARACTERS, F.array(line)).otherwise(every)
    return F.array_distinct(F.transform(held, lambda s: F.xxhash64(s)))


def _bands(ordered: Column, name: str) -> Column:
    """Keys of every three of the four hashes at either end of an ordered array; missing ones count as 0."""
    at = lambda hashes, i: F.coalesce(F.try_element_at(hashes, F.lit(i)), F.lit(0))
    return let(
        ordered,
        lambda hashes: F.array(
            *[
                F.xxhash64(F.lit(f"{name}{end}"), *[at(hashes, end * i) for i in chosen])
                for end, chosen in _CHOSEN
            ]
        ),
    )


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each line's distinct shingles that start a word, in order, and each line's first one."""
    first = NOT_SPACE[data]
    inside = first[:-1].copy()
    first[1:] &= ~inside
    begin = offsets[:-1][np.diff(offsets) > 0]
    first[begin] = NOT_SPACE[data[begin]]
    at = np.flatnonzero(first)
    characters = np.append(np.flatnonzero((data & 0xC0) != 0x80), np.full(_START, len(data)))
    line = np.searchsorted(offsets, at, "right") - 1
    stop = np.minimum(characters[np.searchsorted(characters, at) + _START], offsets[line + 1])
    hashes = xxhash_texts(data, at, np.minimum(stop - at, 31)).view(np.int64)
    order = np.argsort(hashes)
    order = order[np.argsort(line[order].astype(np.min_scalar_type(len(offsets))), kind="stable")]  # short integers sort fast
    hashes, line = hashes[order], line[order]
    new = np.ones(len(order), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (line[1:] != line[:-1])
    return hashes[new], np.searchsorted(line[new], np.arange(len(offsets)))


def _word_bands(lines: pa.Array) -> pa.Array:
    """:func:`_bands` of the shingles that start a word, and whether they are few."""
    bands, few = [np.empty((0, len(_CHOSEN)), np.int64)], [np.empty(0, bool)]
    for batch in pieces(iter([pa.RecordBatch.from_arrays([lines], ["line"])]), "line"):
        hashes, starts = _word_starts(*text_bytes(batch.column("line")))
        hashes, n = np.append(hashes, 0), np.diff(starts)
        at = {i: np.where(n >= i, hashes[np.where(n >= i, starts[:-1] + i - 1, -1)], 0) for i in range(1, 5)}
        at |= {-i: np.where(n >= i, hashes[np.where(n >= i, starts[1:] - i, -1)], 0) for i in range(1, 5)}
        found = np.empty((len(n), len(_CHOSEN)), np.int64)
        for k, (end, chosen) in enumerate(_CHOSEN):
            name = np.frombuffer(f"word{end}".encode(), np.uint8)
            key = np.repeat(xxhash_texts(name, np.array([0]), np.array([len(name)])), len(n))
            for i in chosen:
                key = xxhash_numbers(key, at[end * i].view(np.uint64))
            found[:, k] = key.view(np.int64)
        bands.append(found)
        few.append(n <= _FEW_WORDS)
    keys = np.concatenate(bands)
    offsets = pa.array(np.arange(len(keys) + 1, dtype=np.int32) * len(_CHOSEN))
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, pa.array(keys.reshape(-1))), pa.array(np.concatenate(few))], ["bands", "few"])


def _lines(documents: DataFrame, key: str, text: str) -> DataFrame:
    """One row per line that is not blank: document, position from 0, and the line."""
    return documents.select(F.col(key).alias("doc"), F.posexplode(F.split(text, "\n")).alias("at", "line")).filter(
        F.col("line").rlike(r"\S")
    )


def _alike(x: Column, y: Column, percent: int) -> Column:
    """Whether the shingles of two lines have at least this Jaccard similarity."""
    enough = lambda s: s.shared * 100 >= (s.n - s.shared) * percent
    counts = lambda p: F.struct(F.size(F.array_intersect(p.x, p.y)).alias("shared"), (F.size(p.x) + F.size(p.y)).alias("n"))
    return let(F.struct(shingles(x).alias("x"), shingles(y).alias("y")), lambda p: let(counts(p), enough))


def _sketches(lines: DataFrame) -> DataFrame:
    """``id`` and ``outline`` of distinct lines: the number of shingles ``n``, and the odd sketch in numbered fields."""
    found = lines.repartition("id").select("id", F.explode(shingles(F.col("line"))).alias("shingle"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftright("shingle", 8), F.lit(64)).cast("int"))
    parts = found.groupBy("id", F.pmod("shingle", F.lit(_SKETCH)).alias("part")).agg(F.bit_xor(bit).alias("bits"), F.count(bit).alias("n"))
    odd = [F.max(F.when(F.col("part") == i, F.col("bits"))).alias(f"odd{i}") for i in range(_SKETCH)]
    found = spool(parts.groupBy("id").agg(F.sum("n").alias("n"), *odd), "sketches")
    known = [F.coalesce(c, F.lit(0)).alias(c) for c in found.columns[1:]]  # never NULL, which keeps comparisons short
    return found.select("id", F.struct(*known).alias("outline"))


def _near(x: Column, y: Column, percent: int) -> Column:
    """Whether two sketches allow the similarity; they do for all lines that have it."""
    differ = sum((F.bit_count(x[f"odd{i}"].bitwiseXOR(y[f"odd{i}"])) for i in range(_SKETCH)), F.lit(0))
    return differ * (100 + percent) <= (x.n + y.n) * (100 - percent)


def repeated_lines(documents: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """The lines to remove: ``doc`` and ``at``, the line's position from 0.

    Of each component of similar lines, the first by ``key`` and position stays.
    Blank lines are never removed. ``key`` must be unique.
    """
    lines = _lines(documents, key, text).withColumn("id", F.xxhash64("line"))
    few = F.when(F.col("signed.few"), _bands(F.sort_array(shingles(F.col("line"))), "all")).otherwise(F.array().cast("array<bigint>"))
    word_bands = F.arrow_udf(_word_bands, "bands array<bigint>, few boolean")
    signed = spool(
        lines.withColumn("signed", word_bands("line")).select("doc", "at", "id", F.concat("signed.bands", few).alias("bands")),
        "signed-lines",
    )
    marks = signed.select("id", F.explode("bands").alias("token")).groupBy("token", "id").agg(F.count(F.lit(1)).alias("weight"))
    marks = marks.withColumn("about", F.lit(0))

    texts = []  # one table, of all lines that share a band: the first pairs name every one of them

    def verify(pairs: DataFrame) -> DataFrame:
        pairs = spool(pairs, "line-pairs")
        if not texts:
            asked = pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id"))).distinct()
            found = joined_few(lines.select("id", "line"), asked, "id").groupBy("id").agg(F.max("line").alias("line"))
            texts.append(spool(found, "line-texts"))
        a = texts[0].select(F.col("id").alias("a"), F.col("line").alias("x"))
        b = texts[0].select(F.col("id").alias("b"), F.col("line").alias("y"))
        return pairs.join(b, "b").join(a, "a").filter(_alike(F.col("x"), F.col("y"), percent)).select("a", "b")

    groups = linked_groups(
        marks,
        verify,
        outlines=lambda ids: _sketches(texts[0].join(ids, "id", "left_semi")),
        near=lambda x, y: _near(x, y, percent),
    )
    placed = signed.join(groups, F.col("id") == F.col("node"), "left").select(
        "doc", "at", F.coalesce("component", "id").alias("component")
    )
    first = placed.groupBy("component").agg(F.min(F.struct("doc", "at")).alias("first"), F.count(F.lit(1)).alias("n"))
    return placed.join(first.filter("n > 1"), "component").filter(F.struct("doc", "at") != F.col("first")).select("doc", "at")


def without_repeated_lines(documents: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """``documents`` with repeated lines taken out of ``text``, and ``n_lines`` and ``n_removed`` added.

    Lines that stay keep their order and white space. A document of which all
    lines repeat is left with an empty text or blank lines; NULL stays NULL, with
    0 lines. ``n_lines`` counts all lines, blank ones too.
    """
    removed = repeated_lines(documents, key, text, percent).groupBy(F.col("doc").alias("_doc")).agg(F.collect_list("at").alias("_removed"))
    parts = F.split(text, "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size("_parts") - 1), F.col("_removed"))
    left = F.array_join(F.transform(kept, lambda i: F.get("_parts", i)), "\n")
    return (
        documents.join(removed, F.col(key) == F.col("_doc"), "left")
        .withColumn("_parts", parts)
        .withColumn(text, F.when(F.col("_removed").isNull(), F.col(text)).otherwise(left))
        .withColumn("n_lines", F.coalesce(F.size("_parts"), F.lit(0)).cast("long"))
        .withColumn("n_removed", F.coalesce(F.size("_removed"), F.lit(0)).cast("long"))
        .drop("_doc", "_removed", "_parts")
    )
