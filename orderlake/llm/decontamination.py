"""Finding benchmark text inside training documents by winnowed fingerprints.

Texts are read as words. Of every six consecutive five-word sequences the one
with the smallest hash is kept as a fingerprint (Schleimer, Wilkerson and
Aiken, "Winnowing", 2003), so two texts that share ten words in a row always
share a fingerprint inside them. Fingerprints carry the words around them:
after the join on equal fingerprints each hit is extended word by word, and
counts only if ten words agree. Benchmark items of fewer than ten words are
looked up whole.

A table of 2**20 bits about the benchmark, whatever its size, keeps most
document fingerprints out of the shuffle; the join decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.hashing import ALPHANUMERIC, mix, pieces, sequence_hashes, text_bytes, word_hashes
from orderlake.session import spool

SPAN = 10  # words that must agree
GRAM = 5  # words of a fingerprint
_SIDE = SPAN - GRAM  # words kept on either side of a fingerprint
_WINDOW = SPAN - GRAM + 1  # sequences of which one is kept
_FILTER_BITS = 20

_MARK = "gram long, at int, length int, before array<long>, after array<long>"


def winnow(grams: np.ndarray, texts: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Positions of the sequences that are smallest in some window of their own text; ties are all kept."""
    n = len(grams) - _WINDOW + 1
    if n <= 0:
        return np.empty(0, np.int64)
    least = grams[:n].copy()
    for k in range(1, _WINDOW):
        np.minimum(least, grams[k : k + n], out=least)
    whole = np.arange(n) + SPAN <= bounds[texts[:n] + 1]
    kept = np.zeros(len(grams), bool)
    for k in range(_WINDOW):
        kept[k : k + n] |= whole & (grams[k : k + n] == least)
    return np.flatnonzero(kept)


def _whole_key(words: np.ndarray, length: int) -> np.ndarray:
    return mix(sequence_hashes(words, length) + np.uint64(length))


def _marks(words: np.ndarray, bounds: np.ndarray, short: list[int] | None, seen: np.ndarray | None, outside: int):
    """Fingerprints and short sequences of a batch: text number, position in it, key, length, words before and after.

    Without ``short`` the texts are benchmark items, and one of fewer than
    ``SPAN`` words gives itself as its only sequence.
    """
    count = np.diff(bounds)
    texts = np.repeat(np.arange(len(count)), count)
    found = []
    grams = sequence_hashes(words, GRAM)
    at = winnow(grams, texts, bounds)
    found.append((at, grams[at], GRAM))
    for length in range(1, SPAN) if short is None else short:
        keys = _whole_key(words, length)
        if short is None:
            at = bounds[:-1][count == length]
        else:
            at = np.flatnonzero(np.arange(len(keys)) + length <= bounds[texts[: len(keys)] + 1])
        found.append((at, keys[at], length))
    at = np.concatenate([x[0] for x in found])
    keys = np.concatenate([x[1] for x in found])
    length = np.concatenate([np.full(len(x[0]), x[2]) for x in found])
    fingerprint = np.arange(len(at)) < len(found[0][0])
    if seen is not None:
        hit = seen[(keys >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)]
        at, keys, length, fingerprint = at[hit], keys[hit], length[hit], fingerprint[hit]
    order = np.argsort(texts[at], kind="stable")
    at, keys, length, fingerprint = at[order], keys[order], length[order], fingerprint[order]
    own = texts[at]
    around = []
    for reach in (at[:, None] - np.arange(1, _SIDE + 1), at[:, None] + GRAM + np.arange(_SIDE)):
        inside = fingerprint[:, None] & (reach >= bounds[own][:, None]) & (reach < bounds[own + 1][:, None])
        around.append(np.where(inside, words[np.where(inside, reach, 0)] if len(words) else 0, outside).astype(np.uint64))
    return own, at - bounds[own], keys, np.where(fingerprint, 0, length), around


def _lists(values: np.ndarray) -> pa.Array:
    offsets = np.arange(len(values) + 1, dtype=np.int32) * _SIDE
    return pa.ListArray.from_arrays(offsets, pa.array(values.reshape(-1).view(np.int64)))


def _mark_texts(df: DataFrame, key: str, text: str, short: list[int] | None, bits: bytes | None, outside: int) -> DataFrame:
    """One row per text: its key, its number of words and its marks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = None if bits is None else np.unpackbits(np.frombuffer(bits, np.uint8)).astype(bool)
        for batch in pieces(batches, text):
            words, bounds = word_hashes(*text_bytes(batch.column(text)), ALPHANUMERIC)
            own, at, keys, length, (before, after) = _marks(words, bounds, short, seen, outside)
            marks = pa.StructArray.from_arrays(
                [
                    pa.array(keys.view(np.int64)),
                    pa.array(at.astype(np.int32)),
                    pa.array(length.astype(np.int32)),
                    _lists(before),
                    _lists(after),
                ],
                ["gram", "at", "length", "before", "after"],
            )
            offsets = np.searchsorted(own, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array(np.diff(bounds)), pa.ListArray.from_arrays(offsets, marks)],
                ["id", "n_words", "marks"],
            )

    kind = df.schema[key].dataType.simpleString()
    return df.select(key, text).mapInArrow(run, f"id {kind}, n_words long, marks array<struct<{_columns(_MARK)}>>")


def _columns(ddl: str) -> str:
    return ", ".join(":".join(c.rsplit(" ", 1)) for c in ddl.split(", "))


def _agreeing(side: str) -> Column:
    """How many words next to a hit agree, counted outwards up to the first that differs."""
    agreeing: Column = F.lit(0)
    for k in reversed(range(_SIDE)):
        agreeing = F.when(F.get(f"d.{side}", F.lit(k)) == F.get(f"t.{side}", F.lit(k)), 1 + agreeing).otherwise(0)
    return agreeing


def benchmark_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    doc_text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Where documents repeat benchmark items: ``(words, overlaps)``.

    ``words`` has one row per document (``doc_id``, ``n_words``). ``overlaps``
    has the stretches of words that a document shares with an item
    (``doc_id``, ``item_id``, ``start``, ``stop``; positions count from 0, and
    ``stop`` is the word after the last). Every shared stretch of ten words, or
    of a whole shorter item, lies in one of them; stretches of a document may
    overlap. Case is ignored, words are letters and digits. NULL and empty
    texts have no words and match nothing; repeated rows of the benchmark count
    once per ``item_id``.
    """
    items = spool(_mark_texts(benchmark, item_id, item_text, None, None, 1), "benchmark-marks")
    marks = items.select(F.col("id").alias("item_id"), F.inline("marks"))
    bits = np.zeros(1 << _FILTER_BITS, bool)
    # At most 2**20 numbers, however large the benchmark is.
    bucket = F.shiftrightunsigned("gram", 64 - _FILTER_BITS).alias("bucket")
    bits[marks.select(bucket).distinct().toPandas()["bucket"].to_numpy(np.int64)] = True
    short = sorted(r.length for r in marks.filter("length > 0").select("length").distinct().collect())

    found = spool(
        _mark_texts(documents, doc_id, doc_text, short, np.packbits(bits).tobytes(), 0), "document-marks"
    )
    d = found.select(F.col("id").alias("doc_id"), F.inline("marks")).alias("d")
    t = marks.distinct().alias("t")
    reach = F.when(F.col("d.length") > 0, F.lit(0))
    overlaps = (
        d.join(t, (F.col("d.gram") == F.col("t.gram")) & (F.col("d.length") == F.col("t.length")))
        .select(
            "d.doc_id",
            "t.item_id",
            "d.at",
            F.when(F.col("d.length") > 0, F.col("d.length")).otherwise(GRAM).alias("length"),
            (F.col("d.length") > 0).alias("whole"),
            reach.otherwise(_agreeing("before")).alias("left"),
            reach.otherwise(_agreeing("after")).alias("right"),
        )
        .filter(F.col("whole") | (F.col("left") + F.col("right") >= _SIDE))
        .select("doc_id", "item_id", (F.col("at") - F.col("left")).alias("start"), F.expr("at + length + right").alias("stop"))
        .distinct()
    )
    return found.select(F.col("id").alias("doc_id"), "n_words"), overlaps
