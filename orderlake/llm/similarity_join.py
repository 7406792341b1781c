"""Exact Jaccard similarity join of documents on word sequences, by prefix filters under several token orders.

Two sets of sizes that allow the similarity must share a token among their
first few under *any* fixed order of all tokens (Rong et al., "Efficient and
Scalable Processing of String Similarity Join", 2013, use several orders at
once). Tokens are 64-bit hashes of word sequences. The orders used, one after
the other:

1. by hash: cheap, needs no statistics. Documents of which too few first tokens
   occur elsewhere leave here, before their full sets are built;
2. by frequency among those left, rarest first: tokens that thousands of
   documents share come last and make no candidates;
3. by the hash read from its other end: checked on each candidate pair,
   together with order 1, before the full sets are compared.

The join finds groups, so it never lists all pairs inside one. Documents with
equal sets stand behind one of them, and the others are compared as
:mod:`orderlake.llm.linking` describes.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from orderlake.llm.hashing import NOT_SPACE, pieces, sequence_hashes, text_bytes, word_hashes
from orderlake.llm.linking import joined_few, let, linked_groups
from orderlake.session import spool

PERCENT = 85  # least similarity, in percent
WORDS = 4  # words of a token
SKETCH = 64  # fewest tokens of a set, if it has so many, that order 1 looks at


def _prefix_length(n: int, percent: int) -> int:
    """First tokens of which two sets must share one: a similar set lacks fewer of the ``n`` than this."""
    return n - -(-n * percent // 100) + 1


@cache
def _first_length(n: int, percent: int) -> int:
    """Tokens of a set that take part in order 1: the prefix, but no fewer than :data:`SKETCH`."""
    return max(_prefix_length(n, percent), min(n, SKETCH))


@cache
def _least_shared(n: int, percent: int) -> int:
    """How many of its first tokens a set shares with the first tokens of any similar one.

    If both take part whole, however large the other may be, this follows from
    the similarity. Otherwise the first tokens are a random sample of the union,
    and the bound (Chernoff's) fails with a probability below 1e-12.
    """
    if n * 100 // percent <= SKETCH:
        return -(-n * percent // 100)
    p, drawn = percent / 100, _first_length(-(-n * percent // 100), percent)
    low, high = 1e-9, p
    for _ in range(40):
        x = (low + high) / 2
        unlikely = drawn * (x * math.log(x / p) + (1 - x) * math.log((1 - x) / (1 - p)))
        low, high = (x, high) if unlikely > 12 * math.log(10) else (low, x)
    return max(1, math.floor(low * drawn))


def _sets(batch: pa.RecordBatch, text: str, length: int) -> Iterator[np.ndarray]:
    """The sorted distinct tokens of each text; one of fewer words than ``length`` is a single token."""
    words, bounds = word_hashes(*text_bytes(batch.column(text)), NOT_SPACE)
    tokens = sequence_hashes(words, length)
    for start, stop in zip(bounds[:-1], bounds[1:]):
        if stop - start >= length:
            yield np.unique(tokens[start : stop - length + 1])
        else:
            yield sequence_hashes(words[start:stop], max(1, int(stop - start)))


def _lists(values: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    joined = np.concatenate([*values, np.empty(0, np.uint64)])
    return pa.ListArray.from_arrays(offsets, pa.array(joined.view(np.int64)))


def _other_end(tokens: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` tokens by their bytes in reverse."""
    return tokens[np.argsort(tokens.byteswap())[:n]]


def _prefixes(df: DataFrame, key: str, text: str, words: int, percent: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            sets = list(_sets(batch, text, words))
            digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
            first = [s[: _first_length(len(s), percent)] for s in sets]
            sizes = pa.array([len(s) for s in sets], pa.int64())
            least = pa.array([_least_shared(len(s), percent) for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), sizes, least, pa.array(digests, pa.binary()), _lists(first)], ["id", "n", "least", "digest", "first"]
            )

    kind = df.schema[key].dataType.simpleString()
    return df.select(key, text).mapInArrow(run, f"id {kind}, n long, least long, digest binary, first array<long>")


def _full_sets(df: DataFrame, text: str, words: int, percent: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            sets = list(_sets(batch, text, words))
            last = [_other_end(s, _prefix_length(len(s), percent)) for s in sets]
            yield pa.RecordBatch.from_arrays([batch.column("id"), _lists(sets), _lists(last)], ["id", "tokens", "last"])

    kind = df.schema["id"].dataType.simpleString()
    return df.select("id", text).mapInArrow(run, f"id {kind}, tokens array<long>, last array<long>")


def _allowed(n: str | Column, percent: int) -> Column:
    """:func:`_prefix_length` as a column."""
    n = F.col(n) if isinstance(n, str) else n
    return n - F.ceil(n * percent / F.lit(100)) + 1


def _fit(percent: int) -> Callable[[Column, Column], Column]:
    """Whether a token's places in two sets allow it to be the first that similar sets share.

    As many tokens as the similarity asks for must follow it in both; this rules
    out most pairs of edited copies that are a little less alike than asked.
    """

    def fit(x: Column, y: Column) -> Column:
        shared = F.ceil((x.n + y.n) * percent / F.lit(100 + percent))
        return (x.place + shared <= x.n + 1) & (y.place + shared <= y.n + 1)

    return fit


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets are as similar as asked; prefixes under the hash orders are compared first."""
    a = sets.select(F.col("id").alias("a"), *[F.col(c).alias(f"a_{c}") for c in ("n", "tokens", "last")])
    b = sets.select(F.col("id").alias("b"), *[F.col(c).alias(f"b_{c}") for c in ("n", "tokens", "last")])
    enough = lambda shared: shared * 100 >= (F.col("a_n") + F.col("b_n") - shared) * percent
    first_a = F.slice("a_tokens", 1, _allowed("a_n", percent).cast("int"))
    first_b = F.slice("b_tokens", 1, _allowed("b_n", percent).cast("int"))
    return (
        pairs.join(b, "b")
        .join(a, "a")
        .filter((F.least("a_n", "b_n") * 100 >= F.greatest("a_n", "b_n") * percent))
        .filter(F.arrays_overlap("a_last", "b_last") & F.arrays_overlap(first_a, first_b))
        .filter(let(F.size(F.array_intersect("a_tokens", "b_tokens")), enough))
        .select("a", "b")
    )


def similar_groups(
    documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS, percent: int = PERCENT
) -> DataFrame:
    """One row per document: ``key``, ``n_shingles`` and ``component_id``.

    Two documents are linked when their sets of distinct ``words``-word
    sequences have a Jaccard similarity of at least ``percent`` / 100; a
    document with fewer words has all of them as its one sequence. Case of A-Z
    is ignored and words end at white space. ``component_id`` is the smallest
    ``key`` that links lead to, the document's own included. NULL and empty
    texts have no sequences and stand alone. ``key`` must be unique and not
    NULL. No similar pair is missed.
    """
    found = spool(_prefixes(documents, key, text, words, percent), "prefixes")
    alike = found.filter("n > 0").groupBy("digest").agg(F.min("id").alias("same"), F.count(F.lit(1)).alias("copies"))
    member = spool(
        found.select("id", "n", "digest")
        .join(alike, "digest", "left")
        .select("id", "n", F.coalesce("same", "id").alias("same"), "copies"),
        "members",
    )

    # Order 1. One document stands for each set; those that share too few tokens leave.
    first = found.join(member.filter("n > 0 and id = same").select("id"), "id").select("id", "least", F.explode("first").alias("token"))
    first = first.repartition("token")
    common = first.groupBy("token").agg(F.count(F.lit(1)).alias("df")).filter("df > 1").select("token")
    left = first.join(common, "token").groupBy("id").agg(F.count(F.lit(1)).alias("shared"), F.first("least").alias("least"))
    left = spool(left.filter("shared >= least").select("id").join(member.select("id", "n", "copies"), "id"), "candidates")
    sets = spool(
        _full_sets(joined_few(documents.select(F.col(key).alias("id"), text), left.select("id"), "id"), text, words, percent)
        .withColumn("n", F.size("tokens").cast("long")),
        "sets",
    )

    # Order 2. Tokens of a single document come first of all and need no rows: they only shorten the prefix.
    tokens = sets.select("id", F.explode("tokens").alias("token")).repartition("token")
    frequency = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("df")).filter("df > 1")
    rarest = Window.partitionBy("id").orderBy("df", "token")
    shared = F.count(F.lit(1)).over(Window.partitionBy("id"))
    marks = spool(
        tokens.join(frequency, "token")
        .select("id", "token", (F.row_number().over(rarest) - shared).alias("from_end"))
        .join(left.select("id", "n", F.col("copies").alias("weight")), "id")
        .withColumn("place", F.col("n") + F.col("from_end"))
        .filter(F.col("place") <= _allowed("n", percent))
        .select("id", "token", F.struct("n", "place").alias("about"), "weight"),
        "rare-tokens",
    )

    groups = linked_groups(marks, lambda pairs: _verified(pairs, sets, percent), _fit(percent))
    return member.join(groups, F.col("same") == F.col("node"), "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "same").alias("component_id")
    )
