"""Choosing documents that resemble a target set, by importance weights.

Words and pairs of neighbouring words are hashed into buckets and counted with
their repeats, once in all documents and once in the target texts; a text's log
weight is the mean log ratio of its buckets under the two models (Xie et al.,
"Data Selection for Language Models via Importance Resampling", 2023). A long
text with a few words that targets avoid hardly moves that mean. A second pair of
models therefore counts in how many texts each word occurs, and only words that
are clearly rarer among targets count there. The lower of the two weights holds.
Documents are then drawn without replacement by the Gumbel top-k rule.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.hashing import NOT_SPACE, pieces, sequence_hashes, text_bytes, word_hashes
from orderlake.session import spool

BUCKET_BITS = 20
SAMPLE_ROWS = 40_000  # most labelled targets that the target models are fitted on
LOST_TARGETS = 0.003  # share of target documents that may weigh less than the cut
SHARPNESS = 40.0  # log weight of a document that lies as far below the cut as the cut below 0
_PSEUDO_COUNT = 3.0
_PSEUDO_LENGTH = 20  # buckets of an average target text that are added to each text
_COUNTS = ("words", "grams", "target_words", "target_grams")


def _buckets(batch: pa.RecordBatch, text: str) -> list[tuple[np.ndarray, np.ndarray]]:
    """Text number and bucket of each text's distinct words, and of all its words and word pairs."""
    words, bounds = word_hashes(*text_bytes(batch.column(text)), NOT_SPACE)
    own = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
    inside = own[1:] == own[:-1]
    bucket = lambda hashes: (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    distinct = np.unique(own << BUCKET_BITS | bucket(words))
    grams = np.concatenate([bucket(words), bucket(sequence_hashes(words, 2)[inside])])
    return [(distinct >> BUCKET_BITS, distinct & ((1 << BUCKET_BITS) - 1)), (np.concatenate([own, own[:-1][inside]]), grams)]


def _bucket_counts(documents: DataFrame, targets: DataFrame, key: str, text: str) -> DataFrame:
    """Per bucket: texts with one of its words, and its words and word pairs, in all documents and in targets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((4, 1 << BUCKET_BITS), np.int64)
        for batch in pieces(batches, text):
            target = batch.column("target").to_numpy(zero_copy_only=False).astype(bool)
            for i, (own, bucket) in enumerate(_buckets(batch, text)):
                counts[i] += np.bincount(bucket, minlength=1 << BUCKET_BITS)
                if target.any():
                    counts[i + 2] += np.bincount(bucket[target[own]], minlength=1 << BUCKET_BITS)
        used = np.flatnonzero(counts[1])
        for part in np.array_split(used, len(used) // 50_000 + 1):
            yield pa.RecordBatch.from_arrays([pa.array(part), *[pa.array(c[part]) for c in counts]], ["bucket", *_COUNTS])

    marked = documents.select(key, text).join(F.broadcast(targets.withColumn("target", F.lit(True))), key, "left")
    found = marked.select(text, F.coalesce("target", F.lit(False)).alias("target")).mapInArrow(
        run, "bucket long, " + ", ".join(f"{c} long" for c in _COUNTS)
    )
    return found.groupBy("bucket").agg(*[F.sum(c).cast("float").alias(c) for c in _COUNTS])


@dataclass
class Models:
    """Counts per bucket, first of texts with its words, then of its words and word pairs, and what targets score."""

    seen: np.ndarray  # in targets
    expected: np.ndarray  # in targets, if they were like all documents
    usual: float = 0.0  # mean log ratio of a target's words and word pairs
    cuts: tuple[float, float] = (-1.0, -1.0)  # scores that few targets fall below

    def log_ratios(self, model: int, seen: np.ndarray, expected: np.ndarray) -> np.ndarray:
        seen = seen + _PSEUDO_COUNT
        if model == 0:
            return np.minimum(0, np.log((seen + 2 * np.sqrt(seen)) / (expected + _PSEUDO_COUNT)))
        return np.log(seen / (expected + _PSEUDO_COUNT))

    def tables(self) -> list[np.ndarray]:
        return [self.log_ratios(i, self.seen[i], self.expected[i]).astype(np.float32) for i in (0, 1)]


def _sums(own: np.ndarray, ratios: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    return np.bincount(own, ratios, texts), np.bincount(own, minlength=texts)


def _scores(sums: list[tuple[np.ndarray, np.ndarray]], usual: float) -> tuple[np.ndarray, np.ndarray]:
    """Both scores of each text: 0 for a usual target, less for texts unlike targets."""
    (avoided, words), (total, grams) = sums
    return avoided / np.sqrt(words + 1), (total - usual * grams) / (grams + _PSEUDO_LENGTH)


def fit_models(
    documents: DataFrame, marks: DataFrame, key: str = "doc_id", text: str = "text", sample_rows: int = SAMPLE_ROWS
) -> Models | None:
    """Count buckets in all documents and in targets, and find what targets score.

    ``marks`` has ``key`` and the boolean ``target``. At most ``sample_rows``
    targets count as such, drawn by a hash of ``key``. Each is scored by models
    without its own words, as unlabelled texts are. None without targets.
    """
    # Bounded by sample_rows, so it can be sent to every task and texts stay where they are.
    targets = spool(marks.filter("target").select(key).distinct().orderBy(F.xxhash64(key), key).limit(sample_rows), "targets")
    found = spool(_bucket_counts(documents, targets, key, text), "buckets")
    counts = np.zeros((4, 1 << BUCKET_BITS), np.float32)
    step = 1 << BUCKET_BITS - 3
    for start in range(0, 1 << BUCKET_BITS, step):  # a part at a time, which bounds the driver's copies
        part = found.filter(F.col("bucket").between(start, start + step - 1)).toArrow()
        for i, name in enumerate(_COUNTS):
            counts[i, part["bucket"].to_numpy()] = part[name].to_numpy()
    expected, seen = counts[:2], counts[2:]
    if not seen.any():
        return None
    expected *= (seen.sum(axis=1, dtype=float) / expected.sum(axis=1, dtype=float))[:, None]
    models = Models(seen, expected)
    sent = documents.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            out = []
            for i, (own, bucket) in enumerate(_buckets(batch, text)):
                _, place, times = np.unique(own << BUCKET_BITS | bucket, return_inverse=True, return_counts=True)
                others = sent.value.seen[i][bucket] - times[place]
                out += _sums(own, sent.value.log_ratios(i, others, sent.value.expected[i][bucket]), batch.num_rows)
            yield pa.RecordBatch.from_arrays([pa.array(o.astype(float)) for o in out], ["avoided", "words", "total", "grams"])

    own = documents.select(key, text).join(F.broadcast(targets), key, "left_semi").select(text)
    avoided, words, total, grams = own.mapInArrow(run, "avoided double, words double, total double, grams double").toPandas().to_numpy().T
    models.usual = float(total.sum() / max(1, grams.sum()))
    scores = _scores([(avoided, words), (total, grams)], models.usual)
    models.cuts = tuple(min(-1e-6, float(np.quantile(s, LOST_TARGETS / 2))) for s in scores)
    return models


def text_weight(documents: DataFrame, text: str, models: Models | None) -> Column:
    """How a text compares with targets: 0 for usual ones, -1 at the cut, less below it. NULL and empty texts have 0."""
    if models is None:
        return F.lit(0.0)
    sent = documents.sparkSession.sparkContext.broadcast((models.tables(), models.usual, models.cuts))

    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        tables, usual, cuts = sent.value
        parts = [np.empty(0)]
        for batch in pieces(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text"):
            sums = [_sums(own, table[bucket], batch.num_rows) for (own, bucket), table in zip(_buckets(batch, "text"), tables)]
            avoided, whole = _scores(sums, usual)
            parts.append(np.minimum(0, np.minimum(avoided / -cuts[0], whole / -cuts[1])))
        return pa.array(np.concatenate(parts))

    return weigh(text)


def gumbel_key(key: str, weight: Column) -> Column:
    """``weight`` plus Gumbel noise drawn from a hash of ``key``: the largest keys are a sample in proportion to exp(weight)."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit("gumbel"), F.col(key)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return weight - F.log(-F.log(uniform))


def largest_keys_from(keys: DataFrame, key: str, k: int) -> float | None:
    """The ``k``-th largest value of ``key``, exact to one part in 2**20, found digit by digit without a sort.

    Each step counts the values by one digit of 16 bits, so at most 65,536
    counts reach the driver, whatever the number of rows. None if there are
    fewer than ``k`` rows or ``k`` is not positive.
    """
    if k <= 0:
        return None
    scale, shift = float(1 << 20), 1 << 47
    whole = F.least(F.greatest(F.floor(F.col(key) * scale) + shift, F.lit(0)), F.lit((1 << 48) - 1)).cast("long")
    rows, found = keys.select(whole.alias("v")), 0
    for bits in (32, 16, 0):
        digit = F.shiftright("v", bits)
        counts = rows.filter(F.shiftright("v", bits + 16) == found).groupBy(digit.alias("d")).count()
        for r in sorted(counts.collect(), reverse=True):
            if r["count"] >= k:
                found = r.d
                break
            k -= r["count"]
        else:
            return None
    return (found - shift) / scale


def resample(
    documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", target: str = "quality = 1 and toxic = 0"
) -> tuple[Column, float | None, DataFrame]:
    """Draw as many documents as pass for targets: ``(sample key, least kept key, keys)``.

    ``labels`` has one row per labelled ``key``; ``target`` is a condition on
    it. The cut is set where all but a small share of the labelled targets weigh
    more. Documents above it weigh alike; below it weight falls off steeply. As
    many documents are drawn as lie above the cut. The returned column computes
    a document's sample key, and documents from the least kept key upwards are
    the sample; ``keys`` holds the keys of all documents. NULL and empty texts
    show nothing that targets avoid and weigh as targets do. Without labels
    everything is kept.
    """
    marks = labels.select(F.col(key), F.expr(target).alias("target"))
    weight = text_weight(documents, text, fit_models(documents, marks, key, text))
    weights = spool(documents.select(key, weight.alias("weight")), "weights")

    def keyed(weight: Column) -> Column:
        return gumbel_key(key, F.least(F.lit(0.0), (weight + 1) * F.lit(SHARPNESS)))

    keys = spool(weights.select(key, "weight", keyed(F.col("weight")).alias("sample_key"), (F.col("weight") >= -1).alias("above")), "keys")
    least = largest_keys_from(keys, "sample_key", keys.filter("above").count())
    return keyed(weight), least, keys
