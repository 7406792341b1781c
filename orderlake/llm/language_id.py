"""Language identification by averaged subword embeddings and a linear softmax.

A text is the average of the embeddings of its byte trigrams, hashed into a
fixed table, and one linear layer turns that average into a score per language
(Joulin et al., "Bag of Tricks for Efficient Text Classification", 2016). The
model is trained by stochastic gradient descent on a bounded sample of labelled
texts. A part of the sample is kept out of training: it fits the softmax
temperature, so that scores read as probabilities, and the score below which a
prediction should be rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.hashing import pieces, text_bytes
from orderlake.session import spool

BUCKETS = 1 << 12
DIMENSIONS = 16
SAMPLE_ROWS = 8000  # most texts a model is fitted on, all languages together
EPOCHS = 40
ACCEPTED_PRECISION = 0.99  # share of accepted predictions that should be right
UNDETERMINED = "und"
_STEP = 1 << 20

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[0x41:0x5B] += 32
_FOLD[:0x41] = 32  # digits, punctuation and white space all read as a gap
_FOLD[0x5B:0x61] = 32
_FOLD[0x7B:0x80] = 32


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    table: np.ndarray  # per language and bucket: embedding times output layer
    bias: np.ndarray
    temperature: float
    least_score: float


def _grams(data: np.ndarray, lo: int, hi: int) -> np.ndarray:
    """Buckets of the trigrams that start at bytes ``lo`` to ``hi``; the last two of ``data`` run into a gap."""
    part = np.full(hi - lo + 2, 32, np.uint32)
    held = data[lo : hi + 2]
    part[: len(held)] = _FOLD[held]
    code = part[:-2] << np.uint32(16) | part[1:-1] << np.uint32(8) | part[2:]
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - 12)


def _by_text(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for lo in range(0, len(data), _STEP):
        hi = min(lo + _STEP, len(data))
        first = int(np.searchsorted(offsets, lo, "right")) - 1
        last = int(np.searchsorted(offsets, hi, "left"))
        sizes = np.diff(np.clip(offsets[first : last + 1], lo, hi))
        yield np.repeat(np.arange(first, last), sizes), _grams(data, lo, hi)


def _histograms(df: DataFrame) -> DataFrame:
    """``lang`` and the share of each bucket in ``text``, as 16-bit floats."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 1 << 20):
            counts = np.zeros((batch.num_rows, BUCKETS), np.float32)
            for text, gram in _by_text(*text_bytes(batch.column("text"))):
                counts += np.bincount(text * BUCKETS + gram, minlength=counts.size).reshape(counts.shape)
            counts /= np.maximum(counts.sum(1, keepdims=True), 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("lang"), pa.array([r.tobytes() for r in counts.astype(np.float16)], pa.binary())],
                ["key", "lang", "shares"],
            )

    return df.select("key", "lang", "text").mapInArrow(run, "key long, lang string, shares binary")


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def _fit(x: np.ndarray, y: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Train embeddings, output layer and bias; give the product of the first two, and the bias."""
    rng = np.random.default_rng(7)
    embedding = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output = rng.normal(0, 0.1, (DIMENSIONS, n)).astype(np.float32)
    bias = np.zeros(n, np.float32)
    weight = len(y) / (n * np.bincount(y, minlength=n).clip(1))
    for epoch in range(EPOCHS):
        rate = 20.0 * (1 - epoch / EPOCHS)
        for part in np.array_split(rng.permutation(len(y)), max(1, len(y) // 32)):
            hidden = x[part] @ embedding
            gradient = _softmax(hidden @ output + bias)
            gradient[np.arange(len(part)), y[part]] -= 1
            gradient *= (weight[y[part]] / len(part))[:, None].astype(np.float32)
            back = gradient @ output.T
            output -= rate * 0.05 * (hidden.T @ gradient)
            bias -= rate * 0.01 * gradient.sum(0)
            embedding -= rate * (x[part].T @ back)
    return embedding @ output, bias


def train_language_model(labelled: DataFrame, key: str, text: str, lang: str, sample_rows: int = SAMPLE_ROWS) -> LanguageModel | None:
    """A model of the languages in ``labelled``; rows without text or language are left out.

    At most ``sample_rows`` texts are used, the same number per language, drawn
    by a hash so that reruns agree; of equal texts one counts. None if there is nothing to learn from.
    """
    known = labelled.select(
        F.xxhash64(F.col(key)).alias("key"), F.col(lang).alias("lang"), F.col(text).alias("text")
    ).filter(F.col("text").rlike(r"\p{L}") & F.col("lang").isNotNull())
    different = spool(known.groupBy("lang", F.xxhash64("text").alias("drawn")).agg(F.min("key").alias("key")), "texts")
    count = different.select("lang").distinct().count()
    if not count:
        return None
    place = F.row_number().over(Window.partitionBy("lang").orderBy("drawn"))
    drawn = different.withColumn("place", place).filter(F.col("place") <= max(1, sample_rows // count))
    # Bounded by sample_rows, so its keys can be sent to every task.
    sample = known.join(F.broadcast(drawn.select("key")), "key", "left_semi")
    rows = _histograms(sample).toPandas().sort_values("key")
    languages = tuple(sorted(rows["lang"].unique()))
    x = np.stack([np.frombuffer(b, np.float16) for b in rows["shares"]]).astype(np.float32)
    y = rows["lang"].map({v: i for i, v in enumerate(languages)}).to_numpy()
    held = np.arange(len(y)) % 5 == 0 if len(y) >= 50 else np.zeros(len(y), bool)
    table, bias = _fit(x[~held], y[~held], len(languages))
    logits, truth = (x[held] @ table + bias, y[held]) if held.any() else (x @ table + bias, y)
    at = np.arange(len(truth))
    loss = lambda t: -np.log(_softmax(logits / t)[at, truth] + 1e-9).mean()
    temperature = min(np.geomspace(0.2, 5, 30), key=loss)
    chance = _softmax(logits / temperature)
    best, right = chance.max(1), chance.argmax(1) == truth
    order = np.argsort(-best)
    precise = np.flatnonzero(np.cumsum(right[order]) >= ACCEPTED_PRECISION * (at + 1))
    least = float(best[order][precise[-1]]) if len(precise) else 1.0
    return LanguageModel(languages, np.ascontiguousarray(table.T), bias, float(temperature), least)


def predict_language(text: str | Column, model: LanguageModel | None) -> Column:
    """A struct of ``lang``, ``score`` (0 to 1) and ``accepted`` for the whole text.

    A text that is NULL or has no letter is ``und`` with score 0, and so is any
    text without a model. ``accepted`` is false where the score is too low for
    the precision asked of accepted predictions.
    """
    text = F.col(text) if isinstance(text, str) else text
    kind = "struct<lang:string,score:double,accepted:boolean>"
    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    if model is None:
        return unknown

    @F.arrow_udf(kind)
    def predict(texts: pa.Array) -> pa.Array:
        parts = []
        for batch in pieces(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text"):
            data, offsets = text_bytes(batch.column("text"))
            sums = np.zeros((len(model.languages), batch.num_rows))
            for own, gram in _by_text(data, offsets):
                for row, weights in zip(sums, model.table):
                    row += np.bincount(own, weights[gram], batch.num_rows)
            logits = (sums / np.maximum(np.diff(offsets), 1)).T + model.bias
            chance = _softmax(logits / model.temperature)
            best = chance.max(1)
            names = pc.take(pa.array(model.languages), pa.array(chance.argmax(1)))
            parts.append(
                pa.StructArray.from_arrays(
                    [names, pa.array(best), pa.array(best >= model.least_score)], ["lang", "score", "accepted"]
                )
            )
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("lang", pa.string()), ("score", pa.float64()), ("accepted", pa.bool_())]))

    return F.when(text.rlike(r"\p{L}"), predict(text)).otherwise(unknown)
