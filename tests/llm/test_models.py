"""Language identification and quality sampling on made-up words: held-out accuracy, odd rows and empty tables."""

from __future__ import annotations

import random

from orderlake.llm.importance_sampling import largest_keys_from, resample
from orderlake.llm.language_id import predict_language, train_language_model
from pyspark.sql import functions as F

SYLLABLES = {"aa": "ba ko mi lu te", "bb": "stra grind och welt", "cc": "ça été où née"}


def sentence(rng, lang, n):
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choice(parts) for _ in range(rng.randrange(1, 4))) for _ in range(n))


def test_languages_of_unseen_texts(spark):
    rng = random.Random(1)
    rows = [(i, sentence(rng, lang, rng.randrange(3, 60)), lang, i % 5 == 0) for i, lang in enumerate(["aa", "bb", "cc"] * 60)]
    odd = [(900, None, "aa", True), (901, "", None, True), (902, "12 -- !", "bb", False), (903, "é", None, False)]
    df = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, held boolean")
    model = train_language_model(df.filter("not held"), "doc_id", "text", "lang")
    got = {r.doc_id: r.p for r in df.select("doc_id", predict_language("text", model).alias("p")).collect()}
    held = [r for r in rows if r[3]]
    assert sum(got[i].lang == lang for i, _, lang, _ in held) >= 0.95 * len(held)
    assert [got[i].lang for i in (900, 901, 902)] == ["und"] * 3 and got[903].lang in SYLLABLES
    assert all(0 <= p.score <= 1 for p in got.values())
    assert train_language_model(df.limit(0), "doc_id", "text", "lang") is None
    assert df.select(predict_language("text", None).alias("p")).filter("p.lang <> 'und'").isEmpty()


def test_sample_keeps_targets_and_drops_what_they_avoid(spark):
    rng = random.Random(2)
    good = [(i, sentence(rng, "aa", 40)) for i in range(300)]
    bad = [(i, f"{sentence(rng, 'aa', 30)} vile nasty {sentence(rng, 'aa', 5)} vile") for i in range(300, 400)]
    odd = [(900, None), (901, ""), (902, good[0][1])]
    docs = spark.createDataFrame(good + bad + odd, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 300), 0) for i in range(0, 400, 2)], "doc_id long, quality int, toxic int")
    _, least, keys = resample(docs, labels)
    kept = {r.doc_id for r in keys.filter(F.col("sample_key") >= least).collect()}
    assert len(kept & {i for i, _ in good}) >= 295 and len(kept & {i for i, _ in bad}) <= 5 and {900, 901} <= kept
    key, least, keys = resample(docs, labels.limit(0))
    assert docs.filter(key >= least).count() == docs.count()


def test_sample_drops_repeated_phrases_and_random_letters(spark):
    rng = random.Random(5)
    good = [(i, sentence(rng, "aa", 60)) for i in range(400)]
    # Made-up junk: one phrase of ordinary words again and again, and words of random letters. None of it is labelled.
    phrases = [(i, " ".join(sentence(rng, "aa", 3).split() * 40)) for i in range(400, 430)]
    letters = [(i, " ".join("".join(rng.choices("bcdfghjklmnpqrstvwxz", k=6)) for _ in range(200))) for i in range(430, 460)]
    docs = spark.createDataFrame(good + phrases + letters, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, 400, 2)], "doc_id long, quality int, toxic int")
    _, least, keys = resample(docs, labels)
    kept = {r.doc_id for r in keys.filter(F.col("sample_key") >= least).collect()}
    assert len(kept & set(range(400))) >= 390
    assert len(kept & set(range(400, 430))) <= 1 and len(kept & set(range(430, 460))) <= 1


def test_largest_keys(spark):
    values = [random.Random(3).gauss(0, 20) for _ in range(500)] + [5.0, 5.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 77, 502):
        assert abs(largest_keys_from(df, "v", k) - sorted(values, reverse=True)[k - 1]) < 2e-6
    assert largest_keys_from(df, "v", 503) is None and largest_keys_from(df, "v", 0) is None
