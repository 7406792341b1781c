"""Secret scan against a plain search, and its randomness tests on made-up keys and names."""

from __future__ import annotations

import random
import re
import string

import pytest
from pyspark.sql import functions as F

from orderlake.llm.secret_scan import SHORTEST_KEY, matches, randomness, running_sums, secret_spans

# Every secret in this file is made up for the tests.
FORMS = {
    "assign": re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
    "access": re.compile("AKIA[A-Z0-9]+"),
    "hex": re.compile("[0-9a-f]+"),
}
LEAST = {"assign": lambda m: len(m[2]) >= 8, "access": lambda m: len(m[0]) >= 16, "hex": lambda m: len(m[0]) >= 32}
BASE64 = string.ascii_letters + string.digits + "+/"


def plain_search(text):
    found = [(m.start(), i, m.end(), kind) for i, (kind, form) in enumerate(FORMS.items()) for m in form.finditer(text or "") if LEAST[kind](m)]
    return [(start, stop, kind) for start, _, stop, kind in sorted(found)]


def spans_of(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: [tuple(s) for s in r.spans] for r in secret_spans(df).collect()}


def key(rng, alphabet, n):
    while True:
        made = "".join(rng.choices(alphabet, k=n))
        if re.search("[0-9]", made) and re.search("[a-zA-Z]", made):
            return made


def test_known_forms_match_a_plain_search(spark):
    rng = random.Random(3)
    parts = ["token", "Secret", "API_KEY", "passwd", "=", ":", " ", '"', "'", "abc", "AKIA", "Z9" * 6, "0f" * 8, "ab12cd34", "\n", "é", "\U0001f511", "."]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(400)]
    texts += [None, "", "token=abc: abcdefghij", "token = secret = abcdefgh", "AKIA" * 8, "\u017fecret=abcdefgh", "f" * 31, "f" * 5000]
    texts += ["token=abcdefgh " * 1500, texts[0]]
    got = spans_of(spark, texts)
    assert {i: [s for s in got[i] if s[2] != "random"] for i in got} == {i: plain_search(t) for i, t in enumerate(texts)}


@pytest.mark.parametrize("size", [0, 1, 511, 512, 513, 2000])
def test_running_sums(spark, size):
    numbers = list(range(size))
    df = spark.createDataFrame([(numbers,)], "n array<long>")
    assert df.select(running_sums(F.col("n"))).first()[0] == [sum(numbers[: i + 1]) for i in range(size)]


def test_random_keys_are_found_and_names_are_not(spark):
    rng = random.Random(7)
    syllables = ["ta", "re", "on", "the", "ing", "er", "an", "st", "ion", "al", "Set", "Get", "is", "ment", "Data"]
    keys = [key(rng, alphabet, rng.randrange(24, 80)) for alphabet in (BASE64, string.digits + string.ascii_lowercase, string.ascii_uppercase + "234567") for _ in range(100)]
    names = ["".join(rng.choices(syllables, k=20)) + "Set" + str(rng.randrange(10)) for _ in range(300)]
    got = spans_of(spark, [f"see {t} there" for t in keys + names])
    found = [bool([s for s in got[i] if s[2] == "random"]) for i in range(len(keys) + len(names))]
    assert sum(found[: len(keys)]) >= 0.95 * len(keys)
    assert sum(found[len(keys) :]) <= 0.05 * len(names)
    whole = next(i for i in range(len(keys)) if found[i])
    assert got[whole][0][:2] == (4, 4 + len(keys[whole]))


def test_p_values_of_random_strings_are_even(spark):
    rng = random.Random(11)
    rows = [(key(rng, BASE64, 64) + "==",) for _ in range(2000)] + [("onlyletters" * 3,), ("1" * SHORTEST_KEY,)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(randomness(F.col("s"))).collect()]
    assert got[-2:] == [None, None]
    p = [2**-x for x in got[:-2]]
    assert all(abs(sum(x <= level for x in p) / len(p) - level) < 0.05 for level in (0.1, 0.3, 0.5, 0.8))


def test_empty_table_and_clashing_names(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, spans string, random int")
    assert secret_spans(empty).collect() == []
    odd = spark.createDataFrame([(None, "secret: 'abcdefgh'", "x", 1, 2)] * 2, "doc_id long, text string, spans string, random int, known int")
    assert [[tuple(s) for s in r.spans] for r in secret_spans(odd).collect()] == [[(0, 17, "assign")]] * 2
    assert matches(odd, "text", "e", "m").first().m[0].start == 1
