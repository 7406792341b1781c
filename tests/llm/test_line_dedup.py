"""Repeated lines against a comparison of all pairs."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import functions as F

from orderlake.llm.hashing import text_bytes
from orderlake.llm.line_dedup import _bands, _word_bands, _word_starts, without_repeated_lines


def expected(rows):
    """Texts after keeping the first line of each component, by comparing all lines."""
    lines = [(doc, at, line) for doc, text in sorted(rows) for at, line in enumerate((text or "").split("\n")) if line.strip()]
    sets = [{line[i : i + 5] for i in range(max(1, len(line) - 4))} for *_, line in lines]
    root = list(range(len(lines)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    gone = {lines[i][:2] for i in range(len(lines)) if find(i) != i}
    return {
        doc: text if text is None else "\n".join(x for at, x in enumerate(text.split("\n")) if (doc, at) not in gone)
        for doc, text in rows
    }


def made_up_rows():
    """Invented lines: edited copies of long and short lines, lines without spaces, blank and NULL."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9)))
    sentence = lambda n: " ".join(word() for _ in range(n))
    pool = []
    for n in (1, 2, 4, 7, 12, 30, 80):
        for _ in range(6):
            base = sentence(n)
            pool.append(base)
            for _ in range(4):
                at = rng.randrange(len(base))
                pool.append(base[:at] + rng.choice("xyz ") + base[at + 1 :])
    pool += ["語" * 3 + "文章" * 9 + str(i) for i in range(3)] + ["", "  ", "a", "a "]
    rows = [(i, "\n".join(rng.choice(pool) for _ in range(rng.randrange(1, 6)))) for i in range(120)]
    return rows + [(200, None), (201, ""), (202, "\n\n"), (203, rows[0][1])]


def test_matches_all_pairs(spark):
    rows = made_up_rows()
    df = spark.createDataFrame([(*r, "z", 0) for r in rows], "doc_id long, text string, line string, at int")
    got = without_repeated_lines(df.repartition(4)).collect()
    want = expected(rows)
    assert len(got) == len(rows) and got[0].line == "z"
    wrong = [r.doc_id for r in got if r.text != want[r.doc_id]]
    assert len(wrong) <= 0.03 * len(rows)  # bands may miss a pair in a hundred
    assert {r.doc_id: r.text for r in got}[200] is None


def test_empty_table(spark):
    assert not without_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect()


def test_much_edited_copies_of_one_line(spark):
    """Invented copies of a long line, each with many words replaced: most pairs are a little less than similar."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(6))
    base = [word() for _ in range(60)]
    edited = lambda words, share: [word() if rng.random() < share else w for w in words]
    copies = [edited(base, rng.choice((0.04, 0.13, 0.2))) for _ in range(150)]
    copies += [edited(words, 0.03) for words in copies[:40]]
    rows = [(i, " ".join(words)) for i, words in enumerate([base, *copies])]
    got = {r.doc_id: r.text for r in without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    want = expected(rows)
    assert 5 < sum(text != "" for text in want.values()) < 130
    assert all(got[k] for k, text in want.items() if text)  # what no line resembles stays
    assert sum(got[k] != text for k, text in want.items()) <= 0.03 * len(rows)


def test_bands_equal_those_of_expressions(spark):
    lines = [line for _, text in made_up_rows() for line in (text or "").split("\n")] + ["ab\tcd", " é 語文 x", "\u00a0a b"]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    found = F.regexp_extract_all("line", F.lit(r"(?s)(?=(\S.{0,7}))\S++\s*+"), F.lit(1))
    starts = F.sort_array(F.array_distinct(F.transform(found, lambda s: F.xxhash64(s))))
    rows = df.select("i", starts.alias("starts"), _bands(starts, "word").alias("bands")).orderBy("i").collect()
    hashes, first = _word_starts(*text_bytes(pa.array(lines)))
    assert [hashes[a:b].tolist() for a, b in zip(first, first[1:])] == [r.starts for r in rows]
    got = _word_bands(pa.array(lines)).to_pylist()
    assert got == [{"bands": r.bands, "few": len(r.starts) <= 8} for r in rows]
