"""Token alignment against groups cut by comparing byte offsets one by one."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from pathlib import Path

import pytest

from orderlake.llm import queries, token_alignment
from orderlake.llm.token_alignment import ByteLevelTokenizer, PieceTokenizer, align_tokens, groups

FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"
TEXTS = [
    "The quick brown fox, unbelievably, jumps over 1234 dogs.",
    "Donaudampfschifffahrt na\u00efve \U0001f600\U0001f1eb\U0001f1f7 \u6f22\u5b57\u3068 kana",
    "  two  spaces and a tab\tand lines\n\nhere ",
    "full width \uff21 and \ufb01 ligature",
    "<|endoftext|> </s> <0x41> \u2581 marks",
    "x", " ", "", None, "a" * 3000, "word " * 5000 + "end", "The quick brown fox",
]


@pytest.fixture(scope="module")
def tokenizers():
    folder = Path(os.environ["TOKENIZER_DIR"])
    return [made((folder / file).read_bytes()) for made, file in zip((ByteLevelTokenizer, PieceTokenizer), FILES)]


def groups_by_offset(tokenizers, text):
    if not text:
        return []
    data, sides = b" " + text.encode(), []
    for t in tokenizers:
        ids = t.encode([text])[0].tolist()
        if b"".join(t.bytes[i] for i in ids) != data:
            return []
        sides.append(ids)
    out, at, place = [], [0, 0], [0, 0]
    group = ([], [])
    while place[0] < len(sides[0]) or place[1] < len(sides[1]):
        side = 0 if at[0] <= at[1] and place[0] < len(sides[0]) else 1
        token = sides[side][place[side]]
        group[side].append(token)
        at[side] += len(tokenizers[side].bytes[token])
        place[side] += 1
        if at[0] == at[1]:
            out.append(group)
            group = ([], [])
    return out


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_groups_match_offsets(spark, tokenizers, monkeypatch):
    paths = [f"{os.environ['TOKENIZER_DIR']}/{file}" for file in FILES]
    found = align_tokens(frame(spark, TEXTS).repartition(2), *paths).withColumn("groups", groups("alignment"))
    got = {r.doc_id: [(g.a, g.b) for g in r.groups] for r in found.collect()}
    want = {i: groups_by_offset(tokenizers, t) for i, t in enumerate(TEXTS)}
    assert got == want
    assert sum(map(bool, want.values())) >= 6
    aligner = token_alignment.Aligner(*tokenizers)
    monkeypatch.setattr(token_alignment, "REMEMBERED", 3)
    for text in TEXTS:
        links = aligner.align([text])[3].to_pylist()[0]
        assert [(g["a"], g["b"]) for g in links] == [(a[-1], b[-1]) for a, b in groups_by_offset(tokenizers, text)]


def test_texts_that_a_tokenizer_rewrites_have_no_tokens(tokenizers):
    aligner = token_alignment.Aligner(*tokenizers)

    class Rewriting(PieceTokenizer):
        def encode(self, texts):
            return super().encode([t.replace("lost", "").replace("swap", "paws") for t in texts])

    aligner.sides[1].__class__ = Rewriting
    try:
        found = aligner.align(["all is well", "lost at first", "at last lost", "a swap here", "lost", "all is well"])
    finally:
        aligner.sides[1].__class__ = PieceTokenizer
    assert [n > 0 for n in found[0].to_pylist()] == [True, False, False, False, False, True]


def test_byte_level_ids_match_the_definition(tokenizers):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{FILES[0]}")
    plain.encode_special_tokens = True
    rng = random.Random(4)
    signs = "aeinrst'TSdlm \n\t09.,-\u00e9\u00fc\u00df\u6f22\U0001f600<|>_\u00a0\u0301"
    texts = [t for t in TEXTS if t] + ["".join(rng.choices(signs, k=rng.randrange(1, 200))) for _ in range(3000)]
    assert [ids.tolist() for ids in tokenizers[0].encode(texts)] == [plain.encode(f" {t}", add_special_tokens=False).ids for t in texts]


def test_report_matches_counts_in_memory(spark, tokenizers, tmp_root):
    frame(spark, TEXTS).write.parquet(f"{tmp_root}/documents.parquet")
    groups = {i: groups_by_offset(tokenizers, t) for i, t in enumerate(TEXTS)}
    counts = Counter((a[-1], b[-1]) for found in groups.values() for a, b in found)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    for r in queries.aligned_tokens(spark, tmp_root).collect():
        found = groups[r.doc_id]
        pairs = [(a[-1], b[-1]) for a, b in found]
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found)
        assert tuple(r) == (
            r.doc_id, sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), len(pairs),
            sum(counts[p] == most[p[1]] for p in pairs), sum(counts[p] for p in pairs),
            hashlib.sha256(written.encode()).hexdigest() if found else "",
        )


def test_empty_table_and_clashing_names(spark):
    paths = [f"{os.environ['TOKENIZER_DIR']}/{file}" for file in FILES]
    schema = "doc_id long, text string, links int, a string, b string"
    assert align_tokens(spark.createDataFrame([], schema), *paths).collect() == []
    got = align_tokens(spark.createDataFrame([(None, "x", 1, "p", None)] * 2, schema), *paths).collect()
    assert [(r.doc_id, r.a, r.b, len(r.links)) for r in got] == [(None, "p", None, 1)] * 2
