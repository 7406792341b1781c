"""Which tokens of one tokenizer stand for which tokens of another, text by text.

Both tokenizers read the whole text. Their tokens are runs of the same bytes, so a
byte offset where tokens of both end cuts the text for both. Words are the cheapest
such cuts: where both have a token that begins with a space at the same offset, all
before is settled. These anchors split a text into windows, mostly single words. How
the tokens of a window correspond depends on nothing but its token ids, so every
worker remembers windows it has seen, and aligns only new ones byte by byte.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from orderlake.llm.hashing import pieces

REMEMBERED = 200_000  # windows a worker keeps before it starts afresh
FOUND = {"n_a": "bigint", "n_b": "bigint", "alignment": "string", "links": "array<struct<a:int,b:int>>"}
# How byte-level tokenizers split a text before they merge bytes.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACE = "▁"  # stands for a space in sentence pieces


def _byte_of_symbol() -> dict[str, int]:
    """The byte that each printable symbol stands for in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes follow from code point 256 on.
    """
    plain = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteLevelTokenizer:
    """A byte-level tokenizer from its JSON definition; special tokens in texts are plain text.

    In such vocabularies ids rise in the order in which pairs were merged, so they also
    serve as ranks.
    """

    def __init__(self, definition: bytes):
        from tiktoken import Encoding

        symbols = _byte_of_symbol()
        held = json.loads(definition)
        special = {t["content"] for t in held.get("added_tokens", []) if t["special"]}
        vocabulary = held["model"]["vocab"]
        self.bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            if token not in special:
                self.bytes[i] = bytes(symbols[c] for c in token)
        ranks = {token: i for i, token in enumerate(self.bytes) if token}
        self.model = Encoding("byte-level", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of a space and each text, which they always spell."""
        return [self.model.encode_to_numpy(f" {t}", disallowed_special=()) for t in texts]


class PieceTokenizer:
    """A sentence-piece tokenizer from its model file; it puts a space before each text by itself."""

    def __init__(self, definition: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=definition)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.bytes = [
            bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace(_SPACE, " ").encode() for i, name in enumerate(names)
        ]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of a space and each text. The model may rewrite a text first, so they need not spell it."""
        return self.model.encode(texts, return_type="numpy", num_threads=1)


@cache
def _tokenizer(definition: bytes, is_json: bool) -> ByteLevelTokenizer | PieceTokenizer:
    return ByteLevelTokenizer(definition) if is_json else PieceTokenizer(definition)


class Aligner:
    """Cuts token ids of two tokenizers into the smallest groups that stand for the same bytes.

    The first tokenizer's tokens must spell every text.
    """

    def __init__(self, a: ByteLevelTokenizer | PieceTokenizer, b: ByteLevelTokenizer | PieceTokenizer):
        self.sides = a, b
        self.widths = [np.array([len(t) for t in side.bytes], np.int64) for side in self.sides]
        self.spaced = [np.array([t[:1] == b" " for t in side.bytes]) for side in self.sides]
        self.a_size = len(a.bytes)
        # Each id in writing after every sign that may stand before it.
        self.written = [f"{sign}{i}" for signs, side in zip((("", ",", ";"), (",", "|")), self.sides) for sign in signs for i in range(len(side.bytes))]
        self.seen: dict[bytes, tuple[str, bytes, bytes]] = {}

    def _learn(self, new: list[bytes]) -> bool:
        """Align new windows of a text: each in writing, and the last ids of its groups on both sides.

        False, and nothing is remembered, if the two sides spell different bytes.
        """
        ids = np.frombuffer(b"".join(new), np.int32)
        tokens = ids[ids < 0] + np.int32(self.a_size), ids[ids >= 0]
        spelled = [b"".join(map(side.bytes.__getitem__, held.tolist())) for side, held in zip(self.sides, tokens)]
        if spelled[0] != spelled[1]:
            return False
        ends = [np.cumsum(width[held]) for width, held in zip(self.widths, tokens)]
        _, *last = np.intersect1d(*ends, assume_unique=True, return_indices=True)
        stops = np.cumsum([len(key) // 4 for key in new])
        a_stops = np.cumsum(ids < 0)[stops - 1]  # tokens of the first side up to the end of each window
        # Where groups begin, and how many tokens of the other side are written before each token.
        first, group = [np.zeros(len(held), np.int64) for held in tokens], []
        for begins, at in zip(first, last):
            begins[np.append(0, at[:-1] + 1)] = 1
            group.append(np.cumsum(begins) - 1)
        codes = np.empty(len(ids), np.int64)
        sign = 1 + first[0]
        sign[np.append(0, a_stops[:-1])] = 0
        codes[np.arange(len(tokens[0])) + np.append(0, last[1] + 1)[group[0]]] = sign * self.a_size + tokens[0]
        codes[np.arange(len(tokens[1])) + last[0][group[1]] + 1] = 3 * self.a_size + first[1] * len(self.sides[1].bytes) + tokens[1]
        parts = list(map(self.written.__getitem__, codes.tolist()))
        a_last, b_last = (held[at].tobytes() for held, at in zip(tokens, last))
        groups = (np.append(0, group[0][a_stops - 1] + 1) * 4).tolist()
        for key, (start, stop), (g, h) in zip(new, pairwise([0, *stops.tolist()]), pairwise(groups)):
            self.seen[key] = "".join(parts[start:stop]), a_last[g:h], b_last[g:h]
        return True

    def windows(self, a: np.ndarray, b: np.ndarray) -> list[tuple[str, bytes, bytes]]:
        """The windows of a text with the given tokens, in order; none if the tokens spell different texts."""
        starts, marked = [], []
        for ids, width, spaced in zip((a, b), self.widths, self.spaced):
            mark = np.flatnonzero(spaced[ids])
            steps = width[ids]
            starts.append((np.cumsum(steps) - steps)[mark])
            marked.append(mark)
        _, *shared = np.intersect1d(*starts, assume_unique=True, return_indices=True)
        i, k = (np.append(mark[at], len(ids)) for mark, at, ids in zip(marked, shared, (a, b)))
        # The text begins with a space, which is the first anchor.
        if i[0] or k[0]:
            return []
        # Ids of both sides, window by window, so that a slice holds a window's ids.
        both = np.empty(len(a) + len(b), np.int32)
        both[np.arange(len(a)) + np.repeat(k[:-1], np.diff(i))] = a.astype(np.int64) - self.a_size
        both[np.arange(len(b)) + np.repeat(i[1:], np.diff(k))] = b
        data, cuts = both.tobytes(), ((i + k) * 4).tolist()
        keys = [data[start:stop] for start, stop in pairwise(cuts)]
        found = list(map(self.seen.get, keys))
        new = list({key: None for key, known in zip(keys, found) if known is None})
        if not new:
            return found
        return list(map(self.seen.__getitem__, keys)) if self._learn(new) else []

    def align(self, texts: list[str | None]) -> list[pa.Array]:
        """For each text: its tokens on both sides, its groups in writing, and their last tokens as links."""
        if len(self.seen) > REMEMBERED:
            self.seen.clear()
        given = [i for i, t in enumerate(texts) if t]
        counts, written, last = np.zeros((3, len(texts)), np.int64), [""] * len(texts), ([], [])
        for i, a, b in zip(given, *(side.encode([texts[i] for i in given]) for side in self.sides)):
            windows = self.windows(a, b)
            if windows:
                found, *ends = zip(*windows)
                written[i] = ";".join(found)
                for side, held in zip(last, ends):
                    side.append(b"".join(held))
                counts[:, i] = len(a), len(b), len(last[0][-1]) // 4
        stops = np.concatenate([[0], np.cumsum(counts[2])]).astype(np.int32)
        a, b = (np.frombuffer(b"".join(side), np.int32) for side in last)
        ids = [pa.array(a), pa.array(b)]
        links = pa.ListArray.from_arrays(stops, pa.StructArray.from_arrays(ids, ["a", "b"]))
        return [pa.array(counts[0]), pa.array(counts[1]), pa.array(written, pa.string()), links]


def align_tokens(documents: DataFrame, first: str, second: str, text: str = "text") -> DataFrame:
    """The rows of ``documents`` without ``text``, with how the tokens of both tokenizers correspond.

    ``first`` and ``second`` are files of tokenizers: JSON definitions of byte-level
    ones, or sentence-piece models (``.model``). New columns, which replace any of the
    same names:

    - ``n_a``, ``n_b``: tokens of the first and of the second tokenizer;
    - ``alignment``: the ids of both for the same bytes, group by group, as in
      ``a1,a2|b1;a3|b2,b3`` (see :func:`groups`);
    - ``links``: the tokens (``a``, ``b``) that end at the same byte, the last ones of
      each group.

    A text that is NULL or empty has no tokens, and neither has one that a tokenizer
    does not give back byte for byte. A text is handled whole, so memory grows with the
    longest one.
    """
    kept = [c for c in documents.columns if c not in (text, *FOUND)]
    definitions = [(Path(file).read_bytes(), str(file).endswith(".json")) for file in (first, second)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*(_tokenizer(*definition) for definition in definitions))
        for batch in pieces(batches, "_text", 1 << 20):
            found = aligner.align(batch.column("_text").to_pylist())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *found], [*kept, *FOUND])

    rows = documents.select(*kept, F.col(text).alias("_text"))
    schema = rows.drop("_text").schema
    for name, kind in FOUND.items():
        schema = schema.add(name, DataType.fromDDL(kind))
    return rows.mapInArrow(run, schema)


def groups(alignment: str) -> Column:
    """An ``alignment`` as an array of (``a``, ``b``), the ids of both tokenizers for the same bytes."""

    def ids(group: Column, side: int) -> Column:
        return F.split(F.split_part(group, F.lit("|"), F.lit(side)), ",").cast("array<int>")

    listed = F.filter(F.split(alignment, ";"), lambda g: g != "")
    return F.transform(listed, lambda g: F.struct(ids(g, 1).alias("a"), ids(g, 2).alias("b")))


def link_counts(linked: DataFrame) -> DataFrame:
    """How often each pair (``a``, ``b``) is linked (``n``), and whether no other ``a`` is linked more often to ``b`` (``best``).

    Of two tokens that end together, one is the end of the other. So there are no
    more pairs than both vocabularies have bytes, however large the corpus is.
    """
    counts = linked.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy("b")))
