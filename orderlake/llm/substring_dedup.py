"""Removing long byte strings that an earlier document already has.

Documents are dealt to shards, and what shards tell each other is kept small. In
each string of ``length`` bytes, the 16 bytes with the smallest hash are its
anchor; neighbouring strings mostly have the same one and form a run. Equal
strings have equal anchors, wherever they are.

1. Each shard sends every distinct run once, as a hash with the smallest document
   that has it. Runs meet by ranges of mixed anchors. One that an earlier document has
   too is settled as a whole.
2. Where different runs share an anchor, which is mostly at the edges of repeats,
   their bytes are sent. Their suffixes are put in order by prefix doubling: the
   order by 8 bytes gives ranks, and two ranks side by side give the order by twice
   as many (Larsson and Sadakane, "Faster Suffix Sorting", 2007). Suffixes of equal
   rank share the whole string.
3. Each shard looks its runs up in the sorted answers by binary search.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.hashing import mix, text_bytes

LENGTH = 50  # bytes that must agree
SHARD_BYTES = 4 << 20
_AT_ONCE = 1 << 18
_RUNS_AT_ONCE = 1 << 13
_ANCHOR = 16
_SHARDS_A_RANGE = 2
_ANSWER = "shard int, runs binary, least binary, masks binary"


def _words(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position as one number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)


def string_ranks(data: np.ndarray, length: int, at: np.ndarray) -> np.ndarray:
    """Rank of the ``length``-byte string at each position of ``at``; ``length`` is at least 8."""
    steps, reach = [], 8
    while reach < length:
        steps.append(min(reach, length - reach))
        reach += steps[-1]
    asked = [np.zeros(len(data), bool)]
    asked[0][at] = True
    for step in reversed(steps):  # a string's rank takes those of two shorter ones
        asked.insert(0, asked[0].copy())
        asked[0][step:] |= asked[1][:-step]
    ranks, places = np.zeros(len(data), np.uint64), np.flatnonzero(asked[0])
    ranks[places] = np.unique(_words(data)[places], return_inverse=True)[1]
    for step, some in zip(steps, asked[1:]):
        places = np.flatnonzero(some)
        pairs = ranks[places] << np.uint64(32) | ranks[places + step]
        ranks[places] = np.unique(pairs, return_inverse=True)[1]
    return ranks[at].astype(np.int64)


def _positions(offsets: np.ndarray, length: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Of ``n`` positions: the text each lies in, and those whose string ends in the same text."""
    own = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    return own, np.flatnonzero(np.arange(n) + length <= offsets[own + 1])


def _keys(words: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length``-byte string at each of the positions."""
    out = np.zeros(len(at), np.uint64)
    for step in [*range(0, length - 7, 8), length - 8]:
        out = mix(out + words[at + step]) * np.uint64(0xD6E8FEB86659FD93)
    return out


def _runs_at_once(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings with one anchor: its hash, the run's hash, first and last string, and text.

    A run has no more strings than an anchor can serve, so its first and last
    string cover all its bytes.
    """
    n, most = len(data) - length + 1, length - _ANCHOR + 1
    own, whole = _positions(offsets, length, max(n, 0))
    if not len(whole):
        return tuple(np.empty(0, kind) for kind in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    words = _words(data)
    least, reach = mix(words[:-8] * np.uint64(0xD6E8FEB86659FD93) + words[8:])[: len(data) - _ANCHOR + 1], 1
    while reach < most:
        step = min(reach, most - reach)
        least, reach = np.minimum(least[:-step], least[step:]), reach + step
    anchors, own = least[whole], own[whole]
    new = np.ones(len(whole), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (own[1:] != own[:-1])
    begin = np.flatnonzero(new)
    new[(np.arange(len(whole)) - np.repeat(begin, np.diff(np.append(begin, len(whole))))) % most == 0] = True
    begin = np.flatnonzero(new)
    first, last = whole[begin], whole[np.append(begin[1:], len(whole)) - 1]
    spread = (last - first).astype(np.uint64)
    return anchors[begin], mix(_keys(words, first, length) + mix(_keys(words, last, length) + spread)), first, last, own[begin]


def _runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """:func:`_runs_at_once` over a few texts at a time, as it needs some hundred bytes for each of theirs."""
    parts, i = [_runs_at_once(data[:0], offsets[:1], length)], 0
    while i < len(offsets) - 1:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + _AT_ONCE, "right")) - 1)
        start = offsets[i]
        anchors, runs, first, last, own = _runs_at_once(data[start : offsets[j]], offsets[i : j + 1] - start, length)
        parts.append((anchors, runs, first + start, last + start, own + i))
        i = j
    return tuple(np.concatenate(column) for column in zip(*parts))


def _first_of(*keys: np.ndarray) -> np.ndarray:
    """Positions of the first row of each distinct value of all keys but the last, by which rows are ordered."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys[:-1]:
        new[1:] |= key[order][1:] != key[order][:-1]
    return order[new]


def _packed(part: np.ndarray) -> bytes:
    """Numbers as bytes: the first byte of all, then the second, so that the zeros of small ones compress."""
    return part.reshape(-1).view(np.uint8).reshape(-1, part.itemsize).T.tobytes()


def _unpacked(packed: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)


def _joined(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a column of packed arrays, and the row that each is from."""
    parts = [_unpacked(b, kind) for b in column.to_pylist()]
    return np.concatenate([np.empty(0, kind), *parts]), np.repeat(np.arange(len(parts)), [len(p) for p in parts])


def _dealt(to: np.ndarray, columns: dict[str, np.ndarray], **same: int) -> dict[str, list]:
    """A row for each value of ``to``, with its part of each column packed."""
    order = np.argsort(to, kind="stable")
    values, starts = np.unique(to[order], return_index=True)
    out = {name: [_packed(part) for part in np.split(column[order], starts[1:])][: len(values)] for name, column in columns.items()}
    return {"to": values.tolist()} | {name: [value] * len(values) for name, value in same.items()} | out


def _table(rows: dict[str, list], first: str) -> pa.Table:
    kinds = {name: pa.int32() if name in ("to", "shard") else pa.binary() for name in rows}
    return pa.table({first if name == "to" else name: pa.array(values, kinds[name]) for name, values in rows.items()})


def _range_of(anchors: np.ndarray, ranges: int) -> np.ndarray:
    """The range each anchor is in. Anchors are the least of many hashes, so they are mixed again to fill all ranges alike."""
    return ((mix(anchors) >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def _found(keys: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each asked value is among the keys, and whether it is there at all."""
    if not len(keys):
        return np.zeros(len(asked), np.int64), np.zeros(len(asked), bool)
    order = np.argsort(keys)
    at = order[np.minimum(np.searchsorted(keys, asked, sorter=order), len(keys) - 1)]
    return at, keys[at] == asked


def _earlier(texts: np.ndarray, docs: np.ndarray, n: np.ndarray, length: int) -> np.ndarray:
    """For each run, a bit for each of its ``n`` strings that a run of a smaller document has too."""
    run = np.repeat(np.arange(len(n)), n)
    place = np.arange(len(run)) - np.repeat(np.cumsum(n) - n, n)
    strings = string_ranks(texts.reshape(-1), length, run * texts.shape[1] + place)
    least = np.full(strings.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, strings, docs[run])
    hit = least[strings] < docs[run]
    masks = np.zeros(len(n), np.uint64)
    np.bitwise_or.at(masks, run[hit], np.uint64(1) << place[hit].astype(np.uint64))
    return masks


def repeated_strings_removed(
    documents: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """One row per document: ``id``, ``n_bytes``, ``spans`` and ``kept``.

    A byte is removed if a string of ``length`` bytes covers it that also starts
    in a document with a smaller ``key``, an integer. Texts count as UTF-8;
    strings never cross documents and are judged on the texts as they came in.
    ``spans`` lists the maximal removed runs (``start``, ``stop``), ``kept`` has
    the other bytes. ``length`` is from 24 to 79. NULL counts as empty; texts shorter than ``length`` stay whole.
    """
    docs = documents.select(F.col(key).cast("long").alias("id"), F.coalesce(F.encode(text, "UTF-8"), F.lit(b"")).alias("bytes"))
    total = docs.agg(F.sum(F.length("bytes"))).first()[0] or 0
    shards = max(1, -(-total // shard_bytes))
    ranges = -(-shards // _SHARDS_A_RANGE)
    docs = docs.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))

    def opened(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        table = table.combine_chunks()
        return table["id"].to_numpy(), *text_bytes(table["bytes"].combine_chunks() if table.num_rows else pa.array([], pa.binary()))

    def collect(table: pa.Table) -> pa.Table:
        ids, data, offsets = opened(table)
        anchors, runs, _, _, own = _runs(data, offsets, length)
        one = _first_of(runs, ids[own])
        columns = {"anchors": anchors[one].astype(np.uint32), "runs": runs[one], "least": ids[own[one]]}
        return _table(_dealt(_range_of(anchors[one], ranges), columns, shard=table["shard"][0].as_py()), "range")

    def settle(table: pa.Table) -> pa.Table:
        anchors, row = _joined(table["anchors"], np.uint32)
        runs, docs_of = _joined(table["runs"], np.uint64)[0], _joined(table["least"], np.int64)[0]
        one = _first_of(anchors, runs, docs_of)
        new = np.zeros(len(runs), bool)
        new[one] = True
        order = np.lexsort((docs_of, runs, anchors))
        group = np.cumsum(new[order]) - 1
        least = np.empty(len(runs), np.int64)
        least[order] = docs_of[one][group]
        _, which, kinds = np.unique(anchors[one], return_inverse=True, return_counts=True)
        shared = np.empty(len(runs), bool)
        shared[order] = (kinds[which] > 1)[group]
        told = (least < docs_of) | shared
        to = table["shard"].to_numpy()[row[told]]
        return _table(_dealt(to, {"runs": runs[told], "least": least[told], "masks": np.zeros(told.sum(), np.uint64)}), "shard")

    def contested(docs: pa.Table, answers: pa.Table) -> pa.Table:
        ids, data, offsets = opened(docs)
        anchors, runs, first, last, own = _runs(data, offsets, length)
        asked, least = _joined(answers["runs"], np.uint64)[0], _joined(answers["least"], np.int64)[0]
        one = _first_of(runs, ids[own])
        at, known = _found(asked, runs[one])
        one = one[known][least[at[known]] == ids[own[one[known]]]]
        to, width = _range_of(anchors[one], ranges), 2 * length
        # Each run's bytes in a row of fixed width; what follows them is not looked at.
        padded = np.concatenate([data, np.zeros(width, np.uint8)])
        texts = padded[first[one][:, None] + np.arange(width)] if len(one) else np.empty((0, width), np.uint8)
        texts[np.arange(width) >= (last - first)[one][:, None] + length] = 0
        columns = {"anchors": anchors[one].astype(np.uint32), "runs": runs[one], "least": ids[own[one]]}
        columns |= {"n": (last - first)[one].astype(np.uint8) + np.uint8(1), "texts": texts}
        shard = docs["shard"][0].as_py() if docs.num_rows else 0
        return _table(_dealt(to, columns, shard=shard), "range")

    def compare(table: pa.Table) -> pa.Table:
        runs, row = _joined(table["runs"], np.uint64)
        docs_of, n = _joined(table["least"], np.int64)[0], _joined(table["n"], np.uint8)[0].astype(np.int64)
        anchors, texts = _joined(table["anchors"], np.uint32)[0], _joined(table["texts"], np.uint8)[0].reshape(-1, 2 * length)
        # Equal strings have one anchor, so a few anchors at a time will do.
        order = np.argsort(anchors)
        new = np.flatnonzero(np.diff(anchors[order])) + 1
        masks = np.zeros(len(runs), np.uint64)
        for part in np.split(order, np.unique(new[np.searchsorted(new, np.arange(_RUNS_AT_ONCE, new[-1:].sum(), _RUNS_AT_ONCE))])):
            masks[part] = _earlier(texts[part], docs_of[part], n[part], length)
        told = masks > 0
        to = table["shard"].to_numpy()[row[told]]
        return _table(_dealt(to, {"runs": runs[told], "least": docs_of[told], "masks": masks[told]}), "shard")

    def remove(docs: pa.Table, answers: pa.Table) -> pa.Table:
        ids, data, offsets = opened(docs)
        _, runs, first, last, own = _runs(data, offsets, length)
        doc = ids[own]
        least = np.empty(len(runs), np.int64)
        order, one = np.lexsort((doc, runs)), _first_of(runs, doc)
        new = np.zeros(len(runs), bool)
        new[one] = True
        least[order] = doc[one][np.cumsum(new[order]) - 1]
        asked, lower = _joined(answers["runs"], np.uint64)[0], _joined(answers["least"], np.int64)[0]
        masks = _joined(answers["masks"], np.uint64)[0]
        whole = masks == 0
        at, known = _found(asked[whole], runs)
        least[known] = np.minimum(least[known], lower[whole][at[known]])
        at, part = _found(asked[~whole], runs)
        part &= least == doc
        bits = np.zeros(len(runs), np.uint64)
        bits[part] = masks[~whole][at[part]]
        covered = np.zeros(len(data) + 1, np.int64)
        gone = least < doc
        np.add.at(covered, first[gone], 1)
        np.add.at(covered, last[gone] + length, -1)
        for k in range(length - _ANCHOR + 1):
            hit = first[bits >> np.uint64(k) & np.uint64(1) > 0] + k
            np.add.at(covered, hit, 1)
            np.add.at(covered, hit + length, -1)
        gone = np.cumsum(covered)[:-1] > 0
        rows = []
        for i, a, b in zip(ids, offsets[:-1], offsets[1:]):
            edge = np.diff(gone[a:b].astype(np.int8), prepend=0, append=0)
            spans = [{"start": s, "stop": e} for s, e in zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1))]
            rows.append({"id": i, "n_bytes": b - a, "spans": spans, "kept": data[a:b][~gone[a:b]].tobytes()})
        span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
        return pa.Table.from_pylist(rows, pa.schema([("id", pa.int64()), ("n_bytes", pa.int64()), ("spans", pa.list_(span)), ("kept", pa.binary())]))

    # One plan, nothing stored on the way: its steps share one shuffle of the documents.
    lists = docs.groupBy("shard").applyInArrow(collect, "range int, shard int, anchors binary, runs binary, least binary")
    settled = lists.groupBy("range").applyInArrow(settle, _ANSWER)
    texts = (
        docs.groupBy("shard")
        .cogroup(settled.groupBy("shard"))
        .applyInArrow(contested, "range int, shard int, anchors binary, runs binary, least binary, n binary, texts binary")
    )
    answers = settled.unionByName(texts.groupBy("range").applyInArrow(compare, _ANSWER))
    return (
        docs.groupBy("shard")
        .cogroup(answers.groupBy("shard"))
        .applyInArrow(remove, "id long, n_bytes long, spans array<struct<start:long,stop:long>>, kept binary")
    )
