"""Document lengths of flat token files.

A flat file holds token ids of a fixed width, one document after the other, with
an end-of-document id after each and no index. Spark's text reader splits files
into ranges wherever they are stored; its line separator is the end id's first
byte, so no task holds a whole file. Ranges are cut into blocks that are searched
for the end id independently; running sums over each file's blocks then tell
every block where it lies and where the document it starts in began.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.session import spool

BLOCK_TOKENS = 1 << 20


def _joined(lines: pa.Array, separator: int) -> np.ndarray:
    """The bytes of all lines, each followed by the separator."""
    offsets = np.frombuffer(lines.buffers()[1], np.int32)[lines.offset : lines.offset + len(lines) + 1].astype(np.int64)
    data = np.frombuffer(lines.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    out = np.full(len(data) + len(lines), separator, np.uint8)
    out[np.arange(len(data)) + np.repeat(np.arange(len(lines)), np.diff(offsets))] = data
    return out


def _places(block: np.ndarray, end: bytes) -> np.ndarray:
    """Where ``end`` begins, at any alignment; at the block's edge as far as its bytes can tell."""
    at = np.flatnonzero(block == end[0])
    for k in range(1, len(end)):
        at = at[(at + k >= len(block)) | (block[np.minimum(at + k, len(block) - 1)] == end[k])]
    return at


def document_lengths(spark: SparkSession, path: str, end_id: int, width: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document: ``path``, ``place`` in the file from 0, and ``n_tokens``, the end id not counted.

    ``width`` is the bytes of an id, stored little-endian. An empty document has
    0 tokens. Tokens after the last end id are one more document. Bytes beyond
    the last whole id are ignored. ``path`` is written as in Spark's
    ``_metadata.file_path``. Files may have any size, as long as the end id's
    first byte comes at least once in 2 GB.
    """
    end = end_id.to_bytes(width, "little")
    reader = spark.read.option("lineSep", end[:1].decode("latin-1")).option("encoding", "ISO-8859-1")
    lines = reader.text(path).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("start"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("value").cast("binary").alias("line"),
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            paths, starts = batch.column("path").to_pylist(), batch.column("start").to_numpy()
            changes = [i for i in range(1, len(paths)) if starts[i] != starts[i - 1] or paths[i] != paths[i - 1]]
            for first, stop in zip([0, *changes], [*changes, len(paths)]):
                data = _joined(batch.column("line").slice(first, stop - first), end[0])
                blocks = [data[i : i + block_tokens * width] for i in range(0, len(data), block_tokens * width)]
                n = len(blocks)
                about = [batch.column(c).take(pa.array([first] * n)) for c in ("path", "start", "file_size")]
                found = [
                    pa.array(range(number, number + n), pa.int64()),
                    pa.array([len(b) for b in blocks], pa.int64()),
                    pa.array([b[: width - 1].tobytes() for b in blocks], pa.binary()),
                    pa.array([_places(b, end) for b in blocks], pa.list_(pa.int64())),
                ]
                number += n
                yield pa.RecordBatch.from_arrays([*about, *found], ["path", "start", "file_size", "block", "size", "head", "ends"])

    found = spool(
        lines.mapInArrow(search, "path string, start long, file_size long, block long, size long, head binary, ends array<long>"), "ends"
    )
    in_order = Window.partitionBy("path").orderBy("start", "block")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    # The reader leaves out a byte order mark of three bytes, should the first ids look like one.
    totals = found.groupBy("path").agg(F.when(F.sum("size") < F.max("file_size"), 3).otherwise(0).alias("skipped"))
    following = F.concat(F.lit(b""), *[F.coalesce(F.lead("head", i).over(in_order), F.lit(b"")) for i in range(1, width)])
    located = found.join(totals, "path").select(
        "path", "start", "block", "size", "file_size", "ends",
        (F.coalesce(F.sum("size").over(before), F.lit(0)) + F.col("skipped")).alias("base"),
        following.alias("following"),
    )

    def is_end(at: Column) -> Column:
        beyond = F.greatest(at + width - F.col("size"), F.lit(0)).cast("int")
        rest = F.substring(F.lit(end), F.lit(width + 1) - beyond, beyond) == F.substring("following", F.lit(1), beyond)
        place = F.col("base") + at
        return (place % width == 0) & (place + width <= F.col("file_size")) & ((beyond == 0) | rest)

    placed = located.select(
        "path", "start", "block", "file_size",
        F.transform(F.filter("ends", is_end), lambda at: ((F.col("base") + at) / width).cast("long")).alias("ends"),
    )
    carried = placed.select(
        "path",
        F.coalesce(F.max(F.array_max("ends")).over(before), F.lit(-1)).alias("last"),
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("earlier"),
        "ends",
    )
    whole = carried.select("path", "last", "earlier", "ends", F.posexplode("ends").alias("i", "end")).select(
        "path",
        (F.col("earlier") + F.col("i")).alias("place"),
        (F.col("end") - F.coalesce(F.when(F.col("i") > 0, F.get("ends", F.col("i") - 1)), "last") - 1).alias("n_tokens"),
    )
    rest = placed.groupBy("path").agg(
        F.sum(F.size("ends")).alias("place"),
        (F.floor(F.max("file_size") / width) - F.coalesce(F.max(F.array_max("ends")), F.lit(-1)) - 1).alias("n_tokens"),
    )
    return whole.unionByName(rest.filter("n_tokens > 0"))
