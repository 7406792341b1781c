"""Numbered records in a shared folder, each number taken by one writer only.

A record is written aside and renamed to its number. The rename fails if another
writer has taken the number, so two jobs never both believe they were first. That
is all that key ranges and published table versions need to be safe without a
lock or a server. The folder's file system must rename a file in one step, as
HDFS does; plain object stores do not.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Taken(RuntimeError):
    """Another writer has written a record of this number."""


class Ledger:
    """The records 1, 2, 3, ... of one folder. Records are small: the session's driver reads them."""

    def __init__(self, spark: SparkSession, folder: str):
        self._jvm, self._gateway = spark._jvm, spark.sparkContext._gateway
        self._conf = spark._jsc.hadoopConfiguration()
        self.folder = folder.rstrip("/")
        self._files = self._path("").getFileSystem(self._conf)

    def _path(self, name: str) -> Any:
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}" if name else self.folder)

    def _has(self, number: int) -> bool:
        return number == 0 or self._files.exists(self._path(f"{number}.json"))

    def last(self) -> int:
        """The highest number written, 0 if none; found by halving, not by listing."""
        above = 1
        while self._has(above):
            above *= 2
        low = above // 2
        while above - low > 1:
            middle = (low + above) // 2
            low, above = (middle, above) if self._has(middle) else (low, middle)
        return low

    def read(self, number: int) -> dict[str, Any]:
        """The record of ``number``; 0 stands for an empty one."""
        if number == 0:
            return {}
        stream = self._files.open(self._path(f"{number}.json"))
        try:
            return json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def write(self, number: int, record: dict[str, Any]) -> None:
        """Write ``record`` under ``number``; raises :class:`Taken` if someone else has."""
        aside = self._path(f"_{uuid.uuid4().hex}")
        stream = self._files.create(aside)
        try:
            stream.write(bytearray(json.dumps(record), "utf-8"))
        finally:
            stream.close()
        context = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(aside.toUri(), self._conf)
        no_options = self._gateway.new_array(self._jvm.org.apache.hadoop.fs.Options.Rename, 0)
        try:
            context.rename(context.makeQualified(aside), context.makeQualified(self._path(f"{number}.json")), no_options)
        except Py4JJavaError as err:
            self._files.delete(aside, False)
            if "FileAlreadyExists" in err.java_exception.getClass().getName():
                raise Taken(f"{self.folder}: record {number} is taken") from None
            raise

    def add(self, make: Callable[[dict[str, Any]], dict[str, Any]]) -> dict[str, Any]:
        """Write what ``make`` gives for the last record as the next one, again if another writer was faster."""
        while True:
            number = self.last()
            record = make(self.read(number))
            try:
                self.write(number + 1, record)
                return record
            except Taken:
                continue


def reserve_keys(ledger: Ledger, n: int, owner: str = "", above: Callable[[], int] = lambda: 0) -> int:
    """Reserve ``n`` keys that no other caller gets; they follow the returned number.

    If the last range has the same ``owner`` (and it is named) and size, it is given again:
    a batch that is repeated gets the keys it had. ``above`` gives the largest key in use and
    is only asked for the first range. Keys that a failed job has reserved stay unused.
    """

    def next_range(last: dict[str, Any]) -> dict[str, Any]:
        if owner and (last.get("owner"), last.get("size")) == (owner, n):
            return last
        return {"reserved": (last["reserved"] if last else above()) + n, "size": n, "owner": owner}

    return ledger.add(next_range)["reserved"] - n
