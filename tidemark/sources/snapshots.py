"""Several stored tables that change together.

A folder of tables has a list of the Parquet folders that make up each table. New data goes
to new folders, and writing a new list, which is a single Spark write, switches all tables at
once. Whoever reads sees the old state or the new one, never a mixture. A run that stops
halfway has changed nothing and is simply started again.

A table is either replaced part by part, such as a mart by month, or kept as a log to which
every run adds. Logs are merged in steps: of MERGE_AFTER folders with the same number of
merges behind them, one is made. So a row is written again only a few times, however many
runs follow, and a log never has more than a few dozen folders.
"""

from __future__ import annotations

import os
import threading
import uuid
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.sources.storage import committed_folders, remove_folder, subfolders

MERGE_AFTER = 8
LIST = "table string, part string, merges int, path string, runs array<string>"


class Piece(NamedTuple):
    """A folder with rows of a table. `merges` says how often they were merged."""

    table: str
    part: str
    merges: int
    path: str


class Snapshots:
    """The tables in folder `root`. One run changes them at a time; within it, different
    tables may be written at the same time."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, StructType | str]) -> None:
        self.spark, self.root = spark, root
        self.schemas = {name: StructType.fromDDL(s) if isinstance(s, str) else s for name, s in schemas.items()}
        self._lists = os.path.join(root, "lists")
        self._written: list[str] = []
        self._lock = threading.Lock()
        self.reload()

    def reload(self) -> None:
        """Go back to the last state that was committed."""
        lists = committed_folders(self.spark, self._lists)
        self._number = int(lists[-1].split("-")[0]) + 1 if lists else 0
        rows = self.spark.read.schema(LIST).json(os.path.join(self._lists, lists[-1])).collect() if lists else []
        self.pieces = [Piece(r.table, r.part, r.merges, r.path) for r in rows if r.table]
        self.runs = {run for r in rows if not r.table for run in r.runs}

    def clear(self) -> None:
        """Start from empty tables; the stored ones stay until the next commit."""
        self.pieces = []

    def read(self, table: str, parts: Iterable[str] | None = None) -> DataFrame:
        """A table, or some of its parts, as it stands in this run."""
        wanted = None if parts is None else set(parts)
        paths = [os.path.join(self.root, p.path) for p in self.pieces if p.table == table and (wanted is None or p.part in wanted)]
        if not paths:
            return self.spark.createDataFrame([], self.schemas[table])
        return self.spark.read.schema(self.schemas[table]).parquet(*paths)

    def _exchange(self, old: Callable[[Piece], bool], new: list[Piece]) -> None:
        with self._lock:
            self.pieces = [p for p in self.pieces if not old(p)] + new

    def _new_folder(self, table: str) -> str:
        """Name of a new folder for rows of the table, below root."""
        name = os.path.join("data", f"{table}-{uuid.uuid4().hex[:12]}")
        self._written.append(os.path.join(self.root, name))
        return name

    def _write(self, table: str, rows: DataFrame) -> str:
        name = self._new_folder(table)
        rows.write.parquet(os.path.join(self.root, name))
        return name

    def replace(self, table: str, rows: DataFrame) -> None:
        """Give the table new contents."""
        name = self._write(table, rows.select(*self.schemas[table].names))
        self._exchange(lambda p: p.table == table, [Piece(table, "", 0, name)])

    def replace_parts(self, table: str, rows: DataFrame, column: str, parts: Iterable[str]) -> None:
        """Give some parts of the table new contents; the others stay where they are.

        A part is the rows with one value of `column`; parts without rows vanish.
        """
        parts = set(parts)
        name = self._new_folder(table)
        rows = rows.select(*self.schemas[table].names, F.col(column).alias("part"))
        rows.hint("rebalance", "part").write.partitionBy("part").parquet(os.path.join(self.root, name))
        found = subfolders(self.spark, os.path.join(self.root, name), "part=*")
        new = [Piece(table, f.removeprefix("part="), 0, os.path.join(name, f)) for f in found]
        self._exchange(lambda p: p.table == table and p.part in parts, new)

    def add(self, table: str, rows: DataFrame, merged: Callable[[DataFrame], DataFrame]) -> None:
        """Add rows to a log. `merged` gives the rows that stand for many added ones."""
        columns = self.schemas[table].names
        self._exchange(lambda p: False, [Piece(table, "", 0, self._write(table, rows.select(*columns)))])
        merges = 0
        while len(full := [p for p in self.pieces if p.table == table and p.merges == merges]) >= MERGE_AFTER:
            old = self.spark.read.schema(self.schemas[table]).parquet(*(os.path.join(self.root, p.path) for p in full))
            name = self._write(table, merged(old).select(*columns))
            merges += 1
            self._exchange(full.__contains__, [Piece(table, "", merges, name)])

    def commit(self, run: str) -> None:
        """Switch all tables to the state of this run, and note that it is done."""
        self.runs.add(run)
        rows = [(*p, None) for p in self.pieces] + [(None, None, None, None, sorted(self.runs))]
        name = f"{self._number:010d}-{uuid.uuid4().hex[:8]}"
        self.spark.createDataFrame(rows, LIST).coalesce(1).write.json(os.path.join(self._lists, name))
        self._number += 1
        self._written = []

    def abandon(self) -> None:
        """Remove what this run has written, and go back to the committed state."""
        for path in self._written:
            remove_folder(self.spark, path)
        self._written = []
        self.reload()
