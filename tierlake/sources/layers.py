"""Versioned layer tables on plain Parquet.

A table is a folder of immutable versions::

    <root>/<layer>/<table>/v00000003/part-*.parquet   data of version 3
    <root>/<layer>/<table>/_commits/v00000003.json    commit record of version 3
    <root>/<layer>/<table>/_manifest/files.txt        live data files of the current version

Writing a table writes a new version folder and then publishes its commit
record; the highest committed version is the table's current content. A
reader therefore sees either the old or the new content and never a mix,
the old content stays readable until the new one is complete, and the new
content may be computed from the table it replaces (the plan reads
version N while version N+1 is written). A write that stops part-way leaves
an uncommitted folder that no reader looks at; a later write takes the next
number.

The commit record names the version's folders (one, or several after an
append or where only some parts were written anew). The current version's data
files are listed in a plain manifest at a fixed path, for outside engines. It
is replaced in one step, so they find the old or the new list and never none.
Data files are never changed. Commit records may carry properties, such as the
run key that lets a restarted job skip tables it already finished. Old versions
are kept until :meth:`TableStore.expire` frees them, and
:meth:`TableStore.erase` takes rows out of all of them; this assumes one writer
per table at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierlake.sources.storage import Files

_VERSION = re.compile(r"v(\d{8})(\.json)?$")
_PART = re.compile(r"^(?P<root>.*/v\d{8})(/(?P<column>[^/=]+)=[^/]*)?$")


@dataclass(frozen=True)
class Commit:
    """One committed version of a layer table: its folders, schema and properties."""
    layer: str
    table: str
    version: int
    folders: tuple[str, ...]
    schema: T.StructType
    props: dict = field(default_factory=dict)

    @property
    def path(self) -> str:
        """The one folder that holds this version."""
        if len(self.folders) != 1:
            raise ValueError(f"{self.layer}/{self.table} lies in {len(self.folders)} folders; "
                             "write it anew to have it in one")
        return self.folders[0]


class TableStore:
    """Layer tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = Files(spark)
        self._made: set[str] = set()
        self._restored: set[str] = set()

    def location(self, layer: str, table: str) -> str:
        """Folder of a layer table."""
        return f"{self.root}/{layer}/{table}"

    def _versions(self, folder: str) -> list[int]:
        out = []
        for path, _, _ in self.files.list(folder):
            m = _VERSION.search(path.rstrip("/"))
            if m:
                out.append(int(m.group(1)))
        return sorted(out)

    def current(self, layer: str, table: str) -> Commit | None:
        """The latest committed version, or None if the table was never written."""
        loc = self.location(layer, table)
        committed = self._versions(f"{loc}/_commits")
        if not committed:
            return None
        return self._committed(layer, table, committed[-1])

    def _committed(self, layer: str, table: str, v: int) -> Commit:
        rec = self.files.read_json(f"{self.location(layer, table)}/_commits/v{v:08d}.json")
        return Commit(layer, table, v, tuple(rec["folders"]), T.StructType.fromJson(rec["schema"]),
                      rec["props"])

    def versions(self, layer: str, table: str) -> list[int]:
        """Committed version numbers, newest first."""
        return self._versions(f"{self.location(layer, table)}/_commits")[::-1]

    def exists(self, layer: str, table: str) -> bool:
        """Whether the table has a committed version."""
        return self.current(layer, table) is not None

    def read(self, layer: str, table: str, version: int | None = None) -> DataFrame:
        """Content of a table, now or in an earlier version; fails if it was never written."""
        c = self._committed(layer, table, version) if version else self.current(layer, table)
        if c is None:
            raise FileNotFoundError(f"table {layer}/{table} does not exist under {self.root}")
        return self._read(c.schema, c.folders)

    def _read(self, schema: T.StructType, folders) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def differing(self, layer: str, table: str, version: int) -> tuple[DataFrame, DataFrame]:
        """The rows of the current and of an earlier version, both without the folders that they share."""
        now, then = self.current(layer, table), self._committed(layer, table, version)
        return (self._read(now.schema, [f for f in now.folders if f not in then.folders]),
                self._read(then.schema, [f for f in then.folders if f not in now.folders]))

    def restore(self, layer: str, table: str, version: int) -> Commit:
        """Make an earlier version's content current again, as a new version of the same folders."""
        c = self._committed(layer, table, version)
        loc = self.location(layer, table)
        v = self._next_version(loc)
        self._restored.add(f"{loc}/v{v:08d}")
        return self._commit(layer, table, v, list(c.folders), c.schema, c.props)

    def record_run(self) -> int:
        """Note the current versions of all tables as what one complete run left; its number, from 1."""
        run = 1 + len(self.files.list(f"{self.root}/_runs"))
        current = [[layer, table, self.current(layer, table).version] for layer, table in self.tables()]
        self.files.write_json(f"{self.root}/_runs/{run:08d}.json", {"tables": current})
        return run

    def run_versions(self, run: int) -> dict[tuple[str, str], int]:
        """``(layer, table)`` and version of every table that a recorded run left."""
        path = f"{self.root}/_runs/{run:08d}.json"
        if not self.files.exists(path):
            raise FileNotFoundError(f"no run {run} is recorded under {self.root}")
        return {(layer, table): version for layer, table, version in self.files.read_json(path)["tables"]}

    def _next_version(self, loc: str) -> int:
        taken = self._versions(loc) + self._versions(f"{loc}/_commits")
        return (max(taken) + 1) if taken else 1

    def _commit(self, layer, table, v, folders, schema, props) -> Commit:
        loc = self.location(layer, table)
        self.files.write_json(f"{loc}/_commits/v{v:08d}.json",
                              {"folders": folders, "props": props, "schema": schema.jsonValue()})
        self._list_files(layer, table, folders)
        return Commit(layer, table, v, tuple(folders), schema, props)

    def _list_files(self, layer: str, table: str, folders) -> None:
        listed = "".join(f + "\n" for f in self.files.list_data_files(*folders))
        self.files.replace_text(self.manifest_path(layer, table), listed)

    def _new_folder(self, layer: str, table: str) -> tuple[int, str]:
        loc = self.location(layer, table)
        v = self._next_version(loc)
        self._made.add(f"{loc}/v{v:08d}")
        return v, f"{loc}/v{v:08d}"

    def write(self, layer: str, table: str, df: DataFrame, props: dict | None = None,
              partition_by: tuple[str, ...] = (), compression: str | None = None) -> Commit:
        """Replace the table's content with ``df`` as a new committed version."""
        v, path = self._new_folder(layer, table)
        writer = df.write.mode("errorifexists")
        if compression:
            writer = writer.option("compression", compression)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self._commit(layer, table, v, [path], df.schema, props or {})

    def append(self, layer: str, table: str, df: DataFrame, props: dict | None = None) -> Commit:
        """Add ``df``'s rows in a folder of their own; the new version keeps the folders it had."""
        c = self.current(layer, table)
        if c is None:
            raise FileNotFoundError(f"table {layer}/{table} does not exist under {self.root}")
        v, path = self._new_folder(layer, table)
        df.write.mode("errorifexists").parquet(path)
        return self._commit(layer, table, v, [*c.folders, path], c.schema, c.props | (props or {}))

    def read_part(self, layer: str, table: str, number: int) -> DataFrame:
        """The rows in one part of a table that is stored in parts (see :meth:`write_parts`)."""
        c = self.current(layer, table)
        return self._read(c.schema, [f for f in c.folders if int(f.rsplit("=", 1)[1]) == number])

    def write_parts(self, layer: str, table: str, df: DataFrame, part: str, replaced: set[int] | None,
                    extended: Iterable[int] = (), props: dict | None = None) -> Commit:
        """Write some parts of a table anew; the new version keeps the folders of all others.

        ``df`` holds the whole content of the parts numbered ``replaced`` (None: of
        the table) in its column ``part``, which is stored in the names of the
        folders alone. Its rows in the parts numbered ``extended`` are added to
        what these hold. The properties stay unless new ones are given.
        """
        c = self.current(layer, table)
        v, path = self._new_folder(layer, table)
        df.write.mode("errorifexists").partitionBy(part).parquet(path)
        kept = [] if replaced is None else [f for f in c.folders if int(f.rsplit("=", 1)[1]) not in replaced]
        fresh = [f"{path}/{part}={n}" for n in sorted({*(replaced or ()), *extended})]
        return self._commit(layer, table, v, kept + [f for f in fresh if self.files.exists(f)], c.schema,
                            c.props if props is None else props)

    @contextmanager
    def stage(self, df: DataFrame) -> Iterator[DataFrame]:
        """The rows of ``df`` from a hidden folder that is deleted afterwards.

        For rows that are costly to compute and needed in several steps.
        """
        folder = f"{self.root}/_staging/{uuid.uuid4().hex}"
        try:
            df.write.parquet(folder)
            yield self.spark.read.schema(df.schema).parquet(folder)
        finally:
            self.files.delete_folder(folder)

    def erase(self, layer: str, table: str, column: str, values: DataFrame) -> tuple[int, int, list[str]]:
        """Take the rows whose ``column`` is among ``values`` (one column) out of every version.

        Folders without such rows stay. The others are written anew without
        them, and then the commit records and the manifest name the new folders.
        Returns how many rows the current version lost and kept, and the
        replaced folders that were written by earlier sessions: these are not
        deleted here and have to be removed by their owner. Replaced and
        unfinished folders of this store object are deleted.
        """
        loc = self.location(layer, table)
        doomed = values.toDF("__value").where("__value IS NOT NULL").distinct().withColumn("__gone", F.lit(True))
        commits = [self._committed(layer, table, v) for v in self.versions(layer, table)]
        rows: dict[str, tuple[int, int]] = {}
        moved: dict[str, str | None] = {}
        for c in commits:
            unseen = [f for f in c.folders if f not in rows]
            roots: dict[str, list[str]] = {}
            for folder in unseen:
                roots.setdefault(_PART.match(folder)["root"], []).append(folder)
            for root, folders in roots.items():
                counted = self._count(c.schema, root, folders, column, doomed)
                rows |= {f: counted.get(f.removeprefix(root), (0, 0)) for f in folders}
                touched = [f for f in folders if rows[f][0]]
                if touched:
                    moved |= self._write_without(c, root, touched, column, doomed)
        lost, kept = (sum(rows[f][k] for f in commits[0].folders) for k in (0, 1)) if commits else (0, 0)
        for c in commits if moved else ():
            folders = [f for f in (moved.get(f, f) for f in c.folders) if f]
            self.files.replace_json(f"{loc}/_commits/v{c.version:08d}.json",
                                    {"folders": folders, "props": c.props, "schema": c.schema.jsonValue()})
            if c is commits[0]:
                self._list_files(layer, table, folders)
        left = [f for f in moved if _PART.match(f)["root"] not in self._made]
        for folder in moved.keys() - set(left):
            self.files.delete_folder(folder)
        self._drop_unused(layer, table)
        return lost, kept, sorted(left)

    def _read_parts(self, schema: T.StructType, root: str, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(schema).option("basePath", root).parquet(*folders)

    def _count(self, schema, root, folders, column, doomed) -> dict[str, tuple[int, int]]:
        """Doomed and other rows of each folder, by what its name adds to ``root``."""
        part = F.regexp_extract(F.col("_metadata.file_path"), r"/v\d{8}(/[^/=]+=[^/]*)?/[^/]*$", 1)
        if folders == [root]:
            part = F.lit("")
        found = (self._read_parts(schema, root, folders).select(F.col(column).alias("__key"), part.alias("part"))
                 .join(doomed, F.col("__key") == F.col("__value"), "left").groupBy("part")
                 .agg(F.count("__gone").alias("gone"), F.count_if(F.col("__gone").isNull()).alias("kept")))
        return {r.part: (r.gone, r.kept) for r in found.collect()}

    def _write_without(self, c: Commit, root, folders, column, doomed) -> dict[str, str | None]:
        """Write folders of one version anew without the doomed rows; where each has gone."""
        _, path = self._new_folder(c.layer, c.table)
        kept = self._read_parts(c.schema, root, folders).join(doomed, F.col(column) == F.col("__value"), "left_anti")
        inner = [f.rstrip("/").rsplit("/", 1)[1] for f, is_folder, _ in self.files.list(root) if is_folder and "=" in f.rsplit("/", 1)[1]]
        writer = kept.write.mode("errorifexists")
        (writer.partitionBy(inner[0].split("=")[0]) if inner else writer).parquet(path)
        return {f: new if self.files.exists(new := path + f.removeprefix(root)) else None for f in folders}

    def _drop_unused(self, layer: str, table: str) -> list[str]:
        """Delete the folders written by this object that no version reads."""
        live = {_PART.match(f)["root"] for v in self.versions(layer, table)
                for f in self._committed(layer, table, v).folders}
        gone = sorted(f for f in self._made - live if f.startswith(f"{self.location(layer, table)}/"))
        for folder in gone:
            self.files.delete_folder(folder)
            self._made.discard(folder)
        return gone

    def expire(self, layer: str, table: str, keep: int = 2) -> list[str]:
        """Delete replaced versions and unfinished writes, keeping the newest ``keep`` versions.

        The current version always stays, and so does every folder that a
        kept version reads. Only folders that this store object wrote are
        deleted; versions left by earlier sessions stay. Returns the deleted
        folders. No write to the table may be under way.
        """
        loc = self.location(layer, table)
        for v in self.versions(layer, table)[max(keep, 1):]:
            if f"{loc}/v{v:08d}" in self._made | self._restored:
                # Records go first, so no reader finds a version without its data.
                self.files.delete(f"{loc}/_commits/v{v:08d}.json")
        return self._drop_unused(layer, table)

    def create_if_absent(self, layer: str, table: str, schema: T.StructType, props: dict | None = None) -> Commit:
        """Commit an empty first version with ``schema`` unless the table exists."""
        c = self.current(layer, table)
        if c is not None:
            return c
        return self._commit(layer, table, self._next_version(self.location(layer, table)), [], schema, props or {})

    def manifest_path(self, layer: str, table: str) -> str:
        """Where the list of a table's live data files is; the same for all versions."""
        return f"{self.location(layer, table)}/_manifest/files.txt"

    def manifest(self, layer: str, table: str) -> list[str]:
        """Live data files of the table as published in its current manifest."""
        path = self.manifest_path(layer, table)
        if not self.files.exists(path):
            raise FileNotFoundError(f"table {layer}/{table} does not exist under {self.root}")
        return [line for line in self.files.read_text(path).splitlines() if line]

    def tables(self) -> list[tuple[str, str]]:
        """``(layer, table)`` of every table with at least one committed version."""
        out = []
        for lpath, ldir, _ in self.files.list(self.root):
            if not ldir:
                continue
            layer = lpath.rstrip("/").rsplit("/", 1)[-1]
            for tpath, tdir, _ in self.files.list(lpath):
                table = tpath.rstrip("/").rsplit("/", 1)[-1]
                if tdir and self.exists(layer, table):
                    out.append((layer, table))
        return sorted(out)
