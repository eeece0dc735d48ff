"""Where jobs keep their tables, and file-system access through Hadoop.

Tables live under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), so every executor and a restarted driver see the
same files. Only a local session without that setting gets a fresh
temporary folder of its own; a cluster session without it is refused, since
a machine-local folder would not survive the loss of that machine.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

RENAMES_OVER_FILES = ("hdfs", "viewfs", "abfs", "abfss")
"""File systems that replace a file by renaming another over it in one step."""


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (set for local runs if unset)."""
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_SETTING, None) or spark.conf.get(CHECKPOINT_SETTING, None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_SETTING} to a shared folder; jobs keep their tables there")
    root = tempfile.mkdtemp(prefix="tierlake-")
    spark.conf.set(CHECKPOINT_SETTING, root)
    sc.setCheckpointDir(root + "/_rdd_checkpoints")
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the work root when no folder is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = f"{work_root(spark)}/_rdd_checkpoints"
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the work root."""
    return f"{work_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


class Files:
    """Small file-system operations on any Hadoop-supported store (local, HDFS, object stores)."""

    def __init__(self, spark: SparkSession):
        jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        # Resolved once: every lookup through the JVM view is a round trip.
        self._path_class = jvm.org.apache.hadoop.fs.Path
        self._io_utils = jvm.org.apache.commons.io.IOUtils
        self._spark = spark
        self._filesystems: dict[str, object] = {}

    def _path(self, p: str):
        return self._path_class(p)

    def _fs(self, p: str):
        parts = urlsplit(p)
        key = f"{parts.scheme}://{parts.netloc}"
        fs = self._filesystems.get(key)
        if fs is None:
            fs = self._path(p).getFileSystem(self._conf)
            self._filesystems[key] = fs
        return fs

    def exists(self, p: str) -> bool:
        """Whether a file or folder exists."""
        return bool(self._fs(p).exists(self._path(p)))

    def is_folder(self, p: str) -> bool:
        """Whether ``p`` is an existing folder."""
        return self.exists(p) and bool(self._fs(p).getFileStatus(self._path(p)).isDirectory())

    def mkdirs(self, p: str) -> None:
        """Create a folder and its parents."""
        self._fs(p).mkdirs(self._path(p))

    def list(self, p: str) -> list[tuple[str, bool, int]]:
        """``(full path, is_dir, length)`` of the entries of a folder (empty if absent)."""
        if not self.exists(p):
            return []
        return [(str(s.getPath().toString()), bool(s.isDirectory()), int(s.getLen()))
                for s in self._fs(p).listStatus(self._path(p))]

    def list_data_files(self, *folders: str) -> list[str]:
        """Data files under some folders at any depth, skipping names that start with ``_`` or ``.``.

        Spark's own file index does the listing (in parallel for many
        folders, without opening any file), which costs one call per file
        name rather than several per folder entry.
        """
        found = [p for p in folders if self.exists(p)]
        if not found:
            return []
        df = self._spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(found)
        return sorted(df.inputFiles())

    def publish_folder(self, src: str, dst: str) -> bool:
        """Move a finished folder to ``dst`` unless ``dst`` already exists.

        Returns False when an earlier attempt already published ``dst``; the
        folder at ``src`` is then left where it is (under a hidden name).
        """
        fs = self._fs(dst)
        if fs.exists(self._path(dst)):
            return False
        parent = dst.rstrip("/").rsplit("/", 1)[0]
        fs.mkdirs(self._path(parent))
        return bool(fs.rename(self._path(src), self._path(dst)))

    def rename(self, src: str, dst: str) -> None:
        """Move a file or folder; fails if the store refuses."""
        if not self._fs(src).rename(self._path(src), self._path(dst)):
            raise OSError(f"could not move {src} to {dst}")

    def delete(self, p: str) -> None:
        """Delete one file (never a folder)."""
        self._fs(p).delete(self._path(p), False)

    def delete_folder(self, p: str) -> None:
        """Delete a folder with all it holds; only for folders that the caller made."""
        self._fs(p).delete(self._path(p), True)

    def read_text(self, p: str) -> str:
        """Whole content of a small UTF-8 text file."""
        stream = self._fs(p).open(self._path(p))
        try:
            return str(self._io_utils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def write_text(self, p: str, text: str) -> None:
        """Write a new small text file so that readers see all of it or none of it.

        The text goes to a hidden temporary name first and is then renamed to
        ``p``, which must not exist yet (nothing is ever overwritten); on
        object stores, where rename is a copy, the single PUT of the final
        object is itself atomic.
        """
        fs = self._plain_fs(p)
        if fs.exists(self._path(p)):
            raise FileExistsError(p)
        tmp = self._hidden(p)
        self._create(tmp, text)
        if not fs.rename(self._path(tmp), self._path(p)) or not fs.exists(self._path(p)):
            raise OSError(f"could not publish {p}")

    @staticmethod
    def _hidden(p: str) -> str:
        parent, name = p.rstrip("/").rsplit("/", 1)
        return f"{parent}/.{name}.{uuid.uuid4().hex}.tmp"

    def _plain_fs(self, p: str):
        """The file system of ``p``; for local disks without checksum files, which would outlive a replaced text."""
        fs = self._fs(p)
        return fs.getRawFileSystem() if str(fs.getUri().getScheme()) == "file" else fs

    def _create(self, p: str, text: str) -> None:
        out = self._plain_fs(p).create(self._path(p), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def replace_text(self, p: str, text: str) -> None:
        """Give a small text file new content while others may be reading it.

        A reader of ``p`` sees the whole old or the whole new text and always
        finds the file. Local disks and HDFS rename over the old file in one
        step; an object store shows a new object when it is complete.
        """
        fs = self._plain_fs(p)
        scheme = str(fs.getUri().getScheme())
        if scheme == "file":
            tmp = self._hidden(p)
            self._create(tmp, text)
            if not fs.rename(self._path(tmp), self._path(p)):
                raise OSError(f"could not replace {p}")
        elif scheme in RENAMES_OVER_FILES:
            tmp = self._hidden(p)
            self._create(tmp, text)
            rename = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Options.Rename
            options = self._spark.sparkContext._gateway.new_array(rename, 1)
            options[0] = rename.OVERWRITE
            context = self._spark.sparkContext._jvm.org.apache.hadoop.fs.FileContext
            context.getFileContext(self._path(p).toUri(), self._conf).rename(self._path(tmp), self._path(p), options)
        else:
            self._create(p, text)

    def replace_json(self, p: str, obj) -> None:
        """Give a small JSON file new content (see :meth:`replace_text`)."""
        self.replace_text(p, json.dumps(obj, sort_keys=True))

    def write_json(self, p: str, obj) -> None:
        """Publish a new small JSON file (see :meth:`write_text`)."""
        self.write_text(p, json.dumps(obj, sort_keys=True))

    def read_json(self, p: str):
        """Parse a small JSON file."""
        return json.loads(self.read_text(p))

    def fingerprint(self, p: str) -> tuple[int, int, int, int]:
        """(bytes, files, folders, modification time) of everything under ``p``.

        One summary call per input, computed inside the file system client;
        it changes when files are added, removed or rewritten.
        """
        fs = self._fs(p)
        path = self._path(p)
        summary = fs.getContentSummary(path)
        return (int(summary.getLength()), int(summary.getFileCount()),
                int(summary.getDirectoryCount()), int(fs.getFileStatus(path).getModificationTime()))
