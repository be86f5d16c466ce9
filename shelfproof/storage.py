"""Path helpers for Spark's configured file system, and shared temporary work folders."""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

from shelfproof.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Work folders created so far in the innermost `tidy_up_after` block.
_work_folders: ContextVar[list[Folder]] = ContextVar("work_folders")


class Folder:
    """A path on a Hadoop-compatible file system; `folder / "name"` returns a child path."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self.path = str(path)

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, posixpath.join(self.path, name))

    def __str__(self) -> str:
        return self.path

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names starting with `prefix`; empty if the folder is missing."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        names = (status.getPath().getName() for status in file_system.listStatus(path))
        return sorted(name for name in names if name.startswith(prefix))

    def numbers(self, prefix: str) -> list[int]:
        """Return the numeric suffixes of entries named `<prefix><number>`, in ascending order."""
        suffixes = (name.removeprefix(prefix) for name in self.names(prefix))
        return sorted(int(suffix) for suffix in suffixes if suffix.isdecimal())

    def rename(self, target: Folder) -> None:
        """Move to `target` with a single rename; raise instead of overwriting an existing one."""
        file_system, source = self._resolve()
        destination = target._resolve()[1]
        file_system.mkdirs(destination.getParent())
        if file_system.exists(destination) or not file_system.rename(
            source, destination
        ):
            raise FileExistsError(f"cannot move {self} to {target}")
        # If a concurrent writer has just created the target, Hadoop moves the source *into* it.
        if (target / source.getName()).exists():
            raise FileExistsError(f"another run wrote {target} first")

    @contextmanager
    def draft(self) -> Iterator[Folder]:
        """Yield a unique staging path under this folder, ignored by readers, for write-then-rename.

        Anything left in it is deleted when the block exits.
        """
        staging_folder = self / "_drafts" / uuid.uuid4().hex
        try:
            yield staging_folder
        finally:
            staging_folder._discard()

    def _discard(self) -> None:
        """Delete recursively. Only use on the unique folders from `draft` or `create_work_folder`."""
        file_system, path = self._resolve()
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def create_work_folder(spark: SparkSession, prefix: str) -> Folder:
    """Create a temporary folder shared by all executors, deleted no later than Spark's exit."""
    folder = _get_shared_root(spark) / f"{prefix}-{uuid.uuid4().hex}"
    file_system, path = folder._resolve()
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    _work_folders.get([]).append(folder)
    return folder


@contextmanager
def tidy_up_after() -> Iterator[None]:
    """Delete the work folders created by a block or decorated job once it succeeds.

    This keeps long-running sessions from accumulating the intermediate results of every job and
    micro-batch. Nothing may read from these folders after the block exits.
    """
    created_folders: list[Folder] = []
    token = _work_folders.set(created_folders)
    try:
        yield
    finally:
        _work_folders.reset(token)
    for folder in created_folders:
        folder._discard()


def _get_shared_root(spark: SparkSession) -> Folder:
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="shelfproof-")
        file_system, path = Folder(spark, root)._resolve()
        file_system.deleteOnExit(path)
        spark.sparkContext.setCheckpointDir(root)
    return Folder(spark, root)
