"""Shared storage folders for the tables, models and reports that jobs write."""

import json
import logging
import tempfile
import uuid
from contextlib import closing
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from nightrate.sources.tables import write_table

log = logging.getLogger(__name__)

_SUCCESS_MARKER = "_SUCCESS"


def shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, from ``spark.checkpoint.dir``.

    Spark's checkpoints are pointed there if they have no place yet. Only a local session may leave
    the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        root = tempfile.mkdtemp(prefix="nightrate-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


@dataclass(frozen=True)
class Folder:
    """A folder on any file system that Spark can write to."""

    spark: SparkSession
    path: str

    def child(self, name: str) -> "Folder":
        return Folder(self.spark, self.path_of(name))

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str = "") -> bool:
        file_system, path = self._locate(name)
        return file_system.exists(path)

    def create(self) -> "Folder":
        file_system, path = self._locate("")
        file_system.mkdirs(path)
        return self

    def names(self) -> list[str]:
        """Return the sorted names of all entries in the folder."""
        file_system, path = self._locate("")
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def remove(self, name: str) -> None:
        """Recursively delete a subfolder. Callers should only delete outputs they wrote in the same run."""
        file_system, path = self._locate(name)
        file_system.delete(path, True)

    def finished(self) -> list[str]:
        """Return the sorted names of the tables and models that have a ``_SUCCESS`` marker."""
        file_system, marker_glob = self._locate(f"*/{_SUCCESS_MARKER}")
        marker_statuses = file_system.globStatus(marker_glob) or []
        return sorted(
            status.getPath().getParent().getName() for status in marker_statuses
        )

    def mark_finished(self, name: str) -> None:
        """Write a Spark-style ``_SUCCESS`` marker to commit an output that takes multiple writes."""
        self._write(f"{name}/{_SUCCESS_MARKER}", b"")

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table in overwrite mode and read it back."""
        return write_table(df, self.path_of(name))

    def read_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path_of(name))

    def write_json(self, name: str, content: Any) -> None:
        """Log a small report or set of fitted parameters and write it to ``<name>.json``."""
        log.info("%s: %s", name, content)
        self._write(f"{name}.json", json.dumps(content, indent=2).encode())

    def read_json(self, name: str) -> Any:
        """Read ``<name>.json``. Returns None if an interrupted write left the file empty."""
        file_system, path = self._locate(f"{name}.json")
        with closing(file_system.open(path)) as stream:
            return json.loads(stream.readAllBytes() or "null")

    def _write(self, name: str, content: bytes) -> None:
        file_system, path = self._locate(name)
        with closing(file_system.create(path, True)) as stream:
            stream.write(content)

    def _locate(self, name: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path_of(name))
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def output_folder(spark: SparkSession, output_dir: str | None) -> Folder:
    """Return a job's output folder: ``output_dir`` if given, otherwise a new folder under the shared root."""
    path = output_dir or f"{shared_root(spark)}/nightrate-{uuid.uuid4().hex}"
    log.info("Outputs go to %s", path)
    return Folder(spark, str(path).rstrip("/"))
