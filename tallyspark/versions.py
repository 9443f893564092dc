"""Tables kept in whole versions, of which readers always see a complete one.

Each version is written to a folder of its own.  It comes into use at the moment
Spark's ``_SUCCESS`` marker appears in that folder, which is one atomic step in any
store.  A run that stops earlier leaves the version before it in use; its rest is
passed over and may be deleted by hand.  Nothing is overwritten or deleted here.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyspark.sinks.reports import path_join, write_parquet
from tallyspark.storage import matches


class VersionedTable:
    """The table below ``root``; versions are named by words that sort in their order, such as dates."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def versions(self) -> dict[str, str]:
        """Complete versions and their folders, oldest first."""
        found = {}
        for marker in matches(self.spark, f"{self.root}/version=*/*/_SUCCESS"):
            folder = marker.rsplit("/", 1)[0]
            found.setdefault(folder.rsplit("/", 2)[1].split("=", 1)[1], folder)
        return dict(sorted(found.items()))

    def latest(self) -> str | None:
        """Name of the version in use."""
        return next(reversed(self.versions()), None)

    def read(self, version: str | None = None) -> DataFrame:
        """The version in use, or an earlier one."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"no complete version below {self.root}")
        return self.spark.read.parquet(versions[version or next(reversed(versions))])

    def add(self, rows: DataFrame, version: str, partition_by: tuple[str, ...] = ()) -> bool:
        """Write a version and put it into use; False if it was complete already.

        It must come after the version in use, so that a late run cannot bring back old data.
        """
        if not re.fullmatch(r"[\w.-]+", version):
            raise ValueError(f"version name {version!r} is not a word")
        if version in self.versions():
            return False
        if version < (self.latest() or ""):
            raise ValueError(f"version {version} is older than {self.latest()}, which is in use")
        folder = path_join(self.root, f"version={version}/{uuid.uuid4().hex}")
        if partition_by:
            rows.write.partitionBy(*partition_by).parquet(folder)
        else:
            write_parquet(rows, folder)
        return True


def numbered(n: int) -> str:
    """A version name for the ``n``-th run."""
    return f"{n:09d}"
