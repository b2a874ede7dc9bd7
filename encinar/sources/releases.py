"""Several tables published together: readers see all of the new ones or all of the old."""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encinar.streaming.versioned import VersionedTable


class ReleaseStore(VersionedTable):
    """Named tables whose current places are listed in one release file.

    The tables are written to new folders first. Then a single file with the
    places of all of them is published, so a run that fails on the way leaves
    the last release as it was. Folders of older releases stay for those who
    still read them.
    """

    def tables(self) -> dict[str, str]:
        """Name and path of every table of the current release."""
        version = self.committed()
        if version is None:
            return {}
        return json.loads(self.spark.read.text(self._commit_file(version), wholetext=True).first()[0])

    def read_released(self, name: str) -> DataFrame:
        tables = self.tables()
        if name not in tables:
            raise KeyError(f"no released table {name!r} under {self.root}")
        return self.spark.read.parquet(tables[name])

    def release(self, tables: list[tuple[str, str, DataFrame]]) -> dict[str, str]:
        """Publish ``(name, destination folder, rows)`` tables in place of those of the same names.

        Tables of other names stay in the release. The same DataFrame under
        several names is computed once. Returns the path of each new table.
        """
        names = [name for name, _, _ in tables]
        if len(set(names)) < len(names) or any(not n or "/" in n or n in (".", "..") for n in names):
            raise ValueError(f"not a set of table names: {names}")
        version, run = (self.committed() or 0) + 1, uuid.uuid4().hex
        paths, written = {}, {}
        for name, folder, rows in tables:
            paths[name] = f"{folder}/{name}-{run}.parquet"
            source = self.spark.read.parquet(written[id(rows)]) if id(rows) in written else rows
            source.write.parquet(paths[name])
            written.setdefault(id(rows), paths[name])
        self._publish(version, self.tables() | paths)
        if any(self.tables().get(name) != path for name, path in paths.items()):
            raise RuntimeError("another release was published at the same time")
        return paths


def released_rows(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """``table_name, n_rows`` of released tables, counted from what was written."""
    return reduce(DataFrame.unionByName, [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name, path in paths.items()])
