"""Tables kept as numbered versions, each published by a commit file.

``VersionedTable`` holds a small table whole: each micro-batch writes its
next full version into its own folder and then publishes it. ``SlicedTable``
holds a large keyed table in key-range slices, and a batch rewrites only the
slices it touches. Either way a batch replayed after a failure rewrites its
own folder from the previous committed version, so the result does not depend
on restarts.

Commit files lie beside the data and are written through Spark's file systems,
so a job restarted on another machine finds them. Older versions stay for
those who still read them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encinar.session import file_system


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _commit_file(self, version: int) -> str:
        return f"{self.root}/commit_{version:012d}.json"

    def committed(self) -> int | None:
        """The newest published version; file names sort by version."""
        store, pattern = file_system(self.spark, f"{self.root}/commit_*.json")
        found = store.globStatus(pattern)
        if not found:
            return None
        return int(found[len(found) - 1].getPath().getName().removeprefix("commit_").removesuffix(".json"))

    def path(self, version: int) -> str:
        return f"{self.root}/v{version:012d}"

    def read(self, schema, version: int | None = -1) -> DataFrame:
        """The committed version, or ``version`` when given (None means empty)."""
        v = self.committed() if version == -1 else version
        if v is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(v))

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(self.path(version))

    def commit(self, version: int) -> None:
        self._publish(version, {})

    def _publish(self, version: int, content: dict) -> None:
        """Write the commit file under another name first, so that it is seen whole or not at all.

        A replayed batch may find its own commit file, which says the same.
        """
        store, final = file_system(self.spark, self._commit_file(version))
        _, draft = file_system(self.spark, f"{self.root}/draft_{uuid.uuid4().hex}")
        out = store.create(draft)
        out.write(bytearray(json.dumps(content), "utf-8"))
        out.close()
        if not store.rename(draft, final):
            store.delete(draft, False)
            if not store.exists(final):
                raise OSError(f"could not publish {self._commit_file(version)}")


class SlicedTable(VersionedTable):
    """A keyed table split into slices of its key range, each slice versioned on its own.

    A micro-batch rewrites only the slices its keys fall in. It writes them
    into the batch's own folder, then publishes a manifest that names, for
    every slice, the folder holding its current rows. Slices the batch did
    not touch keep pointing at older folders, so a batch costs the size of
    the slices it touches, not of the table. Keys that grow over time (new
    records get new ids) keep most slices untouched. Replaying a batch
    rewrites its own folder from the manifest it started from.
    """

    def __init__(self, spark: SparkSession, root: str, key: str = "id", width: int = 1_000_000):
        super().__init__(spark, root)
        self.key, self.width = key, width

    def slice_of(self) -> Column:
        """The slice number of each row, from its key. Rows without a key share slice -1."""
        return F.coalesce(F.floor(F.col(self.key) / F.lit(self.width)).cast("long"), F.lit(-1).cast("long"))

    def manifest(self, version: int | None = -1) -> dict[int, int]:
        """Slice number to the version folder holding it; ``-1`` is the committed version."""
        v = self.committed() if version == -1 else version
        if v is None:
            return {}
        lines = self.spark.read.text(self._commit_file(v), wholetext=True).first()
        return {int(k): int(x) for k, x in json.loads(lines[0]).items()}

    def read(self, schema, version: int | None = -1, slices: list[int] | None = None) -> DataFrame:
        """The rows of a version (all slices, or only ``slices``); None means empty."""
        m = self.manifest(version)
        chosen = sorted(m.items()) if slices is None else sorted((s, m[s]) for s in set(slices) if s in m)
        if not chosen:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.path(v)}/_slice={s}" for s, v in chosen])

    def write(self, df: DataFrame, version: int) -> None:
        """Write the new rows of the touched slices into the folder of ``version``."""
        (df.withColumn("_slice", self.slice_of()).write.mode("overwrite")
           .partitionBy("_slice").parquet(self.path(version)))

    def commit(self, version: int, slices: list[int], base: int | None = -1) -> None:
        """Publish ``version``: ``slices`` now live in its folder, the rest as in ``base``."""
        m = self.manifest(base)
        m.update({int(s): version for s in slices})
        self._publish(version, m)
