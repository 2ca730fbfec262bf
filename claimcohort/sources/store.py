"""A folder of named result tables, each replaced whole.

Every write goes to a fresh version folder ``<root>/<name>/v=<stamp>-<run>``.
A version counts only once Spark's job commit has written its ``_SUCCESS``
marker, which the commit protocol writes after every data file is in place;
readers take the newest committed version per name. A stop at any point
therefore leaves each table at its previous version or at the new one, never
half-written, and a rerun simply commits newer versions. Dropping a table
commits an empty tombstone version. Nothing is ever deleted: old versions
stay until a retention job outside this library removes them.

The root should be shared storage visible to every executor; by default it
lives under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import re
import tempfile
import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSION = re.compile(r"^v=(?P<stamp>\d{20}-[0-9a-f]{8})-(?P<run>[^/]*)$")
_DROPPED = "dropped"


def shared_dir(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``.

    When it is unset on a local master, a fresh temporary folder is created
    and set; on a cluster an unset value is an error, since a machine-local
    folder is not visible to executors.
    """
    conf = spark.sparkContext.getConf()
    path = conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            path = None
    if path:
        return path.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name shared storage for this job")
    path = tempfile.mkdtemp(prefix="claimcohort-")
    spark.sparkContext.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return path


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the session's checkpoint folder.

    Later plans read the written copy instead of recomputing ``df`` from its
    inputs, and the copy survives the loss of the executors that made it.
    """
    spark = df.sparkSession
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint(eager=True)


def written(df: DataFrame) -> DataFrame:
    """``df`` computed once and written as Parquet to a new folder beside the checkpoints.

    Like ``checkpointed``, for tables as large as the feeds: columns are
    compressed, and later plans read only those that they use.
    """
    folder = f"{shared_dir(df.sparkSession)}/written/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


class TableStore:
    """Named tables under one root folder with atomic replacement."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def under_checkpoint_dir(cls, spark: SparkSession, name: str) -> TableStore:
        return cls(spark, f"{shared_dir(spark)}/{name}")

    # -- committed versions ---------------------------------------------

    def _latest(self, names: str = "*") -> dict:
        """name -> (stamp, folder, run) of the newest committed version.

        ``names`` is a table name or a pattern with ``*``. Only the commit
        markers of the matching tables are listed, never their data files.
        """
        context = self.spark.sparkContext
        markers = context._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{names}/v=*/_SUCCESS")
        latest: dict = {}
        for marker in markers.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(markers) or ():
            folder = marker.getPath().getParent()
            table, version = folder.getParent().getName(), folder.getName()
            m = _VERSION.match(version)
            if m:
                entry = (m["stamp"], f"{self.root}/{table}/{version}", m["run"])
                latest[table] = max(latest.get(table, entry), entry)
        return latest

    def _commit(self, name: str, df: DataFrame, run: str) -> str:
        stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        folder = f"{self.root}/{name}/v={stamp}-{run}"
        df.write.mode("errorifexists").parquet(folder)
        return folder

    def _live(self, name: str):
        entry = self._latest(name).get(name)
        if entry is None or entry[2] == _DROPPED:
            return None
        return entry

    # -- public API -----------------------------------------------------

    def write(self, name: str, df: DataFrame, run_id: str | None = None) -> DataFrame:
        """Store ``df`` as the new version of ``name`` and return it read back."""
        folder = self._commit(name, df, run_id or "")
        return self.spark.read.schema(df.schema).parquet(folder)

    def read(self, name: str) -> DataFrame | None:
        entry = self._live(name)
        return None if entry is None else self.spark.read.parquet(entry[1])

    def paths(self, names: str) -> list[str]:
        """Folders of the stored tables whose names match the pattern ``names``."""
        return [folder for _, folder, run in self._latest(names).values() if run != _DROPPED]

    def exists(self, name: str) -> bool:
        return self._live(name) is not None

    def committed_run(self, name: str) -> str | None:
        entry = self._live(name)
        return None if entry is None or entry[2] == "" else entry[2]

    def tables(self) -> list[str]:
        return sorted(n for n, (_, _, run) in self._latest().items() if run != _DROPPED)

    def drop(self, name: str) -> bool:
        """Remove ``name`` from the store; a missing table is not an error."""
        if not self.exists(name):
            return False
        self._commit(name, self.spark.createDataFrame([], "dropped boolean"), _DROPPED)
        return True

    def row_counts(self) -> DataFrame:
        """One row per stored table with the number of rows read back from it."""
        counts = [
            self.read(n).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(n).alias("table_name"), "row_count"
            )
            for n in self.tables()
        ]
        if not counts:
            return self.spark.createDataFrame([], "table_name string, row_count bigint")
        return reduce(DataFrame.unionByName, counts)


__all__ = ["TableStore", "checkpointed", "shared_dir", "written"]
