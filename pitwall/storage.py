"""Where jobs keep the tables they write.

Jobs write intermediate and output tables under the shared folder named by
the session's ``spark.checkpoint.dir`` setting, so that every executor of a
cluster sees them and a lost executor never takes written data with it.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Stored bytes read for each partition of a shuffle. Rows grow manifold when they are
# unpacked and get more columns, and a task sorts its partition several times.
PARTITION_BYTES = 4 << 20
PARTITIONS = "spark.sql.shuffle.partitions"
# Shuffled bytes up to which Spark joins small partitions again.
JOINED_BYTES = 4 << 20
JOINED = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
# Stored bytes that one task scans; it may sort them all before the first shuffle.
SCANNED_BYTES = 16 << 20
SCANNED = "spark.sql.files.maxPartitionBytes"


def storage_root(spark: SparkSession) -> str:
    """The shared folder for written tables: ``spark.checkpoint.dir``.

    Falls back to the checkpoint folder set on the SparkContext.  Raises when
    neither is set, because a machine-local default would break on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    return root.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the storage root for one run."""
    return f"{storage_root(spark)}/pitwall/{name}/{uuid.uuid4().hex}"


def stored_bytes(df: DataFrame) -> int:
    """Size of the files that ``df`` is computed from."""
    spark = df.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return sum(p.getFileSystem(conf).getFileStatus(p).getLen() for p in map(path, df.inputFiles()))


def _size(setting: str) -> int:
    """Bytes of a size as Spark's settings write it, such as ``64MB`` or ``16k``."""
    number, unit = re.match(r"(\d+)\s*([kmgtp]?)", setting.strip().lower()).groups()
    return int(number) << 10 * " kmgtp".index(unit or " ")


@contextmanager
def partitions_by_size(*inputs: DataFrame) -> Iterator[None]:
    """Within it, what runs shuffles into more partitions the larger the files of ``inputs`` are.

    Spark may join small partitions, but only up to ``JOINED_BYTES``, and a task scans
    ``SCANNED_BYTES`` at most.  So the memory of a task does not grow with the tables.
    The session's own number of partitions is the least and its own sizes are the most,
    and all hold again afterwards.
    """
    conf = inputs[0].sparkSession.conf
    usual = {name: conf.get(name) for name in (PARTITIONS, JOINED, SCANNED)}
    conf.set(PARTITIONS, str(max(int(usual[PARTITIONS]), sum(map(stored_bytes, inputs)) // PARTITION_BYTES)))
    conf.set(JOINED, str(min(_size(usual[JOINED]), JOINED_BYTES)))
    conf.set(SCANNED, str(min(_size(usual[SCANNED]), SCANNED_BYTES)))
    try:
        yield
    finally:
        for name, value in usual.items():
            conf.set(name, value)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the storage root and read it back.

    Cuts the lineage of plans that are read more than once (statistics first,
    then the rows), so the upstream shuffles run once and a lost executor
    recomputes nothing before this point.  Its shuffles get partitions by the
    size of what is read.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    with partitions_by_size(df):
        df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


class RollingTable:
    """A table that a loop writes anew in each turn; only the last version is kept.

    ``replace`` writes the next version in full before it removes the one before,
    so the new rows may be computed from the old ones, and a lost executor never
    takes a version with it.  It removes only folders that it wrote itself.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name, self.path = spark, name, None

    def replace(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the current version, read it back and drop the last one."""
        path = new_folder(self.spark, self.name)
        df.write.parquet(path)
        last, self.path = self.path, path
        if last:
            remove_folder(self.spark, last)
        return self.spark.read.parquet(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder; only for folders that the caller wrote in the same run."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the Hadoop file system API."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]
