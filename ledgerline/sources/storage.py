"""Table writers and storage metadata for plain Parquet tables.

Parquet has no transaction log, so every write here is built to be
repeatable: partitions and snapshots are replaced whole, a snapshot is
only read once its ``_SUCCESS`` marker exists, and a table is never
overwritten while it is being read (new state goes to a new location).
File listing goes through the Hadoop FileSystem of the path, so the same
code works on local disk, HDFS or an object store.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


#: Codec of the stored tables: about a third smaller than Spark's default, which repeated daily partitions pay for.
COMPRESSION = "zstd"


class SchemaDriftError(ValueError):
    """A batch's columns or types differ from the table it is appended to."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a written folder carries Spark's ``_SUCCESS`` marker."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is absent)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


@dataclass(frozen=True)
class FileStats:
    files: int
    bytes: int
    sizes: tuple[int, ...]


def data_file_stats(spark: SparkSession, path: str) -> FileStats:
    """Count and size of the Parquet data files below ``path``."""
    fs, jpath = _fs(spark, path)
    sizes = []
    if fs.exists(jpath):
        it = fs.listFiles(jpath, True)
        while it.hasNext():
            status = it.next()
            name = status.getPath().getName()
            if name.endswith(".parquet") and not name.startswith(("_", ".")):
                sizes.append(int(status.getLen()))
    return FileStats(len(sizes), sum(sizes), tuple(sorted(sizes)))


def table_schema(spark: SparkSession, path: str,
                 exclude: Sequence[str] = ()) -> StructType | None:
    """Schema of an existing table without its partition columns, or None."""
    if not path_exists(spark, path):
        return None
    schema = spark.read.parquet(path).schema
    return StructType([f for f in schema.fields if f.name not in set(exclude)])


def schema_drift(batch: StructType, table: StructType) -> str | None:
    """How the columns of a batch differ from those of its table, or None where they don't."""
    got, want = ({f.name: f.dataType.simpleString() for f in schema.fields} for schema in (batch, table))
    changes = [f"{name} is missing" for name in want if name not in got]
    changes += [f"{name} is new" for name in got if name not in want]
    changes += [f"{name} is {got[name]} instead of {want[name]}"
                for name in want if name in got and got[name] != want[name]]
    if not changes and list(got) != list(want):
        changes = [f"they come in the order {', '.join(got)}"]
    return "; ".join(changes) or None


def check_schema(batch: StructType, table: StructType | None) -> None:
    """Refuse a batch whose column names, order or types differ from the table."""
    drift = None if table is None else schema_drift(batch, table)
    if drift:
        raise SchemaDriftError(f"the columns of the batch differ from the table: {drift}")


def append_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write ``df`` so that each partition it holds replaces the stored one.

    Partitions absent from ``df`` are left alone; rewriting a batch twice
    leaves one copy.  This is the idempotent form of an append per run.
    """
    write_partitions(clustered_for_partitions(df, partition_by), path, partition_by)


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """As :func:`append_partitions`, but from the tasks that hold the rows, without a shuffle."""
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by)
       .parquet(path, compression=COMPRESSION))


def clustered_for_partitions(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Bring rows of one output partition together, in write tasks of even size.

    Adaptive execution sizes the tasks from the bytes at hand: small
    partitions share one, and a partition that holds a large share of the
    rows is split over several.
    """
    return df.hint("rebalance", *partition_by)


def replace_partition(df: DataFrame, path: str, column: str, value) -> str:
    """Replace exactly the ``column=value`` partition of a table.

    The partition's folder itself is overwritten, so an empty result still
    clears the old rows, and no other partition is touched.
    """
    if isinstance(value, (dt.date, dt.datetime)):
        value = value.isoformat()
    target = f"{path.rstrip('/')}/{column}={value}"
    df.drop(column).write.mode("overwrite").parquet(target, compression=COMPRESSION)
    return target


def overwrite_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path, compression=COMPRESSION)


def snapshot_path(root: str, snapshot_date: dt.date) -> str:
    return f"{root.rstrip('/')}/snapshot_date={snapshot_date.isoformat()}"


def write_snapshot(df: DataFrame, root: str, snapshot_date: dt.date) -> str:
    """Write a dated snapshot of a whole table next to the earlier ones."""
    target = snapshot_path(root, snapshot_date)
    df.write.mode("overwrite").parquet(target, compression=COMPRESSION)
    return target


def snapshot_dates(spark: SparkSession, root: str) -> list[dt.date]:
    """Dates of the complete snapshots under ``root``, oldest first."""
    out = []
    for name in list_children(spark, root):
        if name.startswith("snapshot_date="):
            path = f"{root.rstrip('/')}/{name}"
            if is_complete(spark, path):
                out.append(dt.date.fromisoformat(name.split("=", 1)[1]))
    return sorted(out)


def latest_snapshot_before(spark: SparkSession, root: str, day: dt.date) -> dt.date | None:
    earlier = [d for d in snapshot_dates(spark, root) if d < day]
    return earlier[-1] if earlier else None


def read_snapshot(spark: SparkSession, root: str, snapshot_date: dt.date) -> DataFrame:
    return spark.read.parquet(snapshot_path(root, snapshot_date))


def write_version(df: DataFrame, root: str) -> str:
    """Write a whole small table as a new version next to the earlier ones."""
    now = dt.datetime.now(dt.timezone.utc)
    target = f"{root.rstrip('/')}/version={now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:6]}"
    df.write.parquet(target)
    return target


def newest_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest complete version under ``root``, or None."""
    versions = [f"{root.rstrip('/')}/{name}" for name in list_children(spark, root)
                if name.startswith("version=")]
    return next((path for path in reversed(versions) if is_complete(spark, path)), None)


def observed_count(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """Attach a row counter to ``df``; read it with :func:`observed` after an action."""
    observation = Observation(name)
    return df.observe(observation, F.count(F.lit(1)).alias("rows")), observation


def observed(observation: Observation) -> dict:
    """The values of an observation; none where Spark found out that there are no rows to observe."""
    try:
        return observation.get
    except Py4JJavaError:
        return {}
