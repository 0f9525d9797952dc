"""Named tables on Parquet and the write patterns the warehouse uses.

Tables live as Parquet folders ``<root>/<name>.parquet`` (inputs) or
``<root>/<name>`` (tables this package writes).  Reads always pass a declared
schema, so a scan never infers types and Catalyst can prune columns and push
filters into the files.

Writes:

* ``append`` adds files; readers see old and new rows.
* ``overwrite_partitions`` replaces only the date partitions present in the new
  rows (dynamic partition overwrite), used by incremental refreshes.
* ``replace_table`` rebuilds a whole table in a folder of its own.  Readers find it
  through the list of tables that ``publish`` writes beside them, one small file
  that appears at once.  A run that stops anywhere leaves the tables listed before,
  and several tables can be published together.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, types as T

from skyfold.schemas import TABLE_SCHEMAS
from skyfold.session import new_run_dir


def read_input(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one source table ``<base_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{base_dir}/{name}.parquet")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


_LISTS = "_tables"
#: Folders that replaced tables of this process live in, oldest first.
_made: dict[str, list[str]] = {}


def _listed(spark: SparkSession, root: str) -> tuple[int, dict[str, str]]:
    """Number and content of the newest list of tables under ``root``."""
    fs, lists = _fs(spark, f"{root}/{_LISTS}")
    numbers = [n for s in (fs.listStatus(lists) if fs.exists(lists) else []) if (n := s.getPath().getName()).isdigit()]
    if not numbers:
        return 0, {}
    newest = max(numbers, key=int)
    stream = fs.open(_fs(spark, f"{root}/{_LISTS}/{newest}")[1])
    try:
        return int(newest), json.loads(bytes(stream.readAllBytes()).decode())
    finally:
        stream.close()


def publish(spark: SparkSession, root: str, built: dict[str, str]) -> None:
    """From now on, readers find the tables named in ``built`` in these folders of ``root``, all at once."""
    number, tables = _listed(spark, root)
    fs, new = _fs(spark, f"{root}/{_LISTS}/{number + 1}")
    draft = _fs(spark, f"{root}/{_LISTS}/.{uuid.uuid4().hex}")[1]
    out = fs.create(draft)
    out.write(json.dumps(tables | built).encode())
    out.close()
    if fs.exists(new) or not fs.rename(draft, new):
        raise OSError(f"another run has published tables in {root}")


def located(spark: SparkSession, path: str) -> str:
    """The folder that holds the files of the table at ``path``."""
    root, name = path.rsplit("/", 1)
    folder = _listed(spark, root)[1].get(name)
    return path if folder is None else f"{root}/{folder}"


def exists(spark: SparkSession, path: str) -> bool:
    """True when a table holds at least one data file or partition."""
    fs, jpath = _fs(spark, located(spark, path))
    if not fs.exists(jpath):
        return False
    return any(not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(jpath))


def complete(spark: SparkSession, folder: str) -> bool:
    """True when a write to this folder has ended well."""
    fs, mark = _fs(spark, f"{folder}/_SUCCESS")
    return fs.exists(mark)


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder; none when it doesn't exist."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table this package wrote; one that was never written, or only without rows, has none."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(located(spark, path)).select(*schema.names)


def read_partitions(spark: SparkSession, path: str, schema: T.StructType, partition_by: str, labels: Iterable[str | None]) -> DataFrame:
    """Rows of a table's partitions with these labels; other folders aren't even listed."""
    root = located(spark, path)
    wanted = {f"{partition_by}={'__HIVE_DEFAULT_PARTITION__' if label is None else label}" for label in labels}
    found = sorted(wanted.intersection(folders(spark, root)))
    if not found:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*[f"{root}/{name}" for name in found]).select(*schema.names)


def append(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(located(df.sparkSession, path))


def overwrite_partitions(df: DataFrame, path: str, partition_by: str) -> None:
    """Replace exactly the partitions that occur in ``df``; others stay untouched.

    Rows are clustered by the partition column first so that small dates get
    one file; adaptive execution splits a date that is too large for one task.
    """
    (
        df.hint("rebalance", partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .parquet(located(df.sparkSession, path))
    )


def build_table(df: DataFrame, path: str, partition_by: str | None = None) -> str:
    """Write a new table for ``path`` beside the one that readers see; returns its folder for ``publish``.

    Rows are clustered by the partition column first: otherwise each task would
    write a file for nearly every date.
    """
    folder = f"{path.rsplit('/', 1)[1]}.{uuid.uuid4().hex[:12]}"
    writer = df.hint("rebalance", partition_by).write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(f"{path.rsplit('/', 1)[0]}/{folder}")
    return folder


def replace_table(spark: SparkSession, df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Rebuild a table from ``df`` and return a reader of the new contents.

    The table before stays for those still reading it.  Of tables that this
    process replaces again and again, older ones are deleted.
    """
    root, name = path.rsplit("/", 1)
    folder = build_table(df, path, partition_by)
    publish(spark, root, {name: folder})
    made = _made.setdefault(path, [])
    made.append(f"{root}/{folder}")
    while len(made) > 2:
        fs, oldest = _fs(spark, made.pop(0))
        fs.delete(oldest, True)
    return spark.read.schema(df.schema).parquet(f"{root}/{folder}")


def materialize(spark: SparkSession, df: DataFrame, label: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` under the shared work folder and read it back.

    Cuts the lineage of a multi-step job so a lost executor recomputes from the
    written files, not from the start.
    """
    path = new_run_dir(spark, label)
    if partition_by:
        overwrite_partitions(df, path, partition_by)
    else:
        df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
