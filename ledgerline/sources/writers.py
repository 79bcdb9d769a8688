"""Dataset writers.

Jobs write their durable outputs (splits, error sets, predictions, result
tables) as Parquet, JSON Lines or CSV, optionally partitioned by columns so
that readers prune whole folders.  Every write goes to a fresh folder below
the session's shared checkpoint folder unless the caller names a path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import work_dir


def write_dataset(
    df: DataFrame,
    name: str,
    by: Sequence[str] = (),
    fmt: str = "parquet",
    path: str | None = None,
    mode: str = "errorifexists",
) -> str:
    """Write ``df`` and return the folder it was written to."""
    target = path or work_dir(df.sparkSession, name)
    writer = df.write.mode(mode).format(fmt)
    if by:
        writer = writer.partitionBy(*by)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.save(target)
    return target


def write_and_reload(df: DataFrame, name: str, by: Sequence[str] = (), path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return the written table.

    Reading back the written files both cuts the lineage and makes the
    returned frame exactly what was stored, so later actions do not recompute
    the job.
    """
    target = write_dataset(df, name, by=by, path=path)
    # the written schema is known, so an empty result (no part files) reads back too
    return df.sparkSession.read.schema(df.schema).parquet(target).select(*df.columns)


def small_tasks(rows: DataFrame, n_rows: int, most: int = 20_000) -> int:
    """How many tasks get about ``most`` of ``n_rows`` rows each."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, n_rows // most + 1)


def in_small_tasks(rows: DataFrame, key: str, n_rows: int | None = None, most: int = 20_000, numbered: bool = False) -> DataFrame:
    """Deal ``rows``, ``n_rows`` if known, out by ``key`` so that a task gets about ``most`` of them, however many there are.

    For rows that become much wider before they are written into folders by a
    column's values: a task sorts all of its rows for that.  If ``numbered``, ``key``
    is the number of a row's task, below ``small_tasks``.  Tables dealt out by such
    numbers are then joined and grouped by them and other columns where they are.
    """
    n = small_tasks(rows, rows.count() if n_rows is None else n_rows, most)
    return rows.repartitionById(n, F.col(key)) if numbered else rows.repartition(n, key)


def _versions(spark: SparkSession, table: str) -> dict[int, bool]:
    """Version numbers below ``table`` (any Hadoop file system) and whether each was written to its end."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    path = hadoop.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = {}
    for status in fs.listStatus(path) if fs.exists(path) else []:
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            found[int(name[2:])] = fs.exists(hadoop.Path(status.getPath(), "_SUCCESS"))
    return found


def complete_versions(spark: SparkSession, table: str) -> list[int]:
    return sorted(v for v, done in _versions(spark, table).items() if done)


def latest_version(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest complete version of a table kept in versions, or None."""
    complete = complete_versions(spark, table)
    return spark.read.parquet(f"{table}/v={complete[-1]}") if complete else None


def write_version(df: DataFrame, table: str, by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as the next version of ``table`` and return it.

    Nothing is replaced: readers see the version before until this one is
    complete, and a run that was stopped leaves a version that no one reads.
    """
    version = max(_versions(df.sparkSession, table), default=-1) + 1
    return write_and_reload(df, table, by=by, path=f"{table}/v={version}")
