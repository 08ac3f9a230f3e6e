"""Reading the landed raw tables and writing the star tables as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapstar.session import scratch_path

#: Rows that one task sorts or compares as a whole; larger tables get more tasks, not larger ones.
ROWS_PER_TASK = 1 << 18

RAW_TABLES = ("enrolment_raw", "filings_raw", "indicator_raw")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, base: str, name: str) -> str:
    """Write table ``name`` under ``base``, which must not hold it yet, and return its path."""
    path = f"{base.rstrip('/')}/{name}"
    df.write.parquet(path)
    return path


def read_written(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}")


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    For rows that later steps use more than once: they are worked out once, and a lost executor
    costs no more than its tasks of the running step.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def tasks_for(df: DataFrame) -> int:
    """How many tasks to deal the rows of a landed table to, so that each gets about ``ROWS_PER_TASK`` of them."""
    return df.count() // ROWS_PER_TASK + 1


def stored_version(spark: SparkSession, table: str) -> tuple[int, DataFrame | None]:
    """Number of the newest version of a maintained table, and the rows of the newest complete one.

    Without any version that is (0, None).  A version that a failed writer left incomplete is passed
    over, and its number is not used again.  A table written in one piece, without versions, counts as version 0.  Any error but a missing
    folder is raised, so a table that cannot be read is never taken for a new one.
    """
    path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    root = path_of(table)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(root):
        return 0, None
    names = [status.getPath().getName() for status in files.listStatus(root)]
    begun = sorted(int(name.removeprefix("version-")) for name in names if name.startswith("version-"))
    whole = [n for n in begun if files.exists(path_of(f"{table}/version-{n}/_SUCCESS"))]
    if whole:
        return begun[-1], spark.read.parquet(f"{table}/version-{whole[-1]}")
    return begun[-1] if begun else 0, spark.read.parquet(table) if "_SUCCESS" in names else None


def write_next_version(df: DataFrame, table: str, after: int) -> DataFrame:
    """Write ``df`` as the version that follows ``after`` and return it as stored.

    Readers see it once it is complete; a failed write leaves the version before in place.  A second
    writer that started from the same version fails instead of replacing the first one's rows.
    """
    path = f"{table}/version-{after + 1}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def complete_parts(spark: SparkSession, root: str, name: str, last: str) -> tuple[int, list[str]]:
    """Highest number of the folders ``<name>-<n>`` below ``root``, and those that are complete, in order.

    A folder is complete once the table ``last`` in it, which is written last, is.
    """
    root = root.rstrip("/")
    path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path_of(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path_of(root)):
        return 0, []
    names = [status.getPath().getName() for status in files.listStatus(path_of(root))]
    begun = sorted(int(n.removeprefix(f"{name}-")) for n in names if n.startswith(f"{name}-"))
    whole = [f"{root}/{name}-{n}" for n in begun if files.exists(path_of(f"{root}/{name}-{n}/{last}/_SUCCESS"))]
    return begun[-1] if begun else 0, whole
