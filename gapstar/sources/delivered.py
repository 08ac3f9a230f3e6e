"""Reading delimited files as partners deliver them, each with its own header.

Files of one delivery may name and order their columns differently.  Their header lines are read first, and
every column is mapped to its standard name; a header that doesn't fit fails before any row is read.  Files
with equal headers are then read together, in parallel.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapstar.operators.columns import q
from gapstar.sources.delimited import read_delimited
from gapstar.sources.tables import store


class HeaderError(ValueError):
    """A delivered file's header lacks a column that the job needs, or names one twice."""


def file_headers(spark: SparkSession, path: str, sep: str, encoding: str) -> dict[str, list[str]]:
    """The header fields of every file at or below ``path``; hidden files are left out.

    Only the first line of each file is read.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found, headers = files.listFiles(root, True), {}
    while found.hasNext():
        file = found.next().getPath()
        if file.getName().startswith(("_", ".")):
            continue
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(files.open(file), encoding))
        try:
            headers[file.toString()] = next(csv.reader([reader.readLine() or ""], delimiter=sep), [])
        finally:
            reader.close()
    return headers


def _in_file_order(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Number the rows of each file in ``src_line``; neighbours that are copies of each other share a number."""
    # Dealt out by file first, as the values to compare would otherwise be shuffled a second time beside the rows.
    rows = rows.withColumn("__row", F.monotonically_increasing_id()).repartition("src_file")
    in_file = Window.partitionBy("src_file").orderBy("__block", "__row")
    values = F.struct(*[q(c) for c in columns])
    line = F.row_number().over(in_file).cast("long") + 1
    marked = rows.withColumn("__copy", F.coalesce(values.eqNullSafe(F.lag(values).over(in_file)), F.lit(False))).withColumn("__line", line)
    first = F.last(F.when(~F.col("__copy"), F.col("__line")), ignorenulls=True).over(in_file)
    # Stored once numbered: later steps read the rows several times, and each would shuffle whole files again.
    return store(marked.withColumn("src_line", first).select(*[q(c) for c in columns], "src_file", "src_line"), "delivered_files")


def read_delivered(spark: SparkSession, path: str, standard: Callable[[list[str]], list[str | None]], columns: Sequence[str] | None = None,
                   sep: str = ";", encoding: str = "UTF-8", multi_line: bool = True) -> DataFrame:
    """Rows of all files at or below ``path`` as text, under standard column names.

    ``standard`` maps the fields of a header to standard names, None for columns to leave out.  Without
    ``columns``, all that any file has are returned; a file that lacks one of them has nulls there.  With
    ``columns``, a file that lacks one fails the job.  A name that occurs twice in a file fails, too.  Empty
    fields are null; padding, quotes and (with ``multi_line``) line breaks inside values stay.

    Adds ``src_file``, the file's name, or that of its folder if that reads ``<column>=<name>``; and
    ``src_line``, which follows the order of the rows in the file.  Rows repeated one after the other share it.
    """
    mapped: dict[tuple, list[str]] = defaultdict(list)
    for file, header in file_headers(spark, path, sep, encoding).items():
        names = standard(header)
        known = [name for name in names if name is not None]
        missing, twice = set(columns or []) - set(known), {name for name in known if known.count(name) > 1}
        if missing or twice:
            raise HeaderError(f"{file}: missing columns {sorted(missing)}, repeated columns {sorted(twice)}")
        mapped[tuple(names)].append(file)
    if not mapped:
        raise HeaderError(f"no files at {path}")
    if columns is None:
        columns = list(dict.fromkeys(name for names in mapped for name in names if name is not None))
    folder = F.regexp_extract("__path", r"/[^/=]+=([^/]+)/[^/]+$", 1)
    parts = []
    for names, files in mapped.items():
        schema = ", ".join(f"`__{i}` string" for i in range(len(names)))
        rows = read_delimited(spark, files, sep=sep, encoding=encoding, schema=schema, multi_line=multi_line)
        own = {name: F.col(f"__{i}") for i, name in enumerate(names)}
        parts.append(rows.select(*[own.get(c, F.lit(None).cast("string")).alias(c) for c in columns],
                                 F.col("_metadata.file_path").alias("__path"), F.col("_metadata.file_block_start").alias("__block")))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    name = F.when(folder != "", folder).otherwise(F.regexp_extract("__path", r"([^/]+)$", 1))
    return _in_file_order(rows.withColumn("src_file", name).drop("__path"), columns)
