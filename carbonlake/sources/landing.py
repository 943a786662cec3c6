"""Landing tables: raw lines exactly as they arrived, with their lineage.

Every landed data value is text. The landing system adds ``source_file`` (path of
the landed file), ``line_no`` (line in that file, the header being line 1) and
``landed_at`` (UTC time the file landed). Landing order is
``(landed_at, source_file, line_no)``; a line delivered twice appears as two
identical rows with the same ``(source_file, line_no)``.
"""

from __future__ import annotations

import csv
import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carbonlake.schemas import COUNTRY_CODES_SCHEMA, LANDED_SCHEMAS, REJECTED_ROWS_SCHEMA


# Files whose header is read at the same time.
HEADER_READERS = 16


def table_path(root: str, name: str) -> str:
    """Location of a named table under a data root (``<root>/<name>.parquet``)."""
    return os.path.join(root, f"{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever store its path names."""
    there = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(there.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(there))


def _located(spark: SparkSession, name: str, root: str, fallback_root: str | None) -> str:
    """The first of a table's possible places that exists: Parquet, then CSV, under each root in turn."""
    places = [os.path.join(r, f"{name}.{kind}") for r in (root, fallback_root) if r is not None for kind in ("parquet", "csv")]
    return next((p for p in places if path_exists(spark, p)), places[0])


def read_source(spark: SparkSession, root: str, name: str, fallback_root: str | None = None) -> DataFrame:
    """Read one landing table with its declared all-text schema.

    Only ``installations``, ``emissions`` and ``allowances`` are accepted; any
    other name raises ``ValueError`` before a job starts. The schema is declared,
    never inferred, so values arrive untrimmed and unconverted. Every landed row
    is returned, repeated deliveries included; :func:`landing_order` gives the
    order that keep-last rules use. The table is ``<root>/<name>.parquet`` or
    ``<root>/<name>.csv`` (a file, or a folder of files; see :func:`read_landed_csv`).
    When both are missing and the caller names a ``fallback_root``, the table is read
    from there (its rows carry their own ``source_file``, so the lineage shows it).
    """
    if name not in LANDED_SCHEMAS:
        raise ValueError(f"unknown landing table {name!r}; expected one of {sorted(LANDED_SCHEMAS)}")
    path = _located(spark, name, root, fallback_root)
    if path.endswith(".csv"):
        return read_landed_csv(spark, path, name)
    return spark.read.schema(LANDED_SCHEMAS[name]).parquet(path)


def _files(spark: SparkSession, path: str) -> list:
    """Status of every data file at or under ``path``."""
    there = spark._jvm.org.apache.hadoop.fs.Path(path)
    listing = there.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).listFiles(there, True)
    files = []
    while listing.hasNext():
        file = listing.next()
        if not file.getPath().getName().startswith(("_", ".")):
            files.append(file)
    return files


def landing_state(spark: SparkSession, root: str) -> str:
    """A text that changes when any landed file is added, replaced or removed."""
    places = [_located(spark, name, root, None) for name in (*LANDED_SCHEMAS, "country_codes")]
    files = [f for place in places if path_exists(spark, place) for f in _files(spark, place)]
    return " ".join(sorted(f"{f.getPath()}|{f.getLen()}|{f.getModificationTime()}" for f in files))


def _headers(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """Files under ``path``, grouped by the column names in their first line."""
    files = [f.getPath() for f in _files(spark, path)]
    hadoop = spark._jsparkSession.sessionState().newHadoopConf()

    def header(file) -> tuple[str, ...]:
        lines = spark._jvm.java.util.Scanner(file.getFileSystem(hadoop).open(file), "UTF-8")
        try:
            first = lines.nextLine() if lines.hasNextLine() else ""
        finally:
            lines.close()
        return tuple(name.strip() for name in next(csv.reader([first.removeprefix("\ufeff")]), []))

    by_header: dict[tuple[str, ...], list[str]] = {}
    with ThreadPoolExecutor(HEADER_READERS) as pool:
        for file, names in zip(files, pool.map(header, files)):
            if names:
                by_header.setdefault(names, []).append(file.toString())
    return by_header


def read_landed_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read landed CSV files (a file, or a folder of files) of a named table as all-text lines.

    Each file's first line is its header, and columns are taken by their header name, so files
    may order them differently; a declared column a file lacks is null and other columns are
    ignored. Fields may be quoted, with doubled quotes, commas and line breaks inside, and come back
    as they are, outer spaces included. Empty fields are null. A quote that is never closed takes the rest of the
    file into its field, so that a load rejects that record whole.

    Lineage comes from the files' own ``source_file``, ``line_no`` and ``landed_at`` columns. Where a
    file lacks one, it is the file's path, the line on which the record starts (the header being line 1)
    or the file's modification time.

    Spark reads every file whole in one task, as a line break may lie inside a field; large tables should land as
    many files. The caller reads only the first line of each.
    """
    if name not in LANDED_SCHEMAS:
        raise ValueError(f"unknown landing table {name!r}; expected one of {sorted(LANDED_SCHEMAS)}")
    declared = LANDED_SCHEMAS[name]
    parts = [_with_header(spark, files, header, declared) for header, files in _headers(spark, path).items()]
    return reduce(DataFrame.unionAll, parts) if parts else spark.createDataFrame([], declared)


def _with_header(spark: SparkSession, files: list[str], header: tuple[str, ...], declared: T.StructType) -> DataFrame:
    """Lines of files that share one header, with the declared columns."""
    at = {column: header.index(column) for column in declared.fieldNames() if column in header}
    positional = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(header))])
    rows = (spark.read.schema(positional)
            .csv(files, header=True, multiLine=True, quote='"', escape='"', enforceSchema=True,
                 ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
            .select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_modification_time").alias("modified")))
    derived = {"source_file": F.col("file"), "landed_at": F.col("modified")}
    if "line_no" not in at:
        # A file is read in order by one task, so ids rise from record to record; it is then no larger a group than a task.
        breaks = sum((F.length(c) - F.length(F.replace(c, F.lit("\n"))) for c in (F.coalesce(f"c{i}", F.lit("")) for i in range(len(header)))), F.lit(0))
        so_far = Window.partitionBy("file").orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
        rows = (rows.withColumn("id", F.monotonically_increasing_id()).withColumn("breaks", breaks)
                .withColumn("next_line", F.sum(F.col("breaks") + 1).over(so_far) + 2))
        derived["line_no"] = F.col("next_line") - F.col("breaks") - 1
    return rows.select(*[
        (F.nullif(F.col(f"c{at[f.name]}"), F.lit("")) if f.name in at else derived.get(f.name, F.lit(None)))
        .cast(f.dataType).alias(f.name) for f in declared.fields])


def read_country_codes(spark: SparkSession, root: str, fallback_root: str | None = None) -> DataFrame:
    """The country lookup (code, name, population), from Parquet or CSV as in :func:`read_source`."""
    path = _located(spark, "country_codes", root, fallback_root)
    reader = spark.read.schema(COUNTRY_CODES_SCHEMA)
    return reader.csv(path, header=True, enforceSchema=False) if path.endswith(".csv") else reader.parquet(path)


def read_rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """The dead-letter table of rows rejected by earlier runs."""
    return spark.read.schema(REJECTED_ROWS_SCHEMA).parquet(table_path(root, "rejected_rows"))


# The columns of a line's landing position, in the order they are compared.
LANDING_ORDER = ("landed_at", "source_file", "line_no")


def landing_order() -> Column:
    """Sortable landing position ``(landed_at, source_file, line_no)``; later is greater."""
    return F.struct(*LANDING_ORDER)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per landed line: drops repeated deliveries of the same ``(source_file, line_no)``.

    Repeated deliveries are identical rows, so which copy survives does not matter.
    """
    return lines.dropDuplicates(["source_file", "line_no"])
