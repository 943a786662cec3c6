"""Warehouse tables stored as Parquet under one root, written without overwriting anything.

Layout: ``<root>/<layer>/<table>``, with layers ``raw`` (loaded tables),
``mart`` (marts, forecasts, anomalies) and ``history`` (versioned tables).

Every write goes to a folder of its own, and a folder counts only once its
write has committed (Spark writes ``_SUCCESS`` last), so readers never see a
half-written table and no write ever deletes or overwrites earlier output:

* a full refresh writes ``<table>/v=<n+1>`` and readers take the newest
  committed version, so publishing a refresh is a single atomic step; tables that
  belong together are parts of one version;
* a folder named after a deterministic key (a dead-letter run, a merged file
  set, a streaming epoch) is written once; a retry finds it committed and
  skips it, and a retry after a write that died before committing writes a
  fresh attempt folder ``<name>.a<k>`` beside the uncommitted one.

Old versions stay until upkeep removes those that its own run wrote
(:func:`remove_own`); older ones are left to an operator's retention policy.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from carbonlake.schemas import REJECTED_ROWS_SCHEMA

ATTEMPT_MARK = ".a"
# Folders that this process has written.
_own_folders: set[str] = set()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the directories directly under ``path`` (empty when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write into ``path`` has committed (its ``_SUCCESS`` marker exists)."""
    fs, hpath = _fs(spark, os.path.join(path, "_SUCCESS"))
    return bool(fs.exists(hpath))


def logical_name(folder: str) -> str:
    """The folder name without its attempt suffix (``run=abc.a2`` -> ``run=abc``)."""
    return folder.split(ATTEMPT_MARK, 1)[0]


def committed_folders(spark: SparkSession, parent: str, prefix: str) -> dict[str, str]:
    """Committed folders under ``parent`` whose names start with ``prefix``: logical name to folder name.

    When several attempts of one name committed (they hold the same rows),
    the first one is used.
    """
    out: dict[str, str] = {}
    for d in list_subdirs(spark, parent):
        if d.startswith(prefix) and is_committed(spark, os.path.join(parent, d)):
            out.setdefault(logical_name(d), d)
    return out


def write_once(df: DataFrame, parent: str, name: str, partition_by: list[str] | None = None,
               observe: Observation | None = None) -> tuple[str, bool]:
    """Write ``df`` as folder ``name`` under ``parent`` unless a committed attempt of it exists.

    Returns the committed folder's path and whether this call wrote it. The
    rows of a named folder are determined by its name, so skipping a committed
    attempt loses nothing.
    """
    spark = df.sparkSession
    done = committed_folders(spark, parent, name)
    if name in done:
        return os.path.join(parent, done[name]), False
    taken = {d for d in list_subdirs(spark, parent) if logical_name(d) == name}
    folder, k = name, 1
    while folder in taken:
        k += 1
        folder = f"{name}{ATTEMPT_MARK}{k}"
    out = df if observe is None else df.observe(observe, F.count(F.lit(1)).alias("rows"))
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(os.path.join(parent, folder))
    _own_folders.add(os.path.join(parent, folder))
    return os.path.join(parent, folder), True


def remove_own(spark: SparkSession, folders: list[str]) -> list[str]:
    """Remove those of ``folders`` that this process has written itself; returns the others, which stay."""
    for folder in _own_folders.intersection(folders):
        fs, path = _fs(spark, folder)
        fs.delete(path, True)
        _own_folders.remove(folder)
    return [folder for folder in folders if is_committed(spark, folder)]


class Warehouse:
    """Stored tables under ``root``, each a series of committed versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, layer: str, table: str) -> str:
        return os.path.join(self.root, layer, table)

    def _versions(self, layer: str, table: str) -> tuple[list[int], dict[str, str]]:
        base = self.path(layer, table)
        every = sorted({int(logical_name(d).split("=", 1)[1]) for d in list_subdirs(self.spark, base)
                        if d.startswith("v=")})
        return every, committed_folders(self.spark, base, "v=")

    def replace(self, df: DataFrame, layer: str, table: str) -> int:
        """Publish ``df`` as the table's next version and return the number of rows written.

        The count is observed during the write itself, so the data is not scanned twice.
        """
        every, _ = self._versions(layer, table)
        obs = Observation(f"rows_{layer}_{table}_{uuid.uuid4().hex[:8]}")
        write_once(df, self.path(layer, table), f"v={every[-1] + 1 if every else 0}", observe=obs)
        return int(obs.get["rows"])

    def replace_together(self, tables: dict[str, DataFrame], layer: str, name: str) -> dict[str, int]:
        """Publish several tables as the parts of one version of ``name``; returns their row counts.

        The version counts only once all parts are written, so readers see either all old or all new parts.
        """
        every, _ = self._versions(layer, name)
        version = os.path.join(self.path(layer, name), f"v={every[-1] + 1 if every else 0}")
        counts = {}
        for part, df in tables.items():
            obs = Observation(f"rows_{part}_{uuid.uuid4().hex[:8]}")
            write_once(df, version, part, observe=obs)
            counts[part] = int(obs.get["rows"])
        fs, marker = _fs(self.spark, os.path.join(version, "_SUCCESS"))
        fs.create(marker, False).close()
        return counts

    def version_paths(self, layer: str, table: str) -> list[str]:
        """Folders of all committed versions."""
        return [os.path.join(self.path(layer, table), folder) for folder in self._versions(layer, table)[1].values()]

    def current_path(self, layer: str, table: str) -> str | None:
        """Folder of the newest committed version, or ``None`` when there is none."""
        _, done = self._versions(layer, table)
        if not done:
            return None
        newest = max(done, key=lambda n: int(n.split("=", 1)[1]))
        return os.path.join(self.path(layer, table), done[newest])

    def read(self, layer: str, table: str, schema=None, part: str = "") -> DataFrame:
        """The newest committed version of a table, or of one ``part`` of tables published together."""
        path = self.current_path(layer, table)
        if path is None:
            raise FileNotFoundError(f"no committed version of {layer}/{table} under {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(os.path.join(path, part))

    def exists(self, layer: str, table: str) -> bool:
        return self.current_path(layer, table) is not None


def run_key(*parts: object) -> str:
    """A short, stable key naming one run of one job."""
    return hashlib.sha1("|".join(str(p) for p in parts).encode("utf-8")).hexdigest()[:16]


class DeadLetterTable:
    """Append-only table of rejected rows.

    ``base_paths`` are existing dead-letter tables that are read but never
    written (for example the rows quarantined by earlier systems);
    ``append_dir`` receives this system's rows, one committed folder per run.
    """

    def __init__(self, spark: SparkSession, append_dir: str, base_paths: tuple[str, ...] = ()):
        self.spark = spark
        self.append_dir = append_dir
        self.base_paths = base_paths

    def _run_paths(self) -> list[str]:
        runs = committed_folders(self.spark, self.append_dir, "run=")
        return [os.path.join(self.append_dir, folder) for _, folder in sorted(runs.items())]

    def appended(self) -> DataFrame:
        """The rows this system's runs appended."""
        paths = self._run_paths()
        if not paths:
            return self.spark.createDataFrame([], REJECTED_ROWS_SCHEMA)
        return self.spark.read.parquet(*paths).select(*REJECTED_ROWS_SCHEMA.fieldNames())

    def read(self) -> DataFrame:
        """Every rejected row: the base tables plus all appended runs."""
        out = self.appended()
        for path in self.base_paths:
            out = out.unionByName(self.spark.read.schema(REJECTED_ROWS_SCHEMA).parquet(path))
        return out

    def seen_payloads(self) -> DataFrame:
        """(source_table, payload_sha) of every row this table's runs appended.

        The hash is stored with each appended row, so checking new rows against
        what was already quarantined never re-hashes old payloads.
        """
        paths = self._run_paths()
        if not paths:
            return self.spark.createDataFrame([], "source_table string, payload_sha string")
        return self.spark.read.parquet(*paths).select("source_table", "payload_sha")

    def write_run(self, rows: DataFrame, run: str) -> int:
        """Append the rows of one run, once: a run already committed is not written again.

        Returns the number of rows this call appended.
        """
        obs = Observation(f"rejected_{run}_{uuid.uuid4().hex[:8]}")
        _, wrote = write_once(
            rows.select(*REJECTED_ROWS_SCHEMA.fieldNames(), F.sha2("payload", 256).alias("payload_sha")),
            self.append_dir, f"run={run}", observe=obs)
        return int(obs.get["rows"]) if wrote else 0
