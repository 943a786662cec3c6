"""Where jobs keep their stored tables when the caller names only the data root.

Stored tables, checkpoints and streaming state live under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), read from the session. Only
when that setting is missing, as in a local test session, is a fresh folder
created and set as the session's checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from carbonlake.sources.warehouse import DeadLetterTable, Warehouse, run_key
from carbonlake.sources.landing import path_exists, table_path


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, creating a local one only when none is set."""
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        base = sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all machines share")
        base = tempfile.mkdtemp(prefix="carbonlake-")
        sc.setCheckpointDir(base)
    return base


def written_once(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to a new folder of the shared one and read again.

    For tables that a job reads several times: each read takes only the columns it needs.
    """
    path = f"{shared_dir(df.sparkSession)}/carbonlake/shared-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Version of the stored layout; a warehouse written with another layout is not reused.
WAREHOUSE_LAYOUT = 4


def warehouse_for(spark: SparkSession, landing_root: str) -> Warehouse:
    """The warehouse that jobs over ``landing_root`` write to (stable across runs)."""
    key = run_key(os.path.abspath(landing_root) if "://" not in landing_root else landing_root,
                  f"layout{WAREHOUSE_LAYOUT}")
    return Warehouse(spark, os.path.join(shared_dir(spark), "carbonlake", key))


def dead_letter_for(spark: SparkSession, landing_root: str, warehouse: Warehouse) -> DeadLetterTable:
    """The dead-letter table: the landed ``rejected_rows``, if there are any, plus the rows this system appends."""
    landed = table_path(landing_root, "rejected_rows")
    return DeadLetterTable(spark, warehouse.path("raw", "rejected_rows"), base_paths=(landed,) if path_exists(spark, landed) else ())
