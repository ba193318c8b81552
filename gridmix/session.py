"""Session-level helpers: shared work folder, table loading and guarded joins."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast to every executor.
# The joins here broadcast per-download metadata (one row per download), which
# grows with the number of downloads, not with the readings; the count is
# checked at run time and a shuffle join is used beyond it. Manifest rows are
# a few tens of bytes (1,000,000 rows stay within about 50 MB); a header row
# carries the download's column names (about 1 KB), hence its lower limit.
BROADCAST_ROW_LIMIT = 1_000_000
HEADER_BROADCAST_ROW_LIMIT = 20_000


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints, staged tables and stream state.

    Read from ``spark.checkpoint.dir``, the folder a cluster names for durable
    intermediate data. Where it is unset, a folder under the warehouse (the
    shared location managed tables live in) takes its place.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        path = f"{warehouse.rstrip('/')}/_gridmix_work"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, never used location under the shared work folder."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Load one Parquet table of a folder that holds ``<name>.parquet`` tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str] | str,
    how: str = "inner",
    limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join a metadata side to a large side, broadcasting it only when its row
    count is proven small; otherwise let Spark shuffle both sides.

    ``small`` should be cheap to count (a filtered manifest or header table).
    """
    n = small.count()
    side = F.broadcast(small) if n <= limit else small
    return big.join(side, on=on, how=how)

