"""Publishing tables in the Spark catalog.

A published name is a view over a versioned table. Publishing writes a new
version, then repoints the view in one catalog operation; readers see either
the old version or the new one, never a partial or missing table. A failed
write leaves the view on the old version.

Two tables take turns: the view names the one it replaced, and the next publish
writes there, also in another process. So readers that resolved the view just
before a swap can finish, and no more than two versions are ever kept. One job
at a time may publish under a name.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

VERSION_MARK = "__v"
# Properties of the view: the version it shows, and the one that is written next.
CURRENT_KEY, SPARE_KEY = "gridmix.version", "gridmix.spare_version"
# The default type of written instants has no statistics to skip row groups by.
TIMESTAMP_SETTING = "spark.sql.parquet.outputTimestampType"


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote_name(namespace)}")


def quote_name(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def quote_text(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def _split(name: str) -> tuple[str, str]:
    ns, _, table = name.rpartition(".")
    return ns, table


def new_version_name(name: str) -> str:
    stamp = time.strftime("%Y%m%d%H%M%S", time.gmtime())
    return f"{name}{VERSION_MARK}{stamp}{time.time_ns() % 10**9:09d}_{uuid.uuid4().hex[:6]}"


def published_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """Properties recorded on the published view (empty if not published)."""
    if not spark.catalog.tableExists(name):
        return {}
    rows = spark.sql(f"SHOW TBLPROPERTIES {quote_name(name)}").collect()
    return {r["key"]: r["value"] for r in rows}


def publish(
    df: DataFrame,
    name: str,
    sort_by: Sequence[str] = (),
    properties: Mapping[str, str] | None = None,
) -> str:
    """Replace the table ``name`` with the rows of ``df``, atomically.

    Writes a version as Parquet, over the one before the current if there is
    one, then creates or replaces the view ``name`` over it with the input's
    column order and ``properties``. Returns the version's table name. ``df``
    may read the current version, but not the one before it.

    With ``sort_by`` the rows are rebalanced on its first column, so that
    adaptive execution splits a large value over several tasks and merges
    small ones, and sorted within each file. Filters on these columns then
    skip row groups. The columns stay ordinary ones, which keeps empty text
    apart from null; instants are written with statistics.
    """
    spark = df.sparkSession
    ns, _ = _split(name)
    if ns:
        ensure_namespace(spark, ns)
    columns = df.columns
    known = published_properties(spark, name)
    spare = known.get(SPARE_KEY)
    version = spare if spare and spark.catalog.tableExists(spare) else new_version_name(name)
    if sort_by:
        df = df.hint("rebalance", sort_by[0]).sortWithinPartitions(*sort_by)
    before = spark.conf.get(TIMESTAMP_SETTING)
    spark.conf.set(TIMESTAMP_SETTING, "TIMESTAMP_MICROS")
    try:
        df.write.format("parquet").mode("overwrite").saveAsTable(version)
    finally:
        spark.conf.set(TIMESTAMP_SETTING, before)

    kept = dict(properties or {}) | {CURRENT_KEY: version}
    if CURRENT_KEY in known:
        kept[SPARE_KEY] = known[CURRENT_KEY]
    body = ", ".join(f"{quote_text(k)} = {quote_text(v)}" for k, v in kept.items())
    select = ", ".join(f"`{c}`" for c in columns)
    spark.sql(
        f"CREATE OR REPLACE VIEW {quote_name(name)} TBLPROPERTIES ({body}) AS "
        f"SELECT {select} FROM {quote_name(version)}"
    )
    return version
