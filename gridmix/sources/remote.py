"""Remote export source: fetch delimited exports over HTTP(S) in parallel.

One response cannot be split, so parallelism comes from slicing the request:
each slice is one export URL (for example one per year and region), read by
one task on an executor and streamed line by line in Arrow batches. Rows have
the same shape as stored export lines: the slice's URL, the 0-based line
number and the line text without its line feed.

Usage::

    register_export_source(spark)
    lines = read_exports(spark, ["https://host/exports/a.csv", ...])
"""

from __future__ import annotations

import json
import sys
import urllib.request
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# The code in this module runs in executors' Python workers. Pickling it by
# value lets those workers run it whether or not the package is installed on
# them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FORMAT = "gridmix_exports"
SCHEMA = "url string, line_no bigint, line string"
BATCH_LINES = 10_000
TIMEOUT_SECONDS = 600


class ExportSlice(InputPartition):
    def __init__(self, url: str):
        super().__init__(url)
        self.url = url


class ExportReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.urls = json.loads(options["urls"])
        self.timeout = float(options.get("timeout", TIMEOUT_SECONDS))

    def partitions(self) -> Sequence[InputPartition]:
        return [ExportSlice(u) for u in self.urls]

    def read(self, partition: ExportSlice) -> Iterator[pa.RecordBatch]:
        for numbers, texts in fetched_lines(partition.url, self.timeout):
            columns = [pa.array([partition.url] * len(texts)), pa.array(numbers, pa.int64()), pa.array(texts)]
            yield pa.RecordBatch.from_arrays(columns, names=["url", "line_no", "line"])


def fetched_lines(url: str, timeout: float) -> Iterator[tuple[list[int], list[str]]]:
    """Numbers and texts of the lines at ``url``, some thousand at a time."""
    numbers, texts = [], []
    with urllib.request.urlopen(url, timeout=timeout) as response:
        for line_no, raw in enumerate(response):
            numbers.append(line_no)
            texts.append(raw.decode("utf-8").removesuffix("\n"))
            if len(texts) >= BATCH_LINES:
                yield numbers, texts
                numbers, texts = [], []
    if texts:
        yield numbers, texts


class ExportDataSource(DataSource):
    """``spark.read.format('gridmix_exports').option('urls', json_list).load()``"""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return ExportReader(dict(self.options))


def register_export_source(spark: SparkSession) -> None:
    spark.dataSource.register(ExportDataSource)


def read_exports(
    spark: SparkSession, urls: Sequence[str], timeout: float = TIMEOUT_SECONDS
) -> DataFrame:
    """Raw lines of every export URL, one partition per URL."""
    register_export_source(spark)
    return (
        spark.read.format(FORMAT)
        .option("urls", json.dumps(list(urls)))
        .option("timeout", str(timeout))
        .load()
    )


def fetch_snapshots(snapshots: DataFrame, address: Column | None = None, timeout: float = TIMEOUT_SECONDS) -> DataFrame:
    """Lines of every CSV download listed in the manifest ``snapshots``.

    Each is fetched once from its ``source_url``, or from ``address`` where a
    mirror answers for it, and keeps its line texts as they are. The addresses
    stay in the cluster, so the manifest may be long; a request that fails ends
    the job. Returns snapshot_id, source_url, line_no and line.
    """
    wanted = snapshots.where("file_format = 'csv'").dropDuplicates(["snapshot_id"])
    asked = wanted.select("snapshot_id", "source_url", (F.col("source_url") if address is None else address).alias("address"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["snapshot_id", "source_url", "line_no", "line"]
        for batch in batches:
            for row in batch.to_pylist():
                for numbers, texts in fetched_lines(row["address"], timeout):
                    same = [pa.array([row[c]] * len(texts), k) for c, k in zip(names, (pa.int64(), pa.string()))]
                    yield pa.RecordBatch.from_arrays([*same, pa.array(numbers, pa.int64()), pa.array(texts)], names=names)

    # A stated number of partitions is not merged, so requests run side by side.
    slices = int(snapshots.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return asked.repartition(slices, "snapshot_id").mapInArrow(fetch, "snapshot_id bigint, source_url string, line_no bigint, line string")
