"""The daily run: request a year's export, fetch it and publish the long table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmix.config import REGION, TIME, ExportConfig
from gridmix.plans.export_jobs import generated_long, publish_long, without_header
from gridmix.session import new_work_path, read_table
from gridmix.sources.exports import ExportFormatError, header_check, parse_many_exports, strict_rows
from gridmix.sources.remote import read_exports

DEFAULT = ExportConfig()
Fetch = Callable[[SparkSession, Sequence[str]], DataFrame]


def encoded(value: Column) -> Column:
    """Percent-encoded UTF-8; letters, digits and ``-._~()`` stay."""
    text = F.url_encode(value)
    for written, wanted in (("+", "%20"), ("*", "%2A"), ("%7E", "~"), ("%28", "("), ("%29", ")")):
        text = F.replace(text, F.lit(written), F.lit(wanted))
    return text


def request_query(year: Column, zone: Column, region: Column | None = None) -> Column:
    """The query string that asks for a year's export, of one region or of all."""
    parameters = [("lang", F.lit("fr")), ("refine", F.format_string('date_heure:"%d"', year))]
    if region is not None:
        escaped = F.replace(F.replace(region, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"'))
        parameters.append(("refine", F.concat(F.lit('libelle_region:"'), escaped, F.lit('"'))))
    parameters += [
        ("facet", F.lit('facet(name="libelle_region", disjunctive=true)')),
        ("timezone", zone),
        ("use_labels", F.lit("true")),
        ("delimiter", F.lit(";")),
    ]
    return F.concat_ws("&", *(F.concat(F.lit(f"{k}="), encoded(v)) for k, v in parameters))


def export_requests(spark: SparkSession, tables_dir: str, by_region: bool = True) -> DataFrame:
    """Requests for every year and zone in the manifest, one per stored region.

    The result is every region with every year, both short lists.
    """
    years = read_table(spark, tables_dir, "snapshots").select("data_year", "time_zone").distinct()
    if not by_region:
        query = request_query(F.col("data_year"), F.col("time_zone"))
        return years.select("data_year", "time_zone", F.lit(None).cast("string").alias(REGION), query.alias("query"))
    regions = read_table(spark, tables_dir, "mix_store").select(REGION).where(F.col(REGION).isNotNull()).distinct()
    query = request_query(F.col("data_year"), F.col("time_zone"), F.col(REGION))
    return years.crossJoin(regions).select("data_year", "time_zone", REGION, query.alias("query"))


def fetch_and_publish(
    spark: SparkSession, feed: str, regions: Sequence[str] = (), config: ExportConfig = DEFAULT,
    fetch: Fetch = read_exports,
) -> DataFrame:
    """Fetch the year's export from the ``feed`` address and replace the table.

    One request asks for all regions, or one for each of ``regions``. An
    answer counts for its own region only, so no row comes twice. Answers are
    stored once and then checked and parsed from there. A header, time or kept
    measure that cannot be read fails the run and leaves the table as it was.
    ``fetch`` gives (url, line_no, line) for a list of addresses.
    """
    year, zone = F.lit(config.year), F.lit(config.zone)
    wanted = list(dict.fromkeys(regions)) or [None]
    queries = [request_query(year, zone, None if r is None else F.lit(r)) for r in wanted]
    found = spark.range(1).select(F.array(*queries).alias("queries")).first()["queries"]
    urls = [f"{feed}?{query}" for query in found]

    asked = spark.createDataFrame(list(zip(range(len(urls)), urls, wanted)), "snapshot_id bigint, url string, asked string")
    answers = new_work_path(spark, "answers")
    fetch(spark, urls).join(F.broadcast(asked), "url").select("snapshot_id", "line_no", "line").write.parquet(answers)
    lines = spark.read.parquet(answers)

    faults = header_check(lines, config).where(~F.col("ok")).unionByName(without_header(lines, config))
    fault = faults.first()
    if fault is not None:
        raise ExportFormatError(
            f"answer of {urls[fault['snapshot_id']]}: missing {fault['missing']}, twice {fault['clashes']}"
        )
    wide = strict_rows(parse_many_exports(lines, config, measures=config.sectors), config)
    long = generated_long(wide, config.sectors, config, ids=("snapshot_id", TIME, REGION))
    if regions:
        long = long.join(F.broadcast(asked), "snapshot_id").where(F.col(REGION) == F.col("asked"))
    return publish_long(long, config)
