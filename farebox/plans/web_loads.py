"""Load requested monthly trip files straight from a web address into their tables.

Requests are judged as in `load_requests`.  The latest accepted request of a
target that can be loaded decides what the target holds; if a download fails,
the one before it has its turn.  A target whose turn falls to a file load is
left to that loader.  Each distinct address
(``<base_url>/<color>_tripdata_<YYYY>-<MM>.csv.gz``) is downloaded once, and
several at a time.  The result is a report with one row per monthly request.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from py4j.protocol import Py4JJavaError

from farebox.functions.parse import FAIL, typed_frame
from farebox.plans.load_requests import accepted_requests
from farebox.plans.loads import is_parse_failure
from farebox.schemas import DECLARED_BY_COLOR, MONTHLY_FILE_NAME, YELLOW_COLUMNS, YELLOW_DECLARED
from farebox.session import check_catalog_name, checkpoint_dir, spread
from farebox.sinks.tables import replace_table
from farebox.sources.csv import check_header
from farebox.sources.url import probe_urls, read_url_text

log = logging.getLogger(__name__)

REPORT_SCHEMA = "table_name string, run_id long, url string, rows_loaded long, error string"
UNREACHABLE = "unreachable"
UNPARSEABLE = "unparseable_cell"
BAD_TABLE_NAME = "bad_table_name"
SUPERSEDED = "superseded"
PARALLEL_DOWNLOADS = 8


def web_load_plan(requests: DataFrame, base_url: str) -> DataFrame:
    """Accepted requests that no later file load overrides, monthly ones with their address, latest first per target."""
    accepted = accepted_requests(requests)
    table = F.regexp_replace(F.lower(F.col("target_table")), "-", "_")
    url = F.concat(F.lit(base_url.rstrip("/") + "/"), F.col("color"), F.lit("_tripdata_"),
                   F.lpad(F.col("year").cast("string"), 4, "0"), F.lit("-"),
                   F.lpad(F.col("month").cast("string"), 2, "0"), F.lit(".csv.gz"))
    latest = Window.partitionBy("table_name").orderBy(F.desc("requested_at"), F.desc("run_id"))
    ranked = accepted.select(table.alias("table_name"), "run_id", "requested_at", "loader", "color", url.alias("url"))
    ranked = ranked.withColumn("turn", F.row_number().over(latest)).withColumn(
        "files_before", F.count_if(F.col("loader") == "file").over(latest))
    return ranked.where("files_before = 0").select("table_name", "run_id", "color", "url", "turn")


def _download(spark: SparkSession, url: str, color: str) -> DataFrame | str:
    """The typed rows at an address, written to the checkpoint folder, or why there are none."""
    try:
        declared = DECLARED_BY_COLOR[color]
        text = read_url_text(spark, [url])
        check_header(text.columns, [n for n, _ in declared])
        # One task reads an address in file order, so that a line's ID in it is its position.
        placed = text.withColumn("index", F.monotonically_increasing_id()) if color == "yellow" else text
        return typed_frame(spread(placed), declared, FAIL, keep=["index"] if color == "yellow" else []).checkpoint()
    except (Py4JJavaError, PySparkException, ValueError) as error:
        if not is_parse_failure(error):
            raise
        log.warning("%s does not parse", url)
        return UNPARSEABLE


def ingest_from_web(spark: SparkSession, requests: DataFrame, base_url: str, database: str | None = None) -> DataFrame:
    """Load each target from its latest monthly request that can be loaded; report rows or the reason per request.

    Yellow tables carry each line's position in its file as `index`.
    """
    checkpoint_dir(spark)
    plan = web_load_plan(requests, base_url).collect()  # one row per request that a person made
    addresses = {r.url: r.color for r in plan}
    probed = probe_urls(spark.createDataFrame(list(enumerate(addresses)), "key long, url string")) if addresses else None
    reachable = {r.key for r in probed.where("reachable").collect()} if probed is not None else set()
    wanted = {url: color for k, (url, color) in enumerate(addresses.items()) if k in reachable}
    with ThreadPoolExecutor(max_workers=PARALLEL_DOWNLOADS) as pool:
        found = dict(zip(wanted, pool.map(lambda u: _download(spark, u, wanted[u]), wanted)))
    report, loaded = [], set()
    for r in sorted(plan, key=lambda r: (r.table_name, r.turn)):
        rows, got = None, found.get(r.url, UNREACHABLE)
        if r.table_name in loaded:
            got = SUPERSEDED
        elif not isinstance(got, str):
            try:
                name = check_catalog_name(r.table_name)
                rows, got = replace_table(spark, got, f"{database}.{name}" if database else name), None
                loaded.add(r.table_name)
            except ValueError:
                got = BAD_TABLE_NAME
        report.append((r.table_name, r.run_id, r.url, rows, got))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def load_months_from_web(spark: SparkSession, base_url: str, periods: Iterable[tuple[int, int]], target_table: str) -> DataFrame:
    """Replace a table with the yellow files of the given months, each read from its web address.

    Rows carry `source_file` and `index`, their position in that file.  A month
    without a file, or with one that does not parse, adds no row; the others
    still load.  Returns a row per month: source_file, url, rows_loaded, error.
    """
    checkpoint_dir(spark)
    urls = {name: f"{base_url.rstrip('/')}/yellow/{name}"
            for name in (MONTHLY_FILE_NAME.format(color="yellow", year=y, month=m) for y, m in periods)}
    probed = probe_urls(spark.createDataFrame(list(enumerate(urls.values())), "key long, url string"))
    reachable = {r.key for r in probed.where("reachable").collect()}
    wanted = [name for k, name in enumerate(urls) if k in reachable]
    with ThreadPoolExecutor(max_workers=PARALLEL_DOWNLOADS) as pool:
        found = dict(zip(wanted, pool.map(lambda name: _download(spark, urls[name], "yellow"), wanted)))
    empty = typed_frame(spark.createDataFrame([], ", ".join(f"{c} string" for c in ("source_file", "index", *YELLOW_COLUMNS))), YELLOW_DECLARED,
                        FAIL, keep=["source_file", "index"]).withColumn("index", F.col("index").cast("long"))
    parts = [rows.select(F.lit(name).alias("source_file"), "*") for name, rows in found.items() if not isinstance(rows, str)]
    replace_table(spark, reduce(DataFrame.unionByName, parts, empty), target_table)
    loaded = {r.source_file: r["count"] for r in spark.table(target_table).groupBy("source_file").count().collect()}
    report = [(name, url, loaded.get(name), got if isinstance(got := found.get(name, UNREACHABLE), str) else None) for name, url in urls.items()]
    return spark.createDataFrame(report, "source_file string, url string, rows_loaded long, error string")
