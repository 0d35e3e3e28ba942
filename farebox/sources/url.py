"""Read CSV files straight from web addresses (https://, http://, file://).

A Python data source with one input partition per address: each address is
downloaded and parsed by one task, so many monthly files download in
parallel, and rows reach Spark as Arrow record batches.  Cells arrive as text
and are typed by the same Spark expressions as local CSV files.
"""

from __future__ import annotations

import csv
import gzip
import io
import json
import sys
import urllib.request
import zlib
from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from farebox.functions.parse import FAIL, typed_frame
from farebox.sources.csv import apply_inferred_types, check_header, column_names

# The executor-side code of this module (Python tasks) is shipped with the
# tasks themselves, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SOURCE_NAME = "farebox_url_csv"
URL_SEPARATOR = "\n"
BLOCK_BYTES = 16 << 20  # parsed at a time; no record may be longer
BYTE_ORDER_MARK = "\ufeff"
TIMEOUT_SECONDS = 300


MALFORMED_FILE = "malformed CSV file"


def _bytes(url: str):
    stream = urllib.request.urlopen(url, timeout=TIMEOUT_SECONDS)
    return gzip.GzipFile(fileobj=stream) if url.lower().endswith(".gz") else stream


def url_header(url: str) -> list[str]:
    """The first record of a CSV file.  An empty or damaged file raises `MALFORMED_FILE`."""
    with io.TextIOWrapper(_bytes(url), encoding="utf-8", newline="") as text:
        try:
            header = next(csv.reader(text), None)
        except (EOFError, zlib.error, gzip.BadGzipFile, UnicodeDecodeError, csv.Error) as error:
            raise ValueError(f"{MALFORMED_FILE}: {url} cannot be read: {error}") from error
    if header is None:
        raise ValueError(f"{MALFORMED_FILE}: {url} is empty")
    return header


class UrlPartition(InputPartition):
    def __init__(self, url: str):
        super().__init__(url)
        self.url = url


class UrlCsvReader(DataSourceReader):
    def __init__(self, urls: list[str], schema: T.StructType, header: list[str]):
        self.urls, self.header = urls, header
        self.names = [f.name for f in schema.fields]

    def partitions(self):
        return [UrlPartition(u) for u in self.urls]

    def read(self, partition):
        import pyarrow as pa
        from pyarrow import csv as arrow_csv

        url, places = partition.url, [f"f{i}" for i in range(len(self.names))]
        cells = arrow_csv.ConvertOptions(column_types=dict.fromkeys(places, pa.string()), null_values=[""], strings_can_be_null=True)
        parts = arrow_csv.ReadOptions(use_threads=False, block_size=BLOCK_BYTES, autogenerate_column_names=True)
        with _bytes(url) as stream:
            try:
                first = True
                for batch in arrow_csv.open_csv(stream, parts, arrow_csv.ParseOptions(newlines_in_values=True), cells):
                    if first and len(batch):
                        # The parser leaves out a byte order mark.
                        header = [column[0].as_py() or "" for column in batch.columns]
                        if header != [name.removeprefix(BYTE_ORDER_MARK) if i == 0 else name for i, name in enumerate(self.header)]:
                            raise ValueError(f"{MALFORMED_FILE}: the header of {url} differs from the first file's header")
                        batch, first = batch.slice(1), False
                    yield pa.RecordBatch.from_arrays(batch.columns, names=self.names)
            except (EOFError, zlib.error, gzip.BadGzipFile, pa.ArrowInvalid) as error:
                raise ValueError(f"{MALFORMED_FILE}: {url} cannot be read to its end: {error}") from error


class UrlCsvDataSource(DataSource):
    """Options: ``urls`` (newline-separated addresses) and ``header`` (a JSON list of names)."""

    @classmethod
    def name(cls):
        return SOURCE_NAME

    def schema(self):
        names = column_names(json.loads(self.options["header"]))
        return T.StructType([T.StructField(n, T.StringType(), True) for n in names])

    def reader(self, schema):
        return UrlCsvReader(self.options["urls"].split(URL_SEPARATOR), schema, json.loads(self.options["header"]))


def read_url_text(spark: SparkSession, urls: Sequence[str]) -> DataFrame:
    """Cells of the CSV files at `urls` as text (empty cell null), header from the first address.

    An unreachable address fails here (header) or in the reading task.
    """
    urls = list(urls)
    names = url_header(urls[0])
    spark.dataSource.register(UrlCsvDataSource)
    return (spark.read.format(SOURCE_NAME).option("urls", URL_SEPARATOR.join(urls))
                 .option("header", json.dumps(names)).load())


def read_url_csv(spark: SparkSession, urls: Sequence[str]) -> DataFrame:
    """CSV files from web addresses with types inferred over all values, missing-value tokens null."""
    return apply_inferred_types(read_url_text(spark, urls))


def read_url_typed(spark: SparkSession, urls: Sequence[str], declared, on_error: str = FAIL) -> DataFrame:
    """CSV files from web addresses with declared types bound by header name."""
    text = read_url_text(spark, urls)
    check_header(text.columns, [n for n, _ in declared])
    return typed_frame(text, declared, on_error)


PROBE_SCHEMA = T.StructType([T.StructField("key", T.LongType()), T.StructField("reachable", T.BooleanType())])


def _probe_urls(batches):
    import pandas as pd

    for pdf in batches:
        reachable = []
        for address in pdf["url"]:
            try:
                with urllib.request.urlopen(address, timeout=TIMEOUT_SECONDS) as stream:
                    stream.read(1)
                reachable.append(True)
            except (OSError, ValueError):
                reachable.append(False)
        yield pd.DataFrame({"key": pdf["key"], "reachable": reachable})


def probe_urls(addresses: DataFrame) -> DataFrame:
    """For rows (key long, url string): whether each address answers, probed in parallel on executors."""
    return addresses.select("key", "url").mapInPandas(_probe_urls, PROBE_SCHEMA)
