"""Read the text lines of files named by URLs, one input partition per URL.

Monthly ride files are published as a list of URLs.  This data source lets
Spark fetch them in parallel -- each URL is one task -- and yields
``(url, line_no, line)`` rows decoded with the files' encoding (Latin-1 by
default), the shape the CSV line parser consumes.  Only a line feed ends a
line; a carriage return before it belongs to the last value.  A URL that cannot be read
fails the job with the URL in the message.
"""

from __future__ import annotations

import io
import json
import urllib.request

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from ridegrid.operators.joins import size_checked_broadcast

FORMAT = "ride_url_lines"
SCHEMA = "url string, line_no long, line string"


class UrlLinesReader(DataSourceReader):
    def __init__(self, options):
        self.urls = json.loads(options["urls"])
        self.encoding = options.get("encoding", "ISO-8859-1")

    def partitions(self):
        return [InputPartition(u) for u in self.urls]

    def read(self, partition):
        url = partition.value
        try:
            handle = urllib.request.urlopen(url)
        except Exception as exc:
            raise FileNotFoundError(f"cannot read ride file {url}: {exc}") from exc
        with handle:
            text = io.TextIOWrapper(handle, encoding=self.encoding, newline="\n")
            for number, raw in enumerate(text):
                yield url, number, raw.removesuffix("\n")


class UrlLinesSource(DataSource):
    @classmethod
    def name(cls):
        return FORMAT

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return UrlLinesReader(self.options)


def read_url_lines(spark: SparkSession, urls: list[str], encoding: str = "ISO-8859-1") -> DataFrame:
    spark.dataSource.register(UrlLinesSource)
    return spark.read.format(FORMAT).option("urls", json.dumps(urls)).option("encoding", encoding).load()


def manifest_lines(spark: SparkSession, manifest: DataFrame, encoding: str = "ISO-8859-1") -> DataFrame:
    """``(file_id, line_no, line)`` for every file of the manifest.  Only the
    URL list (one entry per file) passes through the driver."""
    urls = sorted(r.url for r in manifest.select("url").distinct().collect())
    lines = read_url_lines(spark, urls, encoding)
    files, _ = size_checked_broadcast(manifest.select("file_id", "url"))
    return (lines.join(files, "url")
                 .select("file_id", "line_no", "line"))
