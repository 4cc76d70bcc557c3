"""The archive's tables, found by name in one folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from firstlight.functions.lines import NUMBERED, UNNUMBERED
from firstlight.sources.catalog import read_catalog
from firstlight.sources.logs import read_log, read_log_stream, with_layout

FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_file", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("published_at", T.TimestampType(), True),
        T.StructField("record", T.StringType(), True),
    ]
)

STATIONS_SCHEMA = T.StructType(
    [
        T.StructField("code", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("longitude", T.DoubleType(), True),
        T.StructField("rho_cos", T.DoubleType(), True),
        T.StructField("rho_sin", T.DoubleType(), True),
    ]
)


@dataclass(frozen=True)
class ArchiveTables:
    """Parquet tables ``<root>/<name>.parquet`` of one archive snapshot."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def log(self, layout: str) -> DataFrame:
        """One log: value, batch_id, received_at."""
        return read_log(self.spark, self.path(f"{layout}_obs"))

    def numbered(self) -> DataFrame:
        return self.log(NUMBERED)

    def unnumbered(self) -> DataFrame:
        return self.log(UNNUMBERED)

    def logs(self) -> DataFrame:
        """Both logs with their layout: layout, value, batch_id, received_at."""
        return with_layout(self.numbered(), NUMBERED).unionByName(
            with_layout(self.unnumbered(), UNNUMBERED)
        )

    def log_stream(self, layout: str) -> DataFrame:
        """One log read as a stream of files in arrival order."""
        # A file source watches a folder or a glob; the glob names the log's files.
        return read_log_stream(self.spark, self.path(f"{layout}_obs") + "*")

    def catalog(self) -> DataFrame:
        return read_catalog(self.spark, self.path("orbit_catalog"), format="parquet")

    def feed(self) -> DataFrame:
        return self.spark.read.schema(FEED_SCHEMA).parquet(self.path("catalog_feed"))

    def feed_stream(self) -> DataFrame:
        """The feed read as a stream of files in arrival order."""
        return self.spark.readStream.schema(FEED_SCHEMA).parquet(self.path("catalog_feed") + "*")

    def stations(self) -> DataFrame:
        return self.spark.read.schema(STATIONS_SCHEMA).parquet(self.path("stations"))
