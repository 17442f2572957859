"""A stored table with one row per key that new rows are merged into, such as current drive legs or known addresses."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railreach.sources.sinks import has_file, mark, table_exists, write_partitions


class MergedTable:
    """One row per key at ``path``, in folders by a hash of the key, so that a merge rewrites only the folders it touches.

    ``newest`` keeps one row per key and must not depend on row order, nor on what was merged before. Then rows can come late,
    repeatedly and in any order. A merge is written beside the table first. If a run stops while the table's folders are being
    replaced, the next run finishes that from there (``settle``), so nothing is lost. One run at a time may write.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: list[str], newest: Callable[[DataFrame], DataFrame],
                 buckets: int = 64):
        self.spark, self.path, self.keys, self.newest, self.buckets = spark, path, keys, newest, buckets
        self.schema = f"{schema}, bucket string"
        self.columns = [field.split()[0] for field in schema.split(", ")]
        self.merging = f"{path}-merging"

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def _replace(self) -> None:
        write_partitions(self.spark.read.schema(self.schema).parquet(self.merging), self.path, "bucket")
        mark(self.spark, f"{self.merging}/_REPLACED")

    def settle(self) -> None:
        """Finish a merge that was interrupted, and check that the table has as many buckets as this one."""
        if has_file(self.spark, f"{self.merging}/_SUCCESS") and not has_file(self.spark, f"{self.merging}/_REPLACED"):
            self._replace()
        if table_exists(self.spark, self.path):
            other = self._stored().where(~F.col("bucket").endswith(f"-of-{self.buckets}")).select("bucket").first()
            if other:
                raise ValueError(f"{self.path} was written with another number of buckets ({other.bucket}), not {self.buckets}")

    def merge(self, rows: DataFrame) -> None:
        """Take in ``rows``. Merging rows again, or older ones, changes nothing."""
        place = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets))
        label = F.format_string(f"%d-of-{self.buckets}", place)
        rows = self.newest(rows.select(*self.columns)).withColumn("bucket", label)
        if table_exists(self.spark, self.path):
            touched = rows.select("bucket").distinct()
            stored = self._stored().join(touched, "bucket", "left_semi").select(*self.columns)
            rows = self.newest(stored.unionByName(rows.drop("bucket"))).withColumn("bucket", label)
        rows.select(*self.columns, "bucket").repartition("bucket").write.mode("overwrite").parquet(self.merging)
        self._replace()

    def read(self) -> DataFrame:
        """The stored rows; none if nothing was merged yet."""
        if not table_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema).select(*self.columns)
        return self._stored().select(*self.columns)
