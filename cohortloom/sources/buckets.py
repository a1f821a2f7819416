"""Tables bucketed and sorted by a key, so that they can be joined without a shuffle.

Spark keeps bucketing metadata only in its catalog. Each folder is therefore registered as an
external table on write, and again on first read from a session with a different catalog. No
metastore is needed, and dropping a catalog entry does not delete the files.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cohortloom.functions.quoting import quoted
from cohortloom.session import configured
from cohortloom.sources.locations import Location

# These make Spark use the sort order within files, and keep a scan bucketed even when it only
# feeds another bucketed table. Neither is needed to avoid the shuffle.
BUCKET_CONF = {
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
}

_catalog_lock = Lock()


@dataclass(frozen=True)
class BucketSpec:
    """A layout of ``count`` bucket files, hash-partitioned and sorted by ``key``.

    Tables with the same spec are joined and aggregated on the key with one task per bucket, so the
    key must not be heavily skewed.
    """

    key: str
    count: int

    def __post_init__(self) -> None:
        if self.count < 1:
            raise ValueError("a table needs at least one bucket")

    def dealt(self, df: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket. Spark skips the shuffle if it is redundant."""
        return df.repartition(self.count, self.key)

    def save(self, df: DataFrame, path: str) -> None:
        """Write the DataFrame to a new folder as a bucketed table."""
        folder = Location(df.sparkSession, path)
        writer = self.dealt(df).write.bucketBy(self.count, self.key).sortBy(self.key)
        writer.saveAsTable(_catalog_name(folder), "parquet", path=folder.qualified)

    def read(self, folder: Location, schema: StructType) -> DataFrame:
        """Read a folder as a bucketed table, registering it in the catalog if needed."""
        spark = folder.spark
        name = _catalog_name(folder)
        key = quoted(self.key)
        if not spark.catalog.tableExists(name):
            path = folder.qualified.replace("\\", "\\\\").replace("'", "\\'")
            # Column names come from free text and may contain variable substitution syntax.
            with _catalog_lock, configured(
                spark, {"spark.sql.variable.substitute": "false"}
            ):
                spark.sql(
                    f"CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()}) USING parquet"
                    f" CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.count} BUCKETS"
                    f" LOCATION '{path}'"
                )
        return spark.table(name)


def _catalog_name(folder: Location) -> str:
    return f"cohortloom_{hashlib.sha256(folder.qualified.encode()).hexdigest()[:32]}"
