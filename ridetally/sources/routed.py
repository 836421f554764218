"""Write multiple outputs, such as a table and its quarantine, in a single pass over the input.

The `kind` column routes each row to the partition `kind=NAME`. Columns that belong to another
output are null, which takes no space in Parquet.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ridetally.sources import folders
from ridetally.sources.workspace import concurrent_output_writers

KIND = "kind"
QUARANTINE = "quarantine"


@dataclass(frozen=True)
class RoutedFolder:
    """A handle for reading the outputs of `write_routed`."""

    spark: SparkSession
    path: str
    schema: StructType

    def read(self, kind: str, columns: Sequence[str]) -> DataFrame:
        schema = StructType([self.schema[name] for name in columns])
        return (
            self.spark.read.schema(schema)
            .parquet(route_folder(self.path, kind))
            .select(*columns)
        )


def route_folder(folder: str, kind: str) -> str:
    return f"{folder}/{KIND}={kind}"


def write_routed(
    df: DataFrame, folder: str, kinds: Collection[str], partition_by: Sequence[str] = ()
) -> RoutedFolder:
    """Write `df` to a new folder, creating a partition for each of `kinds` even if it has no rows."""
    spark = df.sparkSession
    folders.raise_if_exists(spark, folder)
    with concurrent_output_writers(spark):
        df.write.partitionBy(KIND, *partition_by).parquet(folder)
    for kind in kinds:
        folders.make_folder(spark, route_folder(folder, kind))
    return RoutedFolder(spark, folder, df.schema)
