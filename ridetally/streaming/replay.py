"""Backfill a streaming job by replaying archived tables in arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetally.operators.arrivals import BACKFILL_BATCHES, arrival_batch_index
from ridetally.sources import folders
from ridetally.sources.tables import read_table
from ridetally.sources.text_files import escape_leading_bom
from ridetally.sources.workspace import (
    new_folder,
    scratch_folder,
    concurrent_output_writers,
)
from ridetally.streaming.inputs import Input
from ridetally.streaming.job import StreamJob


def replay(
    spark: SparkSession,
    data_dir: str,
    job_type: type[StreamJob],
    num_batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Replay the archive through a new job in batches, restarting between batches, and return its result."""
    job = job_type(spark, new_folder(spark, job_type.__name__))
    with scratch_folder(spark, "replay") as root:
        staging_dir = f"{root}/waiting"
        landing_dir = f"{root}/landed"
        for source in job.inputs:
            _write_deliveries(
                read_table(spark, data_dir, source.table),
                source,
                f"{staging_dir}/{source.table}",
                num_batches,
            )
            folders.make_folder(spark, f"{landing_dir}/{source.table}")
        for batch_index in range(num_batches):
            for partition_path in (
                f"{source.table}/delivery={batch_index}" for source in job.inputs
            ):
                if folders.exists(spark, f"{staging_dir}/{partition_path}"):
                    folders.move(
                        spark,
                        f"{staging_dir}/{partition_path}",
                        f"{landing_dir}/{partition_path}",
                    )
            job.run(
                *(
                    source.stream(spark, f"{landing_dir}/{source.table}")
                    for source in job.inputs
                )
            )
    return job.result()


def _write_deliveries(
    df: DataFrame, source: Input, output_dir: str, num_batches: int
) -> None:
    """Write one `delivery` partition per arrival batch, in a single pass."""
    batch_index = arrival_batch_index(df, source.arrival_column, num_batches)
    columns = (
        [escape_leading_bom(F.col("line")).alias("line")]
        if source.as_text
        else source.schema().names
    )
    writer = df.select(*columns, batch_index.alias("delivery")).write.partitionBy(
        "delivery"
    )
    with concurrent_output_writers(df.sparkSession):
        writer.save(output_dir, format="text" if source.as_text else "parquet")
