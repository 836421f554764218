"""Split historical data into consecutive backfill batches by arrival time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BACKFILL_BATCHES = 3


def arrival_batch_index(df: DataFrame, arrival_col: str, num_batches: int) -> Column:
    """Return each row's zero-based batch index, splitting the non-null `arrival_col` into equal time intervals."""
    batch_index = F.lit(0)
    if num_batches == 1:
        return batch_index
    min_ts, max_ts = df.agg(F.min(arrival_col), F.max(arrival_col)).first()
    if min_ts is None:
        return batch_index
    for i in range(1, num_batches):
        boundary = min_ts + (max_ts - min_ts) * i / num_batches
        batch_index += (
            F.col(arrival_col) >= F.lit(boundary.isoformat()).cast("timestamp_ntz")
        ).cast("int")
    return batch_index
