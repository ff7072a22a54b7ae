"""Cut the lineage of an intermediate table by writing it to shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tierwise.sources.storage import work_dir


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's checkpoint folder and read it back.

    Later stages then survive the loss of executors without repeating the work
    before this point. The files stay in that folder, in a new one per call.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
