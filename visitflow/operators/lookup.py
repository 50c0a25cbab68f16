"""Derived tables that several steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from visitflow.session import new_work_path, remove_at_end


def freeze(df: DataFrame, name: str = "frozen") -> DataFrame:
    """Materialise a derived table as parquet in the shared work folder and
    read it back.

    This cuts lineage like a checkpoint (a lost executor recomputes nothing
    upstream), but runs the plan once, stores columns compressed, and lets
    later reads prune columns and push filters into the scan.  The copy is
    removed when the session ends.
    """
    spark = df.sparkSession
    path = new_work_path(spark, name)
    df.write.parquet(path)
    remove_at_end(spark, path)
    return spark.read.parquet(path)
