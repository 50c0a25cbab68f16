"""Loading steps shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.operators.sessions import cast_and_fill
from visitflow.operators.windows import (WINDOWS, attach_label, feature_rows, window_labels)
from visitflow.sources.exports import HISTORY, read_export, typed_sessions


def typed_export(spark: SparkSession, data_dir: str, export: str = HISTORY) -> DataFrame:
    return typed_sessions(read_export(spark, data_dir, export))


def numeric_export(spark: SparkSession, data_dir: str, export: str = HISTORY) -> DataFrame:
    return cast_and_fill(typed_export(spark, data_dir, export))


def windows_for(split: str | None):
    if split is None:
        return WINDOWS
    chosen = tuple(w for w in WINDOWS if w.split == split)
    if not chosen:
        raise ValueError(f"unknown split {split!r}")
    return chosen


def labelled_window_rows(spark: SparkSession, data_dir: str, split: str | None = None,
                         base: DataFrame | None = None) -> DataFrame:
    """Feature-window rows of the history export with the window label."""
    rows = base if base is not None else numeric_export(spark, data_dir)
    wins = windows_for(split)
    labels = window_labels(rows, F.col("revenue"), wins)
    return attach_label(feature_rows(rows, wins), labels)
