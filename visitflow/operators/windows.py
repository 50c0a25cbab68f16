"""Overlapping feature windows and their later label windows.

A window starts on a date s: features come from visits whose UTC start day
lies in [s, s + 5 months + 15 days]; the label is ln(1 + revenue) of the same
visitor in [s + 7 months, s + 9 months].  Both ends are inclusive and month
steps clip to the month's last day.  Rows are assigned to windows with a
narrow ``explode`` over the (constant, three-element) window list, so no join
is planned for the assignment.
"""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitflow.functions.calendar import utc_day


def add_months(d: dt.date, months: int) -> dt.date:
    y, m = divmod(d.month - 1 + months, 12)
    year, month = d.year + y, m + 1
    return dt.date(year, month, min(d.day, calendar.monthrange(year, month)[1]))


@dataclass(frozen=True)
class Window:
    split: str
    start: dt.date

    @property
    def x_end(self) -> dt.date:
        return add_months(self.start, 5) + dt.timedelta(days=15)

    @property
    def y_start(self) -> dt.date:
        return add_months(self.start, 7)

    @property
    def y_end(self) -> dt.date:
        return add_months(self.start, 9)


TRAIN_START = dt.date(2016, 8, 2)
VAL_GAP_MONTHS = 4
TEST_START = dt.date(2017, 5, 1)

WINDOWS = (
    Window("train", TRAIN_START),
    Window("val", add_months(TRAIN_START, VAL_GAP_MONTHS)),
    Window("test", TEST_START),
)
SPLITS = tuple(w.split for w in WINDOWS)


def _windows_array(windows, lo: str, hi: str) -> Column:
    items = []
    for w in windows:
        bounds = {"x": (w.start, w.x_end), "y": (w.y_start, w.y_end)}
        items.append(F.struct(F.lit(w.split).alias("split"),
                              F.lit(bounds[lo][0]).alias("lo"),
                              F.lit(bounds[lo][1]).alias("hi")))
    return F.array(*items)


def _epoch(day: dt.date) -> int:
    return calendar.timegm(day.timetuple())


def _explode_windows(df: DataFrame, part: str, windows, time_col: str) -> DataFrame:
    ranges = [(w.start, w.x_end) if part == "x" else (w.y_start, w.y_end) for w in windows]
    first, last = min(a for a, _ in ranges), max(b for _, b in ranges) + dt.timedelta(days=1)
    # A plain range on the raw seconds reaches the scan, so rows outside of all
    # windows are never decoded.
    df = df.where((F.col(time_col) >= _epoch(first)) & (F.col(time_col) < _epoch(last)))
    day = utc_day(F.col(time_col))
    wins = F.filter(_windows_array(windows, part, part),
                    lambda w: day.between(w["lo"], w["hi"]))
    return (df.withColumn("_win", F.explode(wins))
            .withColumn("split", F.col("_win.split")).drop("_win"))


def feature_rows(df: DataFrame, windows=WINDOWS, time_col: str = "visit_start_time") -> DataFrame:
    """One row per (window, row whose UTC day is in the window's feature range)."""
    return _explode_windows(df, "x", windows, time_col)


def label_rows(df: DataFrame, windows=WINDOWS, time_col: str = "visit_start_time") -> DataFrame:
    """One row per (window, row whose UTC day is in the window's label range)."""
    return _explode_windows(df, "y", windows, time_col)


def window_labels(df: DataFrame, revenue: Column, windows=WINDOWS,
                  key: str = "full_visitor_id") -> DataFrame:
    """(split, key, label) for every visitor with rows in a label range.

    ``label = ln(1 + sum(revenue))``; the aggregation is partial per task, so
    a visitor holding many rows does not concentrate work before the shuffle.
    """
    rows = label_rows(df.select(key, "visit_start_time", revenue.alias("_rev")), windows)
    return (rows.groupBy("split", key)
            .agg(F.log1p(F.sum(F.coalesce("_rev", F.lit(0.0)))).alias("label")))


def attach_label(rows: DataFrame, labels: DataFrame, key: str = "full_visitor_id") -> DataFrame:
    """Left-join labels on (split, key); visitors without label rows get 0.

    Only labels other than 0 take part: these are the few visitors that buy, so that
    the join can mostly do without moving the rows.
    """
    return (rows.join(labels.where("label != 0"), ["split", key], "left")
            .withColumn("label", F.coalesce("label", F.lit(0.0))))
