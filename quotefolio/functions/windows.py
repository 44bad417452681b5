"""Window specifications for data at daily grain.

Aggregate the input to one row per ticker and day, or one row per day, first. Partition size is then
bounded by the number of days, regardless of how many raw rows a ticker has.
"""

from pyspark.sql import Column, Window, WindowSpec


def ticker_window(*order_by: Column | str) -> WindowSpec:
    """Return a window partitioned by ticker and ordered by the given columns."""
    return Window.partitionBy("ticker").orderBy(*order_by)


def global_daily_window(*order_by: Column | str) -> WindowSpec:
    """Return an unpartitioned window, intended for tables with one row per calendar day."""
    return Window.orderBy(*order_by)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows preceding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Set the frame to the whole partition, keeping the order to share a sort with other frames."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
