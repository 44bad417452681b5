"""Daily market returns as a matrix with one row per ticker and one column per trading day.

The number of tickers is unbounded, so rows stay distributed and are processed in blocks. The
number of days is bounded by the calendar, so aggregates over blocks are at most days x days in
size. A tickers x tickers matrix is never materialized.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    unix_date,
    zip_with,
)

from quotefolio import scratch
from quotefolio.operators.closes import daily_returns
from quotefolio.operators.market import is_non_constant

MIN_RETURNS = 60
# Returns beyond this limit are mostly bad ticks and stock splits, and would dominate the rest.
RETURN_LIMIT = 0.2

# Maximum number of elements in a row block or in a sum over all blocks: 32 MB of doubles.
MAX_CELLS = 2**22
_CELLS_PER_CHUNK = 2**14


@dataclass(frozen=True)
class ReturnMatrix:
    """One row of returns per ticker, zero-filled on missing days and then mean-centred."""

    series: DataFrame
    calendar: np.ndarray
    tickers: int

    @classmethod
    def from_quotes(
        cls,
        quotes: DataFrame,
        clip_limit: float | None = None,
        varying_only: bool = True,
        among: DataFrame | None = None,
    ) -> "ReturnMatrix":
        """Build the matrix for tickers with enough returns, clipping returns to +/- ``clip_limit``.

        ``among`` holds distinct tickers to restrict the rows to. Columns cover the whole market.
        """
        day_return = col("day_return")
        if clip_limit is not None:
            day_return = greatest(least(day_return, lit(clip_limit)), lit(-clip_limit))
        is_usable = count("*") >= MIN_RETURNS
        if varying_only:
            is_usable &= is_non_constant(day_return)
        point = struct(unix_date("dt").alias("day"), day_return.alias("value"))
        series = (
            daily_returns(quotes)
            .groupBy("ticker")
            .agg(collect_list(point).alias("points"), is_usable.alias("usable"))
        )
        if among is not None:
            series = series.join(
                among.withColumn("wanted", lit(True)), "ticker", "left"
            )
            series = series.withColumn("usable", col("usable") & col("wanted"))
        series = scratch.checkpoint(
            series.select("ticker", "points.day", "points.value", "usable")
        )
        days, num_tickers = (
            series.select("usable", posexplode("day").alias("place", "day"))
            .agg(collect_set("day"), count_if(col("usable") & (col("place") == 0)))
            .first()
        )
        return cls(series.filter("usable").drop("usable"), np.sort(days), num_tickers)

    @property
    def days(self) -> int:
        """The number of days on which any ticker has a return."""
        return len(self.calendar)

    def sum_blocks(self, statistic: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum ``statistic`` over all row blocks and return the flattened result.

        Each task computes a partial sum. These are split into chunks and merged in a shuffle.
        """
        calendar = self.calendar

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = sum(
                statistic(block).ravel()
                for _, block in _iter_dense_blocks(batches, calendar)
            )
            if isinstance(total, np.ndarray):
                chunks = np.array_split(total, math.ceil(total.size / _CELLS_PER_CHUNK))
                yield pa.record_batch({"piece": range(len(chunks)), "cells": chunks})

        chunk_sums = (
            self.series.mapInArrow(sum_partition, "piece bigint, cells array<double>")
            .groupBy("piece")
            .agg(
                vector_to_array(Summarizer.sum(array_to_vector(col("cells")))).alias(
                    "cells"
                )
            )
        )
        return (
            chunk_sums.toArrow()
            .sort_by("piece")["cells"]
            .combine_chunks()
            .flatten()
            .to_numpy()
        )

    def map_blocks(
        self, func: Callable[[np.ndarray], Mapping[str, np.ndarray]], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block and return ``ticker`` plus the columns in ``schema``.

        Two-dimensional outputs become array columns.
        """
        calendar = self.calendar

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tickers, block in _iter_dense_blocks(batches, calendar):
                columns = {
                    name: _to_list_array(values) for name, values in func(block).items()
                }
                yield pa.record_batch({"ticker": tickers, **columns})

        return self.series.mapInArrow(map_partition, f"ticker string, {schema}")


def unit_rows(block: np.ndarray) -> np.ndarray:
    """L2-normalise the rows so that their dot products are correlations."""
    return block / np.linalg.norm(block, axis=1, keepdims=True)


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two array columns of equal length."""
    products = zip_with(left, right, lambda a, b: a * b)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def _iter_dense_blocks(
    batches: Iterator[pa.RecordBatch], calendar: np.ndarray
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    rows_per_block = max(1, MAX_CELLS // max(1, len(calendar)))
    for batch in batches:
        for start in range(0, batch.num_rows, rows_per_block):
            chunk = batch.slice(start, rows_per_block)
            row_idx = np.repeat(
                np.arange(chunk.num_rows), chunk["day"].value_lengths().to_numpy()
            )
            col_idx = np.searchsorted(calendar, chunk["day"].flatten().to_numpy())
            block = np.zeros((chunk.num_rows, len(calendar)))
            block[row_idx, col_idx] = chunk["value"].flatten().to_numpy()
            yield chunk["ticker"], block - block.mean(axis=1, keepdims=True)


def _to_list_array(values: np.ndarray) -> pa.Array:
    if values.ndim == 1:
        return pa.array(values)
    return pa.ListArray.from_arrays(
        np.arange(0, values.size + 1, values.shape[1]), values.ravel()
    )
