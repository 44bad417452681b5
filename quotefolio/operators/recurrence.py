"""First-order linear recurrences over ordered rows.

Window functions cannot refer to their own previous result, so this step runs in NumPy, on
Arrow batches that Spark has already partitioned and sorted.
"""

import functools
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import row_number, when


def linear_recurrence(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    series: Mapping[str, tuple[Column, Column]],
) -> DataFrame:
    """Add a column ``value = decay * previous + increment`` for each ``name: (decay, increment)``.

    Each ``key`` starts from zero. ``decay`` must be between 0 and 1, and neither input may be null.
    Partitions are streamed batch by batch, so a key's rows do not have to fit in memory.
    """
    is_first = row_number().over(Window.partitionBy(key).orderBy(*order_by)) == 1
    increment_cols = {name: terms[1].cast("double") for name, terms in series.items()}
    decay_cols = {
        f"{name}_kept": when(is_first, 0.0).otherwise(terms[0])
        for name, terms in series.items()
    }
    sorted_df = df.withColumns(increment_cols | decay_cols).sortWithinPartitions(
        key, *order_by
    )
    scan = functools.partial(_scan_batches, list(series), list(decay_cols))
    return sorted_df.mapInArrow(scan, sorted_df.drop(*decay_cols).schema.toNullable())


def _scan_batches(
    names: list[str], kept_names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    last_values = dict.fromkeys(names, 0.0)
    for batch in batches:
        for name, decay_name in zip(names, kept_names, strict=True):
            values = _solve_recurrence(
                np.append(0.0, batch[decay_name].to_numpy()),
                np.append(last_values[name], batch[name].to_numpy()),
            )
            last_values[name] = values[-1]
            batch = batch.set_column(
                batch.schema.get_field_index(name), name, pa.array(values[1:])
            )
        yield batch.drop_columns(kept_names)


def _solve_recurrence(decay: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Solve the recurrence in place with a Hillis-Steele scan, doubling the stride each pass."""
    stride = 1
    while stride < len(values) and decay[stride:].any():
        values[stride:] += decay[stride:] * np.where(
            decay[stride:] > 0, values[:-stride], 0.0
        )
        decay[stride:] = decay[stride:] * decay[:-stride]
        stride *= 2
    return values
