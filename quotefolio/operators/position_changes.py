"""Incremental updates to a stored positions table from new and backdated trades."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    greatest,
    least,
    lit,
    struct,
    when,
)

from quotefolio.functions.logic import is_not_true
from quotefolio.functions.money import average_price
from quotefolio.functions.times import day_of
from quotefolio.operators.columns import stack
from quotefolio.operators.joins import without_keys
from quotefolio.operators.positions import (
    TOTAL_COLUMNS,
    explode_spans_to_days,
    held_spans,
)

POSITION_KEY = ["dt", "ticker"]


def is_booked_after(cutoff: date | None) -> Column:
    """Check whether a trade was booked after ``cutoff``. False if the booking time is null."""
    return coalesce(day_of("booked_at") > lit(cutoff), lit(False))


def get_recompute_start_date(trades: DataFrame, watermark: date) -> date:
    """Return a date before which trades booked after ``watermark`` affect no positions."""
    min_trade_date = (
        trades.filter(is_booked_after(watermark)).agg(F.min("transac_date")).first()[0]
    )
    return min(min_trade_date or watermark, watermark)


def position_changes(
    stored: DataFrame, trades: DataFrame, watermark: date | None, end: Column
) -> DataFrame:
    """Return the inserts, updates and deletes that make ``stored`` cover all trades up to ``end``.

    ``stored`` runs through ``watermark`` and reflects the trades booked by then. Only dates that
    can differ are generated and compared: those after ``watermark``, and each ticker's dates from
    its earliest newly booked trade onward. If ``watermark`` is None, all dates are recomputed.
    """
    backdated = (
        trades.filter(is_booked_after(watermark))
        .groupBy(col("ticker").alias("backdated_ticker"))
        .agg(F.min("transac_date").alias("backdated_to"))
    )
    recompute_from = least("backdated_to", date_add(lit(watermark).cast("date"), 1))

    def join_backdated(df: DataFrame) -> DataFrame:
        return df.join(
            backdated, col("ticker").eqNullSafe(col("backdated_ticker")), "left"
        )

    spans = join_backdated(held_spans(trades, end))
    new = explode_spans_to_days(
        spans.withColumn("first_day", greatest("first_day", recompute_from))
    )
    old = join_backdated(stored).filter(is_not_true(col("dt") < recompute_from))
    return _diff_positions(old, new)


def apply_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge the changes into the stored positions. This operation is idempotent."""
    upserts = (
        changes.filter(col("action") != "deleted")
        .drop("action")
        .select("*", average_price())
    )
    return without_keys(stored, changes, POSITION_KEY).unionByName(upserts)


def _diff_positions(old: DataFrame, new: DataFrame) -> DataFrame:
    combined = stack(
        df.select(*POSITION_KEY, struct(*TOTAL_COLUMNS).alias(side))
        for side, df in (("old", old), ("new", new))
    )
    action = when(col("old").isNull(), "inserted").when(col("new").isNull(), "deleted")
    return (
        combined.groupBy(*POSITION_KEY)
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .filter(~col("old").eqNullSafe(col("new")))
        .select(*POSITION_KEY, action.otherwise("updated").alias("action"), "new.*")
    )
