"""Time-based train/test split that holds out the latest examples for out-of-sample evaluation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lit


def split_by_time(examples: DataFrame, test_days: int) -> tuple[DataFrame, DataFrame]:
    """Return training and test sets, holding out the last ``test_days`` calendar days of ``dt``."""
    max_date = examples.agg(F.max("dt")).first()[0]
    is_test = col("dt") > date_sub(lit(max_date).cast("date"), test_days)
    return examples.filter(~is_test), examples.filter(is_test)
