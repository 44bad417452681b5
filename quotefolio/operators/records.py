"""Schema inference, flattening and field profiling for semi-structured records."""

import itertools
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    every,
    explode,
    lit,
    map_from_entries,
    nullif,
    posexplode_outer,
    schema_of_variant,
    size,
    struct,
    to_json,
    when,
)

from quotefolio import scratch
from quotefolio.functions.json_values import json_kind, try_cast_variant
from quotefolio.functions.money import coalesce_zero
from quotefolio.operators.columns import stack
from quotefolio.operators.responses import VARIANT_RECORD_TYPE, extract_all_records

# Records with more distinct fields are rejected because the table would be too wide to write.
MAX_COLUMNS = 100_000


def extract_known_fields(fields: Mapping[str, str]) -> list[Column]:
    """Extract the given ``record`` fields as typed columns with normalized lowercase names."""
    return [
        try_cast_variant(col("record")[field], sql_type).alias(
            _normalize_column_name(field)
        )
        for field, sql_type in fields.items()
    ]


def expand_record_fields(
    records: DataFrame,
    keep_cols: Sequence[str],
    required: Mapping[str, str] | None = None,
    optional: Mapping[str, str] | None = None,
    overridden: Iterable[str] = (),
) -> DataFrame:
    """Select ``keep_cols``, followed by one column for each field found in any ``record``.

    ``required`` fields always get a column and ``optional`` fields only if present; both use the
    given types. Other fields get the narrowest type that fits all their values, or string for
    mixed and nested values. ``overridden`` fields are replaced by the same-named ``keep_cols``.
    """
    required, optional = required or {}, optional or {}
    inferred = _infer_field_types(records, [*required, *overridden]).take(
        MAX_COLUMNS + 1
    )
    if len(inferred) > MAX_COLUMNS:
        raise ValueError(f"The records have more than {MAX_COLUMNS} distinct fields.")
    used_names = {*keep_cols, *map(_normalize_column_name, required)}
    columns = extract_known_fields(required)
    for field, sql_type in sorted(
        inferred, key=lambda row: (row.field not in optional, row.field)
    ):
        name = _make_unique_name(_normalize_column_name(field), used_names)
        used_names.add(name)
        columns.append(
            try_cast_variant(col("record")[field], optional.get(field, sql_type)).alias(
                name
            )
        )
    return records.select(*keep_cols, *columns)


def explode_leaves(records: DataFrame) -> DataFrame:
    """Explode each ``record`` into one row per non-null leaf: dotted ``path``, ``kind``, ``value``.

    Nested objects are flattened level by level, to any depth. Arrays are kept intact as leaves.
    """
    keep_cols = [name for name in records.columns if name != "record"]
    objects = records.withColumn("path", lit(None).cast("string"))
    levels = []
    while True:
        level = scratch.checkpoint(
            objects.select(
                *keep_cols, "path", explode("record").alias("field", "value")
            ).select(
                *keep_cols,
                concat_ws(".", "path", "field").alias("path"),
                json_kind(col("value")).alias("kind"),
                "value",
            )
        )
        levels.append(level.filter(col("kind") != "object"))
        objects = level.filter(col("kind") == "object").select(
            *keep_cols,
            "path",
            try_cast_variant(col("value"), VARIANT_RECORD_TYPE).alias("record"),
        )
        if objects.isEmpty():
            return stack(levels)


def with_typed_values(leaf_rows: DataFrame) -> DataFrame:
    """Cast each leaf's ``value`` to ``text_value`` or ``number_value``; arrays use their length."""
    kind, value = col("kind"), col("value")
    number = when(kind == "number", try_cast_variant(value, "double")).when(
        kind == "array", size(try_cast_variant(value, "array<variant>"))
    )
    text = when(kind.isin("string", "boolean"), try_cast_variant(value, "string"))
    return leaf_rows.withColumns({"text_value": text, "number_value": number}).drop(
        "value"
    )


def assemble_flat_records(leaf_rows: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Aggregate each record's leaves into a flat ``record`` map keyed by path."""
    # A field name containing a dot can collide with a nested path. Add a suffix to keep both.
    row_number = F.row_number().over(
        Window.partitionBy(*key_cols, "path").orderBy(to_json("value"))
    )
    field = when(row_number == 1, col("path")).otherwise(
        concat_ws(".", "path", row_number)
    )
    return (
        leaf_rows.repartition(*key_cols)
        .withColumn("field", field)
        .groupBy(*key_cols)
        .agg(map_from_entries(collect_list(struct("field", "value"))).alias("record"))
    )


def profile_fields(responses: DataFrame) -> DataFrame:
    """Return record counts and first-seen times by fetch, top-level field and JSON type."""
    # Each record explodes to exactly one first row, even with no fields, so these count records.
    counts = (
        extract_all_records(responses)
        .select(
            "feed", "run_at", posexplode_outer("record").alias("at", "field", "value")
        )
        .groupBy("feed", "run_at", "field", json_kind(col("value")).alias("kind"))
        .agg(
            count("*").alias("records"),
            count_if(coalesce_zero("at") == 0).alias("first_rows"),
        )
    )
    total_records = F.sum("first_rows").over(Window.partitionBy("feed", "run_at"))
    first_seen = F.min("run_at").over(Window.partitionBy("feed", "field", "kind"))
    return (
        counts.withColumn("share", col("records") / total_records)
        .filter(col("kind").isNotNull())
        .withColumn("first_seen", first_seen)
        .drop("first_rows")
    )


def _infer_field_types(records: DataFrame, excluded_fields: Sequence[str]) -> DataFrame:
    """Infer a SQL type for each field that fits all of its values."""
    json_type = col("json_type")
    type_checks = {
        "whole": json_type == "BIGINT",
        "number": json_type.isin("BIGINT", "DOUBLE") | json_type.startswith("DECIMAL"),
        "flag": json_type == "BOOLEAN",
    }
    sql_type = (
        when(col("whole"), "bigint")
        .when(col("number"), "double")
        .when(col("flag"), "boolean")
        .otherwise("string")
    )
    return (
        records.select(explode("record").alias("field", "value"))
        .filter(~col("field").isin(list(excluded_fields)))
        .withColumn("json_type", nullif(schema_of_variant("value"), lit("VOID")))
        .groupBy("field")
        .agg(*[every(check).alias(name) for name, check in type_checks.items()])
        .select("field", sql_type.alias("sql_type"))
    )


def _normalize_column_name(field: str) -> str:
    return re.sub(r"\W", "_", field.lower()) or "_"


def _make_unique_name(name: str, used_names: set[str]) -> str:
    candidates = itertools.chain(
        [name], (f"{name}_{suffix}" for suffix in itertools.count(2))
    )
    return next(candidate for candidate in candidates if candidate not in used_names)
