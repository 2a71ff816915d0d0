"""General helpers for building column expressions."""

import json
import operator
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    expr,
    inline,
    lit,
    transform,
    try_divide,
)


def text_literal(text: str) -> str:
    """Return a SQL string literal, hex-encoded so it needs no escaping under any parser setting."""
    return f"string(X'{text.encode().hex()}')"


def array_literal(values: Iterable, element_type: str = "string") -> Column:
    """Build an array literal, sent to the JVM in one call rather than one per element."""
    return expr(
        f"from_json({text_literal(json.dumps(list(values)))}, 'array<{element_type}>')"
    )


def literal_dataframe(
    spark: SparkSession, rows: Iterable[Mapping], struct_type: str
) -> DataFrame:
    """Create a small DataFrame whose rows are inlined in the query plan."""
    return spark.range(1, numPartitions=1).select(
        inline(array_literal(rows, struct_type))
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if `body` uses it in a lambda.

    Spark 4.1 cannot plan a Python UDF whose argument uses the bound value inside a nested lambda.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def with_materialized_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Like `withColumn`, but stop Spark from inlining `value` into filters or Python UDFs."""
    return df.withColumn(name, explode(array(value)))


def all_of(conditions: Sequence[Column]) -> Column:
    """Combine `conditions` with AND; true if there are none."""
    return _balanced_reduce(operator.and_, conditions) if conditions else lit(True)


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine `conditions` with OR; false if there are none."""
    return _balanced_reduce(operator.or_, conditions) if conditions else lit(False)


def is_true(condition: Column) -> Column:
    """Return `condition` with null coalesced to false."""
    return coalesce(condition, lit(False))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def _balanced_reduce(
    combine: Callable[[Column, Column], Column], columns: Sequence[Column]
) -> Column:
    """Reduce pairwise so the expression tree stays shallow even with thousands of columns."""
    if len(columns) == 1:
        return columns[0]
    mid = len(columns) // 2
    return combine(
        _balanced_reduce(combine, columns[:mid]),
        _balanced_reduce(combine, columns[mid:]),
    )
