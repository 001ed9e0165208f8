"""Queries for rows that violate the constraints declared in `marginkit.sources.schema`.

Constraints are evaluated on the raw rows and only the few violations are deduplicated, which
avoids shuffling an entire event table just to remove duplicates.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginkit.functions.columns import any_of, matching_names
from marginkit.operators.combine import (
    broadcast_if_small,
    lookup,
    rows_in_groups,
    union_all,
)
from marginkit.operators.skew import Sample
from marginkit.sources.schema import (
    SPECS,
    WAREHOUSE_TABLES,
    TableSpec,
    UniqueConstraint,
)
from marginkit.sources.tables import Source, Tables, open_tables


def row_key(spec: TableSpec) -> Column:
    """Return the primary key as a string, with composite key parts separated by colons."""
    return F.concat_ws(":", *spec.key).alias("row_key")


def missing_values(spec: TableSpec) -> dict[str, Column]:
    """Map each required column to a predicate matching nulls."""
    return {name: F.col(name).isNull() for name in spec.required}


def failed_checks(spec: TableSpec) -> dict[str, Column]:
    """Map each check to a predicate matching failures. Checks that evaluate to null pass."""
    return {name: ~F.expr(condition) for name, condition in spec.checks.items()}


def invalid_enum_values(spec: TableSpec) -> dict[str, Column]:
    """Map each enum column to a predicate matching values outside its allowed set."""
    return {name: ~F.col(name).isin(*values) for name, values in spec.allowed.items()}


def overlong_values(spec: TableSpec) -> dict[str, Column]:
    """Map each length-limited column to a predicate matching values with too many code points."""
    return {
        name: F.length(name) > max_length for name, max_length in spec.widths.items()
    }


def join_parent(
    df: DataFrame,
    foreign_key: str,
    tables: Tables,
    parent_table: str,
    like: DataFrame | Sample,
) -> DataFrame:
    """Left-join `parent_table`, aliased so its columns can be qualified by the table name.

    `like` is a proxy for `df` that is cheap to sample for hot keys.
    """
    spec = SPECS[parent_table]
    parent_df = tables.rows(parent_table).alias(parent_table)
    parent_key = f"{parent_table}.{spec.key[0]}"
    if spec.is_catalog:
        join_condition = F.col(foreign_key) == F.col(parent_key)
        return df.join(broadcast_if_small(parent_df), join_condition, "left")
    return lookup(df, parent_df, foreign_key, "left", parent_key=parent_key, like=like)


def unique_key(rule: UniqueConstraint) -> Column:
    """Build the string key for a unique constraint, or null for rows exempt from it."""
    # Append each part's length so that different value combinations cannot collide.
    parts = [
        F.expr(f"concat({name}, ':', length({name}), ':')") for name in rule.columns
    ]
    return F.when(F.expr(rule.among), F.concat(*parts))


def stack_unique_keys(
    df: DataFrame, rules: Sequence[UniqueConstraint], *columns: Column
) -> DataFrame:
    """Unpivot unique keys into `rule_name` and `value` so all rules share one aggregation."""
    stack_args = [
        column for rule in rules for column in (F.lit(rule.name), unique_key(rule))
    ]
    stacked_keys = F.stack(F.lit(len(rules)), *stack_args).alias("rule_name", "value")
    return df.select(*columns, stacked_keys).where("value IS NOT NULL")


def find_unique_violations(
    df: DataFrame, spec: TableSpec, rules: Sequence[UniqueConstraint]
) -> DataFrame:
    """Return `row_key`, `rule_name` and `group_size` for rows that violate a unique constraint."""
    duplicates_df = rows_in_groups(
        stack_unique_keys(df, rules, row_key(spec)), ["rule_name", "value"]
    )
    return duplicates_df.select("row_key", "rule_name", "group_size")


def required_value_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Find nulls in required columns. Empty strings do not count as null."""
    tables = open_tables(spark, source)

    def find_violations(spec: TableSpec) -> DataFrame:
        invalid_df = _explode_violations(
            tables.raw(spec.name), missing_values(spec), "column_name"
        )
        return tables.once(spec.name, invalid_df.select(row_key(spec), "column_name"))

    return _union_across_tables(WAREHOUSE_TABLES, find_violations)


def check_rule_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Find check constraint violations, with one result per row and failed check."""
    tables = open_tables(spark, source)

    def find_violations(spec: TableSpec) -> DataFrame:
        invalid_df = _explode_violations(
            tables.raw(spec.name), failed_checks(spec), "rule_name"
        )
        return tables.once(spec.name, invalid_df.select(row_key(spec), "rule_name"))

    return _union_across_tables(
        [spec for spec in WAREHOUSE_TABLES if spec.checks], find_violations
    )


def enum_and_width_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Find strings outside their column's allowed set (`enum`) or length limit (`width`)."""
    tables = open_tables(spark, source)

    def find_violations(spec: TableSpec) -> DataFrame:
        conditions = invalid_enum_values(spec) | overlong_values(spec)
        name = F.col("column_name")
        invalid_df = _explode_violations(
            tables.raw(spec.name), conditions, "column_name"
        ).select(
            row_key(spec),
            name,
            F.when(name.isin(*spec.allowed), "enum")
            .otherwise("width")
            .alias("rule_name"),
            F.coalesce(*[F.when(name == c, F.col(c)) for c in conditions]).alias(
                "bad_value"
            ),
        )
        return tables.once(spec.name, invalid_df)

    return _union_across_tables(
        [spec for spec in WAREHOUSE_TABLES if spec.allowed or spec.widths],
        find_violations,
    )


def primary_key_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate primary keys in the raw data, with each key's row count in `copies`."""
    tables = open_tables(spark, source)

    def find_violations(spec: TableSpec) -> DataFrame:
        counts_df = (
            tables.raw(spec.name).groupBy(*spec.key).agg(F.count("*").alias("copies"))
        )
        return counts_df.where("copies > 1").select(row_key(spec), "copies")

    return _union_across_tables(WAREHOUSE_TABLES, find_violations)


def unique_value_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Find unique constraint violations, listing every row in each duplicate group."""
    tables = open_tables(spark, source)
    return _union_across_tables(
        [spec for spec in WAREHOUSE_TABLES if spec.unique],
        lambda spec: find_unique_violations(tables.rows(spec.name), spec, spec.unique),
    )


def foreign_key_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Find non-null foreign keys with no match in the parent table."""
    tables = open_tables(spark, source)

    def find_orphans(spec: TableSpec, foreign_key: str, parent_table: str) -> DataFrame:
        child_df = (
            tables.raw(spec.name)
            .select(
                F.struct(*spec.key).alias("child"),
                F.col(foreign_key).alias("missing_id"),
            )
            .where("missing_id IS NOT NULL")
        )
        return (
            join_parent(child_df, "missing_id", tables, parent_table, like=child_df)
            .where(f"{parent_table}.{foreign_key} IS NULL")
            .select("child.*", "missing_id")
            .select(
                row_key(spec), F.lit(foreign_key).alias("column_name"), "missing_id"
            )
        )

    def find_violations(spec: TableSpec) -> DataFrame:
        orphans_df = union_all(
            find_orphans(spec, *reference) for reference in spec.parents.items()
        )
        return tables.once(spec.name, orphans_df)

    return _union_across_tables(
        [spec for spec in WAREHOUSE_TABLES if spec.parents], find_violations
    )


def _explode_violations(
    df: DataFrame, conditions: dict[str, Column], output_column: str
) -> DataFrame:
    """Emit each row once per matching condition, with the condition name in `output_column`."""
    invalid_df = df.where(any_of(conditions.values()))
    return invalid_df.withColumn(output_column, F.explode(matching_names(conditions)))


def _union_across_tables(
    specs: Iterable[TableSpec], find_violations: Callable[[TableSpec], DataFrame]
) -> DataFrame:
    return union_all(
        find_violations(spec).select(F.lit(spec.name).alias("table_name"), "*")
        for spec in specs
    )
