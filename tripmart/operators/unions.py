"""Unions of tables with differing schemas."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField

from tripmart.functions.conversion import convert
from tripmart.identifiers import filter_names, named, quoted, without
from tripmart.sources.shards import Branch, read_shards


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames with the same schema, using a balanced tree to keep planning time low for many inputs."""
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).union(union_all(dfs[middle:]))


def union_relations(
    tables: Mapping[str, DataFrame],
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    column_types: Mapping[str, str] | None = None,
    source_column: str | None = "source_relation",
    where: Column | str | None = None,
) -> DataFrame:
    """Union named tables by case-insensitive column name, preserving duplicate rows.

    Each column takes its position, casing and type from the first table that has it; `column_types`
    can override the type. Missing columns and values that cannot be converted become null.
    `where` filters each table before schema alignment, and `source_column` records each row's source table.
    """
    branches = [Branch.of(label, df) for label, df in tables.items()]
    return _align_and_union(
        branches, include, exclude, column_types, source_column, where
    )


def find_tables(
    spark: SparkSession,
    schema_pattern: str,
    table_pattern: str,
    exclude: str | None = None,
    catalog: str | None = None,
) -> list[tuple[str, str]]:
    """List the (schema, table) pairs in `catalog` that match case-insensitive LIKE patterns.

    Defaults to the current catalog and ignores temporary views. To search by prefix, end the pattern with '%'.
    """
    table_filter = F.col("tableName").ilike(table_pattern) & ~F.col("isTemporary")
    if exclude:
        table_filter &= ~F.col("tableName").ilike(exclude)
    quoted_catalog = quoted(catalog or spark.catalog.currentCatalog())
    schemas = (
        spark.sql(f"SHOW SCHEMAS IN {quoted_catalog}")
        .toDF("name")
        .filter(F.col("name").ilike(schema_pattern))
        .collect()
    )
    return sorted(
        (schema.name, table.tableName)
        for schema in schemas
        for table in spark.sql(f"SHOW TABLES IN {quoted_catalog}.{quoted(schema.name)}")
        .filter(table_filter)
        .collect()
    )


def union_by_pattern(
    spark: SparkSession,
    schema_pattern: str,
    table_pattern: str,
    exclude_tables: str | None = None,
    catalog: str | None = None,
    **options,
) -> DataFrame:
    """Union all shards matched by `find_tables`. Accepts the same `options` as `union_relations`.

    Rows are labelled with their table name, schema-qualified if the shards span multiple schemas.
    Shards with the same layout share a single scan, so plan size grows with the number of layouts, not
    shards. To skip shards, narrow the patterns; filtering on the source label does not prune them.
    """
    catalog = catalog or spark.catalog.currentCatalog()
    tables = find_tables(spark, schema_pattern, table_pattern, exclude_tables, catalog)
    if not tables:
        raise LookupError(f"no table matches {schema_pattern}.{table_pattern}")
    is_single_schema = len({schema for schema, _ in tables}) == 1
    shards = {}
    for schema, name in tables:
        label = name if is_single_schema else f"{schema}.{name}"
        shards[label.lower()] = f"{quoted(catalog)}.{quoted(schema)}.{quoted(name)}"
    return _align_and_union(read_shards(spark, shards), **options)


def _align_and_union(
    branches: Sequence[Branch],
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    column_types: Mapping[str, str] | None = None,
    source_column: str | None = "source_relation",
    where: Column | str | None = None,
) -> DataFrame:
    if include and exclude:
        raise ValueError("give either an include list or an exclude list, not both")
    overrides = {
        name.lower(): DataType.fromDDL(ddl)
        for name, ddl in (column_types or {}).items()
    }
    target_fields: dict[str, StructField] = {}
    for _, schema, _ in branches:
        for name in (
            filter_names(schema.names, include)
            if include
            else without(schema.names, exclude)
        ):
            target_fields.setdefault(
                name.lower(),
                StructField(name, overrides.get(name.lower(), schema[name].dataType)),
            )
    if not target_fields:
        raise ValueError("no column is left to union")
    if source_column and source_column.lower() in target_fields:
        raise ValueError(
            f"the tables already have a column {source_column!r}; choose another source column"
        )

    def align_schema(branch: Branch) -> DataFrame:
        source_fields = {field.name.lower(): field for field in branch.schema}
        columns = [branch.label.alias(source_column)] if source_column else []
        for key, target in target_fields.items():
            if key in source_fields:
                value = convert(
                    named(source_fields[key].name),
                    source_fields[key].dataType,
                    target.dataType,
                )
            else:
                value = F.lit(None).cast(target.dataType)
            columns.append(value.alias(target.name))
        return (branch.rows if where is None else branch.rows.filter(where)).select(
            *columns
        )

    return union_all(list(map(align_schema, branches)))
