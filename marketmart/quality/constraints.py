"""Validate declared key and column constraints, which Parquet does not enforce.

The checks take ``union_df``, a union of several tables with ``table_name`` as the discriminator
column. This lets each check cover all tables in one pass and one aggregation, and hot keys are
partially aggregated before the shuffle. ``scope`` lists grouping columns, such as an upload ID;
constraints are evaluated independently within each group.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    inline,
    length,
    lit,
    posexplode,
    rtrim,
    when,
    xxhash64,
)

from marketmart.operators.frames import broadcast_if_small, record, union_all
from marketmart.schema import Tables, TableSpec
from marketmart.scratch import materialize

TABLE_COLUMN = "table_name"
FOREIGN_KEY = "foreign_key"

_INTEGERS = ("smallint", "int", "bigint")


def union_tables(tables: Tables, specs: Sequence[TableSpec]) -> DataFrame:
    return union_all(
        tables[spec.name].withColumn(TABLE_COLUMN, lit(spec.name)) for spec in specs
    )


def find_duplicate_keys(
    union_df: DataFrame, specs: Sequence[TableSpec], scope: Sequence[str] = ()
) -> DataFrame:
    """Return one row per duplicated primary or unique key value, ignoring null keys.

    Output columns: the scope columns, ``table_name``, ``constraint_name``, ``key`` (an array of the
    key values as strings, integer columns last) and ``copies``.
    """
    return _count_duplicates(_key_values(union_df, specs, scope), scope)


def _key_values(
    union_df: DataFrame, specs: Sequence[TableSpec], scope: Sequence[str]
) -> DataFrame:
    """Extract each row's non-null ``key`` for every primary or unique key of its table."""
    keys_by_table = {
        spec.name: [
            record(constraint_name=name, key=_typed_key(spec, columns))
            for name, columns in spec.unique_keys.items()
        ]
        for spec in specs
    }
    return _explode_by_table(union_df, keys_by_table, scope).filter(
        col("key").isNotNull()
    )


def _filter_duplicate_hashes(keys_df: DataFrame) -> DataFrame:
    """Prefilter to duplicate candidates: rows whose hash occurs more than once.

    When there are few candidates, the other rows are shuffled only as hashes.
    """
    row_hash = xxhash64(*keys_df.columns)
    counts = keys_df.groupBy(row_hash.alias("_digest")).count()
    duplicate_hashes = materialize(
        counts.filter("count > 1").select("_digest"), "repeated-hashes"
    )
    return keys_df.join(
        broadcast_if_small(duplicate_hashes), row_hash == col("_digest"), "semi"
    )


def _count_duplicates(keys_df: DataFrame, scope: Sequence[str]) -> DataFrame:
    return (
        keys_df.groupBy(*scope, TABLE_COLUMN, "constraint_name", "key")
        .agg(count("*").alias("copies"))
        .filter(col("copies") > 1)
        .withColumn("key", _key_text(col("key")))
    )


def find_column_violations(
    union_df: DataFrame, specs: Sequence[TableSpec], scope: Sequence[str] = ()
) -> DataFrame:
    """Return one row per violated ``not_null`` or ``max_length`` rule.

    Output columns: the scope columns, ``table_name``, ``column_name``, ``rule``, ``bad_rows`` and
    ``checked_rows``.
    """
    rule_counts = [
        record(
            column_name=column,
            rule=rule,
            bad_rows=count_if((col(TABLE_COLUMN) == spec.name) & is_violation),
            checked_rows=count("*"),
        )
        for spec in specs
        for column, rule, is_violation in _column_rules(spec)
    ]
    return (
        union_df.groupBy(*scope, TABLE_COLUMN)
        .agg(array(*rule_counts).alias("rules"))
        .select(*scope, TABLE_COLUMN, inline("rules"))
        .filter(col("bad_rows") > 0)
    )


def foreign_key_values(
    union_df: DataFrame, specs: Sequence[TableSpec], scope: Sequence[str] = ()
) -> DataFrame:
    """Return one row per distinct non-null value of each foreign key.

    Parent and child rows are grouped by key value instead of joined, so each parent table is
    scanned once regardless of how many foreign keys reference it.

    Output columns: the scope columns, ``table_name``, ``column_name``, ``constraint_name``,
    ``value``, ``rows`` and ``is_orphan``.
    """
    fks = [(spec, fk) for spec in specs for fk in spec.foreign_keys]
    parent_sentinel = -1
    all_integers = all(spec.columns[fk.column] in _INTEGERS for spec, fk in fks)

    def build_key_struct(parent_table: str, column: str, fk_index: int) -> Column:
        value = col(column).cast("long" if all_integers else "string")
        return record(parent=parent_table, value=value, link=fk_index)

    parent_tables = {fk.parent for _, fk in fks}
    keys_by_table = {
        spec.name: [build_key_struct(spec.name, spec.primary_key[0], parent_sentinel)]
        for spec in specs
        if spec.name in parent_tables
    }
    for i, (spec, fk) in enumerate(fks):
        keys_by_table.setdefault(spec.name, []).append(
            build_key_struct(fk.parent, fk.column, i)
        )

    fk_index = col("link")
    value_counts = (
        _explode_by_table(union_df, keys_by_table, scope)
        .filter(col("value").isNotNull())
        .groupBy(*scope, "parent", "value")
        .agg(
            (F.min(fk_index) != parent_sentinel).alias("is_orphan"),
            array(*(count_if(fk_index == i) for i in range(len(fks)))).alias("uses"),
        )
        .select(*scope, "value", "is_orphan", posexplode("uses").alias("link", "rows"))
    )
    return value_counts.filter(col("rows") > 0).select(
        *scope,
        lit([spec.name for spec, _ in fks])[fk_index].alias(TABLE_COLUMN),
        lit([fk.column for _, fk in fks])[fk_index].alias("column_name"),
        lit([fk.name for _, fk in fks])[fk_index].alias("constraint_name"),
        "value",
        "rows",
        "is_orphan",
    )


def foreign_key_counts(
    union_df: DataFrame, specs: Sequence[TableSpec], scope: Sequence[str] = ()
) -> DataFrame:
    """Return row, key and orphan counts for each foreign key with at least one non-null value.

    Output columns: the scope columns, ``table_name``, ``column_name``, ``constraint_name``,
    ``checked_rows``, ``distinct_keys``, ``orphan_rows`` and ``orphan_keys``.
    """
    return (
        foreign_key_values(union_df, specs, scope)
        .groupBy(*scope, TABLE_COLUMN, "column_name", "constraint_name")
        .agg(
            F.sum("rows").alias("checked_rows"),
            count("*").alias("distinct_keys"),
            F.sum(when(col("is_orphan"), col("rows")).otherwise(0)).alias(
                "orphan_rows"
            ),
            count_if("is_orphan").alias("orphan_keys"),
        )
    )


def find_violations(
    union_df: DataFrame, specs: Sequence[TableSpec], scope: Sequence[str] = ()
) -> DataFrame:
    """Return one row per violated uniqueness, column or foreign key constraint.

    Output columns: the scope columns, ``table_name``, ``constraint_name``, ``rule`` and
    ``bad_rows``.
    """
    unique_violations = (
        _count_duplicates(
            _filter_duplicate_hashes(_key_values(union_df, specs, scope)), scope
        )
        .groupBy(*scope, TABLE_COLUMN, "constraint_name")
        .agg(F.sum("copies").alias("bad_rows"))
        .withColumn("rule", lit("unique"))
    )
    column_violations = find_column_violations(union_df, specs, scope).withColumn(
        "constraint_name", concat_ws("_", "rule", TABLE_COLUMN, "column_name")
    )
    fk_violations = (
        foreign_key_counts(union_df, specs, scope)
        .filter(col("orphan_rows") > 0)
        .withColumns({"rule": lit(FOREIGN_KEY), "bad_rows": col("orphan_rows")})
    )
    return union_all([unique_violations, column_violations, fk_violations]).select(
        *scope, TABLE_COLUMN, "constraint_name", "rule", "bad_rows"
    )


def broken_constraints(tables: Tables, specs: Sequence[TableSpec]) -> dict[str, int]:
    """Map the name of each violated constraint to its number of violating rows."""
    violations = find_violations(union_tables(tables, specs), specs).collect()
    return dict(sorted((row["constraint_name"], row["bad_rows"]) for row in violations))


def flag_bad_rows(tables: Tables, specs: Sequence[TableSpec]) -> dict[str, DataFrame]:
    """Add an ``is_bad`` column to each table, true for rows that violate any constraint."""
    union_df = union_tables(tables, specs)
    orphans = foreign_key_values(union_df, specs).filter("is_orphan")
    key_violations = materialize(
        find_duplicate_keys(union_df, specs)
        .select("constraint_name", "key")
        .union(orphans.select("constraint_name", array(col("value").cast("string")))),
        "offending-keys",
    )

    def flag_table(spec: TableSpec) -> DataFrame:
        violation_conditions = [
            is_violation for _, _, is_violation in _column_rules(spec)
        ]
        df = tables[spec.name].withColumn("is_bad", _any(violation_conditions))
        keys = spec.unique_keys | {fk.name: (fk.column,) for fk in spec.foreign_keys}
        for name, columns in keys.items():
            bad_keys = key_violations.filter(col("constraint_name") == name).select(
                "key"
            )
            df = (
                df.join(
                    bad_keys, _key_text(_typed_key(spec, columns)) == col("key"), "left"
                )
                .withColumn("is_bad", col("is_bad") | col("key").isNotNull())
                .drop("key")
            )
        return df

    return {spec.name: flag_table(spec) for spec in specs}


def _any(conditions: Sequence[Column]) -> Column:
    return reduce(lambda left, right: left | right, conditions, lit(False))


def _typed_key(spec: TableSpec, columns: Sequence[str]) -> Column:
    """Encode a key as a struct with a fixed schema, keeping integer columns numeric.

    The result is null if any key column is null.
    """
    int_cols = [name for name in columns if spec.columns[name] in _INTEGERS]
    strings = [col(name).cast("string") for name in columns if name not in int_cols]
    key = record(
        texts=array(*strings).cast("array<string>"),
        numbers=array(*int_cols).cast("array<long>"),
    )
    return when(~_any([col(name).isNull() for name in columns]), key)


def _key_text(typed_key: Column) -> Column:
    return concat(typed_key["texts"], typed_key["numbers"].cast("array<string>"))


def _column_rules(spec: TableSpec) -> Iterator[tuple[str, str, Column]]:
    """Yield (column name, rule name, violation condition) for each column rule of the table."""
    for column in spec.required_columns:
        yield column, "not_null", col(column).isNull()
    for column, limit in spec.max_length.items():
        yield column, "max_length", col(column).isNotNull() & (
            length(rtrim(column)) > limit
        )


def _explode_by_table(
    union_df: DataFrame, structs: Mapping[str, Sequence[Column]], scope: Sequence[str]
) -> DataFrame:
    """Explode each row into one row per struct defined for its source table."""
    structs = {table: exprs for table, exprs in structs.items() if exprs}
    cases = (
        when(col(TABLE_COLUMN) == name, array(*exprs))
        for name, exprs in structs.items()
    )
    filtered_df = union_df.filter(col(TABLE_COLUMN).isin(list(structs)))
    return filtered_df.select(*scope, TABLE_COLUMN, inline(coalesce(*cases)))
