"""Integrity of the source and mart tables, checked as table-level jobs.

The source database declared required columns, unique keys, foreign keys and type
limits; these operators find the rows that break them.  Every check on a large table
first aggregates it by the checked column (combinable counts), so the joins and
comparisons run on one row per distinct value instead of one per stored row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import all_true, any_true
from ..sources.specs import (FACT_DIMENSION_KEYS, FOREIGN_KEYS, MART_REQUIRED,
                             MART_SCHEMAS, MART_TABLES, NORMALIZED_TABLES, SOURCE_SPECS,
                             TRADE_VALUE_COLUMNS)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _limit_checks(table: str):
    """(column, rule expression that is true when a non-NULL value breaks its limit)."""
    spec = SOURCE_SPECS[table]
    out = [(c, F.char_length(F.col(c)) > n) for c, n in spec.max_lengths.items()]
    out += [(c, F.abs(F.col(c)) >= limit) for c, limit in spec.max_abs.items()]
    return out


def _value_text(col: str) -> F.Column:
    return F.col(col).cast("string")


# ---------------------------------------------------------------- single checks

def check_not_null(trades: DataFrame) -> DataFrame:
    """(id, column_name, null_rows) for every trade id and column holding a NULL."""
    cols = TRADE_VALUE_COLUMNS
    with_null = trades.filter(any_true([F.col(c).isNull() for c in cols]))
    cells = with_null.select(
        "id", F.explode(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]))
        .alias("column_name")).filter(F.col("column_name").isNotNull())
    return cells.groupBy("id", "column_name").agg(F.count(F.lit(1)).alias("null_rows"))


def _key_text(cols) -> F.Column:
    return F.concat_ws("|", *[_value_text(c) for c in cols])


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, key_columns, key_value, occurrences) for repeated key values."""
    return (_all_unique_keys(tables).groupBy("table_name", "key_columns", "key_value")
            .agg(F.count(F.lit(1)).alias("occurrences")).filter("occurrences > 1"))


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """(child, parent, value, child_rows) for each orphan value of the ten foreign keys."""
    return _all_orphans(tables).select(
        F.concat_ws(".", "child_table", "column").alias("child"),
        F.concat(F.col("parent_table"), F.lit(".id")).alias("parent"), "value", "child_rows")


def check_type_limits(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, id, value) for values too long or too large."""
    found = []
    for name in NORMALIZED_TABLES:
        for col, broken in _limit_checks(name):
            found.append(tables[name].filter(broken).select(
                F.lit(name).alias("table_name"), F.lit(col).alias("column_name"),
                F.col("id"), _value_text(col).alias("value")))
    return _union(found).distinct()


def _all_unique_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, key_columns, key_value) for every non-NULL declared key value."""
    return _union([
        tables[name].filter(all_true([F.col(c).isNotNull() for c in key])).select(
            F.lit(name).alias("table_name"), F.lit(",".join(key)).alias("key_columns"),
            _key_text(key).alias("key_value"))
        for name in NORMALIZED_TABLES for key in SOURCE_SPECS[name].unique_keys])


def _all_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """(child_table, column, parent_table, value, child_rows) for every orphan value.

    Each child table is read once, whatever number of foreign keys it has.  All ten keys go
    through one aggregation (rows per child column and value) and one anti-join against the
    union of the parents' ids.
    """
    children = _union([
        tables[child].select(F.lit(child).alias("child_table"), F.explode(F.array(*[
            F.struct(F.lit(fk.column).alias("column"), F.lit(fk.parent).alias("parent_table"),
                     F.col(fk.column).alias("value"))
            for fk in FOREIGN_KEYS if fk.child == child])).alias("key"))
        .select("child_table", "key.*").filter(F.col("value").isNotNull())
        for child in dict.fromkeys(fk.child for fk in FOREIGN_KEYS)])
    counts = children.groupBy("child_table", "column", "parent_table", "value").agg(
        F.count(F.lit(1)).alias("child_rows"))
    parents = _union([tables[p].select(F.lit(p).alias("parent_table"), F.col("id").alias("value"))
                      for p in sorted({fk.parent for fk in FOREIGN_KEYS})])
    return counts.join(parents.distinct(), ["parent_table", "value"], "left_anti")


def validate_sources(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, rule, violations) for every rule broken at least once.

    Rules: not_null (every column), unique (declared keys; rows whose non-NULL value
    occurs more than once), foreign_key (rows naming a missing parent id) and type_limit
    (declared lengths and numeric bounds).  One aggregation per table computes all its
    not_null and type_limit counts; one aggregation covers every unique key, and one
    aggregation with one anti-join every foreign key.
    """
    found = []
    for name in NORMALIZED_TABLES:
        spec = SOURCE_SPECS[name]
        checks = [(c, "not_null", F.col(c).isNull()) for c in spec.required]
        checks += [(c, "type_limit", broken) for c, broken in _limit_checks(name)]
        agg = tables[name].agg(*[F.count_if(cond).alias(f"_{i}")
                                 for i, (_, _, cond) in enumerate(checks)])
        rows = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule"),
                     F.col(f"_{i}").alias("violations"))
            for i, (c, rule, _) in enumerate(checks)]))
        found.append(agg.select(F.lit(name).alias("table_name"), rows.alias("r"))
                     .select("table_name", "r.*"))
    repeated = (_all_unique_keys(tables).groupBy("table_name", "key_columns", "key_value")
                .agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
                .groupBy("table_name", "key_columns").agg(F.sum("n").alias("violations")))
    found.append(repeated.select("table_name", F.col("key_columns").alias("column_name"),
                                 F.lit("unique").alias("rule"), "violations"))
    orphans = (_all_orphans(tables).groupBy("child_table", "column")
               .agg(F.sum("child_rows").alias("violations")))
    found.append(orphans.select(F.col("child_table").alias("table_name"),
                                F.col("column").alias("column_name"),
                                F.lit("foreign_key").alias("rule"), "violations"))
    out = _union(found).withColumn("violations", F.col("violations").cast("bigint"))
    return out.filter(F.col("violations") > 0)


# ---------------------------------------------------------------- cascading delete

class DeleteRefused(Exception):
    """A non-cascading foreign key still references a row to be deleted."""


def cascade_delete(tables: dict[str, DataFrame], table: str, ids: DataFrame):
    """Delete rows of ``table`` with the given ids and every row depending on them.

    Follows the cascading foreign keys in declaration order (parents before children).
    Returns ``(removed, remaining)``: removed is (table_name, id, removed_rows) counting
    stored rows, repeats included; remaining maps each table to its rows left.  Raises
    ``DeleteRefused`` when a non-cascading key (a category still used by a product)
    blocks the delete; nothing is removed then.
    """
    removed_ids: dict[str, DataFrame] = {}
    flagged: dict[str, DataFrame] = {}
    target_ids = ids.select(F.col(ids.columns[0]).cast("bigint").alias("_rid")).distinct()
    for name in NORMALIZED_TABLES:
        df = tables[name]
        hits = []
        if name == table:
            df = (df.join(target_ids, df["id"] == target_ids["_rid"], "left")
                  .withColumn("_hit_self", F.col("_rid").isNotNull()).drop("_rid"))
            hits.append("_hit_self")
        for i, fk in enumerate(FOREIGN_KEYS):
            if fk.child != name or fk.parent not in removed_ids:
                continue
            gone = removed_ids[fk.parent].select(F.col("id").alias("_rid"))
            flag = f"_hit_{i}"
            df = (df.join(gone, df[fk.column] == gone["_rid"], "left")
                  .withColumn(flag, F.col("_rid").isNotNull()).drop("_rid"))
            if not fk.cascade:
                if df.filter(F.col(flag)).limit(1).count() > 0:
                    raise DeleteRefused(
                        f"{fk.child}.{fk.column} still references deleted {fk.parent} rows")
            hits.append(flag)
        if not hits:
            continue
        hit = any_true([F.col(h) for h in hits]) if len(hits) > 1 else F.col(hits[0])
        df = df.withColumn("_removed", hit).drop(*hits)
        flagged[name] = df
        removed_ids[name] = df.filter("_removed").select("id").distinct()
    removed = _union([
        flagged[n].filter("_removed").groupBy("id").agg(F.count(F.lit(1)).alias("removed_rows"))
        .select(F.lit(n).alias("table_name"), "id", "removed_rows")
        for n in flagged])
    remaining = {n: (flagged[n].filter(~F.col("_removed")).drop("_removed")
                     if n in flagged else tables[n]) for n in NORMALIZED_TABLES}
    return removed, remaining


# ---------------------------------------------------------------- stored mart

def _rows_without_dimension(mart) -> DataFrame:
    """Fact rows with at least one key that its dimension lacks.

    One pass over the fact finds the dangling values of all its keys, and which of the keys
    have any.  Only those are joined back to the fact, so a sound mart needs no join.
    """
    keys = mart.fact_trade.select(F.explode(F.array(*[
        F.struct(F.lit(key).alias("key"), F.col(key).alias("value")) for key, _ in FACT_DIMENSION_KEYS])).alias("k"))
    known = _union([mart.table(name).select(F.lit(key).alias("key"), F.col(MART_SCHEMAS[name].fieldNames()[0]).alias("value"))
                    for key, name in FACT_DIMENSION_KEYS])
    dangling = keys.select("k.*").filter(F.col("value").isNotNull()).distinct().join(known, ["key", "value"], "left_anti")
    broken = [r.key for r in dangling.select("key").distinct().collect()]  # at most one row per key column
    fact = mart.fact_trade
    for key in broken:
        gone = dangling.filter(F.col("key") == key).select(F.col("value").alias(key), F.lit(True).alias(f"_missing_{key}"))
        fact = fact.join(gone, key, "left")
    return fact.filter(any_true([F.col(f"_missing_{key}").isNotNull() for key in broken]) if broken else F.lit(False))


def check_mart_integrity(mart) -> DataFrame:
    """(table_name, rule, violations) for pk_unique, not_null and the fact's foreign keys."""
    found = []
    for name in MART_TABLES:
        df = mart.table(name)
        pk = MART_SCHEMAS[name].fieldNames()[0]
        dup = (df.filter(F.col(pk).isNotNull()).groupBy(pk).agg(F.count(F.lit(1)).alias("n"))
               .filter("n > 1").agg(F.sum("n").alias("violations")))
        found.append(dup.select(F.lit(name).alias("table_name"),
                                F.lit("pk_unique").alias("rule"), "violations"))
        nulls = df.agg(F.count_if(any_true([F.col(c).isNull()
                                              for c in MART_REQUIRED[name]]))
                       .alias("violations"))
        found.append(nulls.select(F.lit(name).alias("table_name"),
                                  F.lit("not_null").alias("rule"), "violations"))
    orphans = _rows_without_dimension(mart).agg(F.count(F.lit(1)).alias("violations"))
    found.append(orphans.select(F.lit("fact_trade").alias("table_name"),
                                F.lit("foreign_key").alias("rule"), "violations"))
    return (_union(found)
            .withColumn("violations", F.coalesce(F.col("violations"), F.lit(0)).cast("bigint")))
