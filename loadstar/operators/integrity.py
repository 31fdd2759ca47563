"""Integrity rules as jobs: each check returns the violating rows.

Parquet tables enforce neither keys nor checks, so the rules a database would
enforce at insert time are evaluated here before a load: required columns,
primary and unique keys, value checks, text lengths and foreign keys. Every
check is a filter, an aggregate or an anti/outer join that Spark partitions;
nothing is collected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.functions.keys import key_text, value_text
from loadstar.specs import TableSpec, load_levels


def not_null_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per (row, required column) that is null: table_name, key_value, column_name."""
    items = [F.when(F.col(c).isNull(), F.lit(c)) for c in spec.required]
    found = F.filter(F.array(*items), lambda c: c.isNotNull())
    return df.select(F.lit(spec.name).alias("table_name"), key_text(spec.key).alias("key_value"),
                     F.explode(found).alias("column_name"))


def duplicate_keys(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per primary or unique key value held by two or more rows.

    Columns: table_name, key_name, key_value, occurrences. Rows with a null
    key part hold no key value.
    """
    results = []
    for key in spec.all_unique_keys:
        counted = (df.select(*key).dropna(subset=list(key)).groupBy(*key)
                   .agg(F.count(F.lit(1)).alias("occurrences"))
                   .filter(F.col("occurrences") > 1))
        results.append(counted.select(F.lit(spec.name).alias("table_name"),
                                      F.lit(",".join(key)).alias("key_name"),
                                      key_text(key).alias("key_value"), "occurrences"))
    return union_all(results)


def rule_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per (row, broken check): table_name, rule_name, key_value, bad_value."""
    items = [F.when(~check.passes(), F.struct(F.lit(check.name).alias("rule_name"),
                                              value_text(F.col(check.column)).alias("bad_value")))
             for check in spec.checks]
    if not items:
        return _empty_rules(df)
    found = F.filter(F.array(*items), lambda r: r.isNotNull())
    return (df.select(F.lit(spec.name).alias("table_name"), key_text(spec.key).alias("key_value"),
                      F.explode(found).alias("_r"))
            .select("table_name", "_r.rule_name", "key_value", "_r.bad_value"))


def _empty_rules(df: DataFrame) -> DataFrame:
    schema = "table_name string, rule_name string, key_value string, bad_value string"
    return df.sparkSession.createDataFrame([], schema)


def foreign_key_hits(child: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame],
                     severities: Sequence[str] = ("error", "warning")) -> DataFrame:
    """The child with one boolean column ``_fk<i>`` per foreign key: true when the
    key has no null part and finds no parent row.

    Each key is a left join against the parent's distinct key values, so it
    never multiplies child rows; Spark broadcasts the parent side only when
    adaptive execution has measured it below the broadcast threshold.
    """
    out = child
    for i, fk in enumerate(spec.foreign_keys):
        if fk.severity not in severities:
            continue
        parent_keys = (parents[fk.parent].select(*[F.col(p).alias(f"_p{i}_{j}")
                                                   for j, p in enumerate(fk.parent_columns)])
                       .dropna().distinct().withColumn(f"_hit{i}", F.lit(True)))
        cond = [out[c] == parent_keys[f"_p{i}_{j}"] for j, c in enumerate(fk.columns)]
        present = F.lit(True)
        for c in fk.columns:
            present = present & F.col(c).isNotNull()
        out = (out.join(parent_keys, cond, "left")
               .withColumn(f"_fk{i}", present & F.col(f"_hit{i}").isNull())
               .drop(f"_hit{i}", *[f"_p{i}_{j}" for j in range(len(fk.columns))]))
    return out


def orphan_rows(child: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]) -> DataFrame:
    """One row per (child row, foreign key) without a parent:
    table_name, fk_name, key_value, severity. Null key parts pass."""
    results = []
    for i, fk in enumerate(spec.foreign_keys):
        parent_keys = parents[fk.parent].select(*[F.col(p).alias(c) for p, c in
                                                  zip(fk.parent_columns, fk.columns)])
        orphans = child.dropna(subset=list(fk.columns)).join(parent_keys, list(fk.columns), "left_anti")
        results.append(orphans.select(F.lit(spec.name).alias("table_name"),
                                      F.lit(fk.name).alias("fk_name"),
                                      key_text(spec.key).alias("key_value"),
                                      F.lit(fk.severity).alias("severity")))
    if not results:
        return child.sparkSession.createDataFrame(
            [], "table_name string, fk_name string, key_value string, severity string")
    return union_all(results)


def row_reasons(df: DataFrame, spec: TableSpec, length_limits: Mapping[str, int] | None = None) -> Column:
    """Names of the row-local rules a row breaks: not_null:COL, check names and
    too_long:COL (code points above the limit). Nulls in the array mark passes."""
    limits = spec.max_lengths if length_limits is None else length_limits
    items = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in spec.required]
    items += [F.when(~check.passes(), F.lit(check.name)) for check in spec.checks]
    items += [F.when(F.char_length(F.col(c)) > limit, F.lit(f"too_long:{c}"))
              for c, limit in limits.items() if c in spec.columns]
    return F.array(*items) if items else F.array().cast("array<string>")


def unique_reasons(df: DataFrame, spec: TableSpec):
    """Adds one reason column per extra unique key: every row holding a value
    of that key, except the one with the smallest primary key (nulls last),
    breaks 'unique:COLS'. Returns the table and the reason columns.

    The keeper of each value is found by a partial aggregate and joined back,
    so a value shared by a large share of the rows is reduced map-side
    instead of landing in one task.
    """
    out = df
    reasons = []
    rank = F.struct(*[F.struct(F.col(k).isNull(), F.col(k)) for k in spec.key])
    for i, key in enumerate(spec.unique):
        keepers = (df.dropna(subset=list(key)).groupBy(*key)
                   .agg(F.min(rank).alias(f"_keep{i}"))
                   .select(*[F.col(k).alias(f"_u{i}_{k}") for k in key], f"_keep{i}"))
        cond = [out[k] == keepers[f"_u{i}_{k}"] for k in key]
        out = (out.join(keepers, cond, "left")
               .withColumn(f"_u{i}", F.when(F.col(f"_keep{i}").isNotNull() & (rank != F.col(f"_keep{i}")),
                                            F.lit("unique:" + ",".join(key))))
               .drop(f"_keep{i}", *[f"_u{i}_{k}" for k in key]))
        reasons.append(F.col(f"_u{i}"))
    return out, reasons


def judge(df: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame],
          fk_severities: Sequence[str] = ("error",)) -> DataFrame:
    """The table with a ``reasons`` column: sorted distinct names of every rule
    the row breaks (empty when valid), foreign keys checked against ``parents``."""
    judged, uniq = unique_reasons(df, spec)
    judged = judged.withColumn("_rowr", row_reasons(judged, spec))
    judged = foreign_key_hits(judged, spec, parents, fk_severities)
    fk_items = [F.when(F.col(f"_fk{i}"), F.lit(f"fk:{fk.name}"))
                for i, fk in enumerate(spec.foreign_keys) if fk.severity in fk_severities]
    every = F.concat(F.col("_rowr"), F.array(*(uniq + fk_items)).cast("array<string>"))
    reasons = F.array_sort(F.array_distinct(F.filter(every, lambda r: r.isNotNull())))
    return judged.withColumn("reasons", reasons).select(*spec.columns, "reasons")


def quarantine(tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]
               ) -> dict[str, DataFrame]:
    """Judge every table against all split parents; returns judged tables
    (columns plus ``reasons``). Valid rows have an empty ``reasons``."""
    return {name: judge(tables[name], specs[name], tables) for name in specs}


def cascade(tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec],
            materialize=None, stored: Mapping[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Judge tables parents first, checking foreign keys against the parents'
    accepted rows only, so a rejected parent rejects its children too.

    The foreign keys form a DAG, so one pass level by level reaches the fixed
    point that repeated rejection would. ``materialize`` (for example a
    reliable checkpoint) receives each level's judged tables, which are
    independent, before their children use them, so a long job does not
    recompute parents. ``stored`` holds rows that are in the tables already:
    they are parents too, and their unique values are taken. Returns judged tables.
    """
    judged: dict[str, DataFrame] = {}
    accepted: dict[str, DataFrame] = {}
    for level in load_levels(dict(specs)):
        judged_level = {name: judge(tables[name], specs[name], accepted) for name in level}
        if stored is not None:
            judged_level = {name: reject_taken(df, specs[name], stored[name]) for name, df in judged_level.items()}
        if materialize is not None:
            judged_level = materialize(judged_level)
        for name in level:
            judged[name] = judged_level[name]
            accepted[name] = judged[name].filter(F.size("reasons") == 0).drop("reasons")
            if stored is not None:
                accepted[name] = accepted[name].unionByName(stored[name])
    return judged


def reject_taken(judged: DataFrame, spec: TableSpec, stored: DataFrame) -> DataFrame:
    """Adds 'unique:COLS' to the reasons of rows whose unique value a stored row has."""
    for key in spec.unique:
        taken = stored.select(*[F.col(k).alias(f"_t_{k}") for k in key]).dropna().distinct() \
            .withColumn("_taken", F.lit(True))
        reason = F.array(F.lit("unique:" + ",".join(key)))
        judged = judged.join(taken, [judged[k] == taken[f"_t_{k}"] for k in key], "left").withColumn(
            "reasons", F.when(F.col("_taken"), F.array_sort(F.array_union("reasons", reason)))
            .otherwise(F.col("reasons"))).select(*spec.columns, "reasons")
    return judged


def rejected_rows(judged: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]) -> DataFrame:
    """table_name, key_value, reasons for every rejected row of every table."""
    parts = [df.filter(F.size("reasons") > 0)
             .select(F.lit(name).alias("table_name"), key_text(specs[name].key).alias("key_value"),
                     "reasons")
             for name, df in judged.items()]
    return union_all(parts)


def integrity_report(spark: SparkSession, tables: Mapping[str, DataFrame],
                     specs: Mapping[str, TableSpec]) -> DataFrame:
    """One row per declared rule with its number of violating rows, zero included.

    Columns: table_name, rule_name, rule_kind, violations. The row-local rules
    of a table (required columns and value checks) are counted in one
    aggregate over it; each key and foreign key adds one aggregate.
    """
    rows = []
    for name, spec in specs.items():
        df = tables[name]
        local = [(f"not_null:{c}", "not_null", F.count_if(F.col(c).isNull())) for c in spec.required]
        local += [(check.name, "check", F.count_if(~check.passes())) for check in spec.checks]
        counted = df.agg(*[expr.alias(f"_r{i}") for i, (_, _, expr) in enumerate(local)])
        rows.append(counted.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(rule).alias("rule_name"),
                     F.lit(kind).alias("rule_kind"), F.col(f"_r{i}").alias("violations"))
            for i, (rule, kind, _) in enumerate(local)]))))
        for key in spec.all_unique_keys:
            shared = (df.select(*key).dropna().groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
                      .filter(F.col("n") > 1).agg(F.sum("n").alias("violations")))
            rows.append(shared.select(F.lit(name).alias("table_name"),
                                      F.lit("unique:" + ",".join(key)).alias("rule_name"),
                                      F.lit("unique").alias("rule_kind"), "violations"))
        for fk in spec.foreign_keys:
            parent_keys = tables[fk.parent].select(*[F.col(p).alias(c) for p, c in
                                                     zip(fk.parent_columns, fk.columns)])
            orphans = df.select(*fk.columns).dropna().join(parent_keys, list(fk.columns), "left_anti")
            rows.append(orphans.agg(F.count(F.lit(1)).alias("violations")).select(
                F.lit(name).alias("table_name"), F.lit(f"fk:{fk.name}").alias("rule_name"),
                F.lit("foreign_key").alias("rule_kind"), "violations"))
    return union_all(rows).select("table_name", "rule_name", "rule_kind",
                                   F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"))


def restrict_delete(parent: DataFrame, key: str, targets: Column,
                    children: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Plan a restricted delete: rows matching ``targets`` are deleted only if
    none of them is referenced by a child; otherwise nothing is deleted.

    Returns the parent with a ``status`` column: 'blocked' (a referenced
    target), 'deleted' (targets when nothing is blocked) or 'kept'.
    """
    referenced = None
    for child, child_col in children:
        refs = child.select(F.col(child_col).alias(key)).dropna()
        referenced = refs if referenced is None else referenced.unionByName(refs)
    flagged = parent.withColumn("_target", F.coalesce(targets, F.lit(False)))
    hits = (flagged.filter("_target").select(key)
            .join(referenced.distinct(), key, "left_semi").withColumn("_blocked", F.lit(True)))
    # The decision is global: one scalar, found by the first blocked target.
    refused = hits.limit(1).count() > 0
    marked = flagged.join(hits, key, "left").withColumn("_blocked", F.coalesce("_blocked", F.lit(False)))
    return marked.withColumn(
        "status",
        F.when(F.col("_blocked"), F.lit("blocked"))
        .when(F.col("_target") & F.lit(not refused), F.lit("deleted"))
        .otherwise(F.lit("kept"))).drop("_target", "_blocked")


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
