"""Data-quality checks.

Each check exists in two forms: one returning the offending rows (for a
person to look at) and one returning a one-row failure count (for the report
and for gates).  Counts are computed on the cluster; only the small report
reaches the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultspark.operators.combine import union_all


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """One row per non-NULL value occurring more than once, with its count."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).count()
            .where(F.col("count") > 1))


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Every row whose column is NULL."""
    return df.where(F.col(col).isNull())


def check_accepted_values(df: DataFrame, col: str, values: Sequence[object]) -> DataFrame:
    """One row per distinct non-NULL value outside ``values``, with its count."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values))).groupBy(col).count()


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field_: str) -> DataFrame:
    """Every child row whose non-NULL key has no parent row."""
    keys = parent.select(F.col(field_).alias("_parent_key"))
    return (child.where(F.col(col).isNotNull())
            .join(keys, F.col(col) == F.col("_parent_key"), "left_anti"))


def key_violations(df: DataFrame, key: Sequence[str] | str) -> DataFrame:
    """One row: ``null_keys`` (rows with a NULL key part) and ``repeated_keys``
    (distinct keys occurring twice or more).  Both 0 means the key is a
    valid primary key."""
    keys = [key] if isinstance(key, str) else list(key)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum(F.when(any_null, F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count(F.when(~any_null & (F.col("_n") > 1), F.lit(1))).cast("bigint").alias("repeated_keys"),
    )


class PrimaryKeyViolation(RuntimeError):
    """Raised when a table may not be published because of its key."""


def enforce_primary_key(df: DataFrame, key: Sequence[str] | str, name: str = "table") -> None:
    """Refuse (raise) when the key has NULL or repeated values."""
    row = key_violations(df, key).first()
    if row["null_keys"] or row["repeated_keys"]:
        raise PrimaryKeyViolation(
            f"{name}: {row['null_keys']} rows with NULL key, {row['repeated_keys']} repeated keys")


@dataclass(frozen=True)
class Check:
    """One declared check of a stored table."""

    table: str
    column: str
    kind: str  # unique | not_null | accepted_values | relationships
    values: tuple = ()
    parent: str = ""
    parent_field: str = ""
    where: str = ""  # optional SQL filter: the check applies to these rows only


def _digest(value: Column) -> Column:
    """12 bytes that stand for a text where only equality counts."""
    return F.substring(F.unhex(F.md5(value)), 1, 12)


def _packed(value: Column) -> Column:
    """A text as bytes, hash keys in half of their length; ``_unpacked`` gives it back."""
    return F.when(value.rlike(r"\A[0-9a-f]{32}\z"), F.unhex(F.concat(F.lit("01"), value))).otherwise(
        F.concat(F.lit(bytearray(1)), value.cast("binary")))


def _unpacked(value: str) -> Column:
    rest = F.expr(f"substring({value}, 2)")
    return F.when(F.substring(value, 1, 1) == F.lit(bytearray([1])), F.lower(F.hex(rest))).otherwise(rest.cast("string"))


def _checked_values(tables: Mapping[str, DataFrame], checks: Sequence[Check], carry: Sequence[str] = (), digests: bool = True
                    ) -> tuple[DataFrame, dict[tuple[str, str, str], int]]:
    """The values of all checked columns (probe, value), and the number of each (table, column, filter).

    Every table is read once: a row gives one value per column.  A column that is only checked for NULLs
    keeps no other value apart, so long texts are not carried along.  With ``digests``
    short digests take the place of the values, which are packed otherwise.  The columns ``carry`` go along with each value.
    """
    probes: dict[tuple[str, str, str], int] = {}
    by_value: set[int] = set()
    for c in checks:
        own = probes.setdefault((c.table, c.column, c.where), len(probes))
        if c.kind != "not_null":
            by_value.add(own)
        if c.kind == "relationships":
            by_value.add(probes.setdefault((c.parent, c.parent_field, ""), len(probes)))
    parts = []
    for table in dict.fromkeys(table for table, _, _ in probes):
        values = []
        for (name, column, where), number in probes.items():
            if name == table:
                text = F.col(column).cast("string") if number in by_value else F.when(F.col(column).isNotNull(), "")
                value = _digest(text) if digests else _packed(text)
                values.append(F.struct(F.lit(number).alias("probe"), (F.when(F.expr(where), value) if where else value).alias("value")))
        parts.append(tables[table].select(*carry, F.inline(F.array(*values))))
    return union_all(parts), probes


def _accepted(check: Check, digests: bool) -> Column:
    """True for the values that a check accepts."""
    return F.col("value").isin([(_digest if digests else _packed)(F.lit(str(v))) for v in check.values])


def _failing(tables: Mapping[str, DataFrame], checks: Sequence[Check], digests: bool = True) -> DataFrame:
    """The failing values of all checks: number of the check, value (packed) or its digest (NULL for missing ones) and its rows.

    Columns that refer to each other form a family, whose values are counted side by side, so that a
    value's child rows and its parents meet in the count itself.
    """
    values, probes = _checked_values(tables, checks, digests=digests)
    family = list(range(len(probes)))
    for c in checks:
        if c.kind == "relationships":
            old, new = family[probes[c.table, c.column, c.where]], family[probes[c.parent, c.parent_field, ""]]
            family = [new if f == old else f for f in family]
        elif c.kind not in ("unique", "not_null", "accepted_values"):
            raise ValueError(f"unknown check {c.kind}")
    place = [family[:i].count(f) for i, f in enumerate(family)]
    of_probe = {name: F.array(*map(F.lit, numbers))[F.col("probe")] for name, numbers in (("family", family), ("place", place))}
    counts = values.select("value", *[number.alias(name) for name, number in of_probe.items()]).groupBy("family", "value").agg(
        *[F.count_if(F.col("place") == i).alias(f"_n{i}") for i in range(max(place) + 1)])
    rows, accepted = [], F.lit(True)
    for i, c in enumerate(checks):
        own = probes[c.table, c.column, c.where]
        parent = place[probes[c.parent, c.parent_field, ""]] if c.kind == "relationships" else None
        rows.append((family[own], i, c.kind, place[own], parent))
        if c.kind == "accepted_values":
            accepted = accepted & ((F.col("check") != i) | _accepted(c, digests))
    own_checks = F.broadcast(values.sparkSession.createDataFrame(rows, "family int, check int, kind string, own int, parent int"))
    n = F.array(*[f"_n{i}" for i in range(max(place) + 1)])
    failing = F.when(F.col("kind") == "not_null", F.col("value").isNull()).otherwise(F.col("value").isNotNull() & (
        F.when(F.col("kind") == "unique", F.col("n") > 1).when(F.col("kind") == "relationships", F.col("parents") == 0).otherwise(~accepted)))
    return (counts.join(own_checks, "family").select("check", "kind", "value", n[F.col("own")].alias("n"), n[F.col("parent")].alias("parents"))
            .where((F.col("n") > 0) & failing).select("check", "value", "n"))


def _named(spark: SparkSession, checks: Sequence[Check]) -> DataFrame:
    return F.broadcast(spark.createDataFrame([(i, c.table, c.column, c.kind) for i, c in enumerate(checks)],
                                             "check int, table_nm string, column_nm string, check_nm string"))


def quality_report(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Run every check: table, column, check, failure count and 'pass'/'fail'.

    Unique and accepted-values checks count values, the others rows.  All checks
    share one count of the values of all tables.
    """
    failing = _failing(tables, checks)
    counts = failing.groupBy("check").agg(F.count(F.lit(1)).alias("_values"), F.sum("n").alias("_rows"))
    failures = F.coalesce(F.when(F.col("check_nm").isin("unique", "accepted_values"), F.col("_values")).otherwise(F.col("_rows")), F.lit(0))
    return _named(failing.sparkSession, checks).join(counts, "check", "left").select(
        "table_nm", "column_nm", "check_nm", failures.cast("bigint").alias("failures"),
        F.when(failures == 0, "pass").otherwise("fail").alias("status"))


def quality_report_by_run(histories: Mapping[str, DataFrame], checks: Sequence[Check], runs: DataFrame) -> DataFrame:
    """``quality_report`` as it would be right after every run: ``run_id`` and the report's columns, for each run and check.

    ``histories`` has every row that a table ever held, with ``_from``, the run that wrote it, and ``_until``, the run
    that replaced it (NULL while it is kept).  Each becomes one change, or two, of a value's count;
    running sums over the runs that touch a value tell when it begins and ceases to fail, so
    no table is checked twice.  The largest window holds one row per run.
    """
    def changes(rows: DataFrame) -> DataFrame:
        gone = F.struct(F.col("_until").alias("run_id"), F.lit(-1).alias("_change"))
        change = F.array(F.struct(F.col("_from").alias("run_id"), F.lit(1).alias("_change")), gone)
        return rows.select("*", F.inline(change)).where("run_id is not null")

    values, probes = _checked_values({t: changes(rows) for t, rows in histories.items()}, checks, ["run_id", "_change"])
    spark = values.sparkSession
    accepted, sides = F.lit(False), []
    for i, c in enumerate(checks):
        sides.append((probes[c.table, c.column, c.where], i, c.kind, False))
        if c.kind == "relationships":
            sides.append((probes[c.parent, c.parent_field, ""], i, c.kind, True))
        if c.kind == "accepted_values":
            accepted = accepted | ((F.col("check") == i) & _accepted(c, True))
    sides = F.broadcast(spark.createDataFrame(sides, "probe int, check int, kind string, parent boolean"))
    per_run = (values.join(sides, "probe").where((F.col("value").isNull() == (F.col("kind") == "not_null")) & ~F.coalesce(accepted, F.lit(False)))
               .groupBy("check", "value", "run_id")
               .agg(F.sum(F.when(F.col("parent"), 0).otherwise(F.col("_change"))).alias("n"), F.sum(F.when(F.col("parent"), F.col("_change")).otherwise(0)).alias("parents")))
    order = Window.partitionBy("check", "value").orderBy("run_id")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    kind = F.array(*[F.lit(c.kind) for c in checks])[F.col("check")].alias("kind")
    held = per_run.select("check", kind, "value", "run_id", F.sum("n").over(upto).alias("n"), F.sum("parents").over(upto).alias("parents"))
    failures = (F.when(F.col("kind") == "not_null", F.col("n")).when(F.col("kind") == "unique", (F.col("n") > 1).cast("bigint"))
                .when(F.col("kind") == "accepted_values", (F.col("n") > 0).cast("bigint")).when(F.col("parents") == 0, F.col("n")).otherwise(0))
    failing = held.withColumn("failures", failures).select(
        "check", "run_id", (F.col("failures") - F.lag("failures", 1, 0).over(order)).alias("change")).where("change != 0")
    none = runs.select(F.explode(F.sequence(F.lit(0), F.lit(len(checks) - 1))).alias("check"), "run_id", F.lit(0).cast("bigint").alias("change"))
    upto = Window.partitionBy("check").orderBy("run_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = (failing.unionByName(none).groupBy("check", "run_id").agg(F.sum("change").alias("change"))
              .select("check", "run_id", F.sum("change").over(upto).cast("bigint").alias("failures")))
    return totals.join(_named(spark, checks), "check").select(
        "run_id", "table_nm", "column_nm", "check_nm", "failures", F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"))


def failing_values(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """The values behind the failures of ``quality_report``: table, column, check, failed_value (as text) and row_count.

    Repeated, unaccepted and parentless values have one row each, NULLs one row per check.
    """
    failing = _failing(tables, checks, digests=False)
    return failing.join(_named(failing.sparkSession, checks), "check").select(
        "table_nm", "column_nm", "check_nm", _unpacked("value").alias("failed_value"), F.col("n").alias("row_count"))


def key_checks(df: DataFrame, col: str) -> DataFrame:
    """Unique and not-null key checks of any column, as offending values.

    One row per non-NULL value occurring twice or more (check 'unique',
    with its row count), plus one row with a NULL value (check 'not_null')
    counting the NULL rows when there are any.  One aggregation serves both.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("occurrences"))
    offending = counts.where((F.col(col).isNull()) | (F.col("occurrences") > 1))
    return offending.select(
        F.when(F.col(col).isNull(), F.lit("not_null")).otherwise(F.lit("unique")).alias("check_nm"),
        F.col(col), F.col("occurrences").cast("bigint").alias("occurrences"))
