"""Wide-column cell operators on long DataFrames.

A cell is ``(row_key, family, qualifier)``; each stored version of it is one
row ``(row_key, family, qualifier, value, version)``. Families are declared
with ``(family, max_versions, compression)``. Keys and mutations arrive as
DataFrames and every operator returns a new DataFrame, so bulk upserts,
deletes and scans are ordinary aggregations and joins.

Rules:

* A put is valid when its family is declared (exactly, case matters) and
  row_key, qualifier, value and version are non-NULL; a delete_row is valid
  when row_key and version are non-NULL.
* Puts to one cell with equal version form one version holding the greatest
  value in byte order.
* A row delete at version v removes every version <= v of every cell of its
  row, whatever the log order; later puts with greater versions survive.
* Each cell keeps its family's ``max_versions`` newest versions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.numbers import lenient_int

CELL_COLUMNS = ["row_key", "family", "qualifier", "value", "version"]
CELL_KEY = ["row_key", "family", "qualifier"]
CELL_SCHEMA = "row_key string, family string, qualifier string, value string, version bigint"
FAMILY_SCHEMA = "family string, max_versions int, compression string"
TOMBSTONE_SCHEMA = "row_key string, deleted_upto bigint"
ALL_VERSIONS = 2147483647

PUT, DELETE_ROW = "put", "delete_row"
BAD_OP, NULL_FIELD, UNDECLARED_FAMILY = "bad_op", "null_field", "undeclared_family"


@dataclass(frozen=True)
class Family:
    family: str
    max_versions: int
    compression: str


def family_settings(families: DataFrame) -> list[Family]:
    """The declared families as metadata: like columns, they belong to the table's schema."""
    rows = families.select("family", "max_versions", "compression").collect()
    return [Family(r["family"], int(r["max_versions"]), r["compression"]) for r in rows]


def mutation_reason(families: list[Family]) -> Column:
    """First reason a mutation is rejected, NULL when it is accepted."""
    declared = [f.family for f in families]
    op = F.col("op")
    is_put = op == PUT
    null_key = F.col("row_key").isNull() | F.col("version").isNull()
    null_put = F.col("family").isNull() | F.col("qualifier").isNull() | F.col("value").isNull()
    family_ok = F.col("family").isin(declared) if declared else F.lit(False)
    return (
        F.when(op.isNull() | ~op.isin(PUT, DELETE_ROW), F.lit(BAD_OP))
        .when(null_key | (is_put & null_put), F.lit(NULL_FIELD))
        .when(is_put & ~family_ok, F.lit(UNDECLARED_FAMILY))
    )


def invalid_mutations(mutations: DataFrame, families: list[Family]) -> DataFrame:
    """``(mutation_id, reason)`` for every rejected mutation."""
    r = mutations.select("mutation_id", mutation_reason(families).alias("reason"))
    return r.where(F.col("reason").isNotNull())


def valid_puts(mutations: DataFrame, families: list[Family]) -> DataFrame:
    ok = mutation_reason(families).isNull() & (F.col("op") == PUT)
    return mutations.where(ok).select(*CELL_COLUMNS)


def valid_row_deletes(mutations: DataFrame, families: list[Family]) -> DataFrame:
    ok = mutation_reason(families).isNull() & (F.col("op") == DELETE_ROW)
    return mutations.where(ok).select("row_key", "version")


def tombstones(row_deletes: DataFrame) -> DataFrame:
    """Per row key, the greatest version a row delete removed up to."""
    return row_deletes.groupBy("row_key").agg(F.max("version").alias("deleted_upto"))


def merge_versions(versions: DataFrame) -> DataFrame:
    """Equal versions of a cell become one version holding the greatest value."""
    return versions.groupBy(*CELL_KEY, "version").agg(F.max("value").alias("value")).select(*CELL_COLUMNS)


def apply_tombstones(versions: DataFrame, marks: DataFrame) -> DataFrame:
    """Drop every version at or below its row's tombstone.

    A left join on row_key: adaptive execution broadcasts the tombstones when
    they are small and splits a hot row key on the version side otherwise.
    """
    joined = versions.join(marks, "row_key", "left")
    keep = F.col("deleted_upto").isNull() | (F.col("version") > F.col("deleted_upto"))
    return joined.where(keep).select(*CELL_COLUMNS)


def retain(versions: DataFrame, families: list[Family]) -> DataFrame:
    """Keep each cell's ``max_versions`` newest versions, per family.

    Families that keep every version skip the window. The others share one
    window whose filter also carries the largest finite limit as a literal, so
    Spark inserts a per-partition group limit before the shuffle and a hot
    cell ships at most that many versions per partition.
    """
    limited = [f for f in families if f.max_versions < ALL_VERSIONS]
    unlimited = [f.family for f in families if f.max_versions >= ALL_VERSIONS]
    parts = []
    if limited:
        cap = max(f.max_versions for f in limited)
        limit = F.lit(None).cast("int")
        for f in limited:
            limit = F.when(F.col("family") == f.family, F.lit(f.max_versions)).otherwise(limit)
        w = Window.partitionBy(*CELL_KEY).orderBy(F.col("version").desc())
        rn = F.row_number().over(w)
        sub = versions.where(F.col("family").isin([f.family for f in limited])).withColumn("_rn", rn)
        parts.append(sub.where((F.col("_rn") <= cap) & (F.col("_rn") <= limit)).select(*CELL_COLUMNS))
    if unlimited:
        parts.append(versions.where(F.col("family").isin(unlimited)).select(*CELL_COLUMNS))
    if not parts:
        return versions.where(F.lit(False)).select(*CELL_COLUMNS)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def apply_mutations(mutations: DataFrame, families: list[Family], stored: DataFrame | None = None,
                    marks: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply a mutation log to stored versions; returns (stored versions, tombstones).

    ``stored`` and ``marks`` are the table's current versions and row
    tombstones (none for an empty table). The result does not depend on the
    order of the log: deletes apply by version, not by position.
    """
    versions = valid_puts(mutations, families)
    new_marks = tombstones(valid_row_deletes(mutations, families))
    if stored is not None:
        versions = stored.select(*CELL_COLUMNS).unionByName(versions)
    if marks is not None:
        new_marks = new_marks.unionByName(marks.select("row_key", "deleted_upto"))
    return settle(versions, new_marks, families)


def settle(versions: DataFrame, marks: DataFrame, families: list[Family]) -> tuple[DataFrame, DataFrame]:
    """Merge versions and tombstones from several sources into those that are in force.

    Settling parts first and their union afterwards gives the same result: a
    version that a part drops is older than a tombstone or than the versions that stay.
    """
    marks = tombstones(marks.withColumnRenamed("deleted_upto", "version"))
    return retain(apply_tombstones(merge_versions(versions), marks), families), marks


def scan(stored: DataFrame) -> DataFrame:
    """Newest version of every cell (a struct max, which combines map-side)."""
    newest = stored.groupBy(*CELL_KEY).agg(F.max(F.struct("version", "value")).alias("n"))
    return newest.select(*CELL_KEY, F.col("n.value").alias("value"), F.col("n.version").alias("version"))


def sorted_scan(stored: DataFrame) -> DataFrame:
    """``scan`` ordered by row key, family and qualifier (UTF-8 byte order)."""
    return scan(stored).orderBy(*CELL_KEY)


def _key_filter(df: DataFrame, keys, keep: bool) -> DataFrame:
    if isinstance(keys, DataFrame):
        k = keys.select(F.col(keys.columns[0]).alias("row_key")).distinct()
        return df.join(k, "row_key", "left_semi" if keep else "left_anti")
    wanted = sorted(set(keys))
    cond = F.col("row_key").isin(wanted) if wanted else F.lit(False)
    return df.where(cond if keep else ~cond)


def get(stored: DataFrame, keys) -> DataFrame:
    """Newest cells of the given row keys (a list, or a DataFrame whose first column holds keys)."""
    return scan(_key_filter(stored, keys, keep=True))


def get_range(stored: DataFrame, start: str | None = None, stop: str | None = None) -> DataFrame:
    """Newest cells of the rows whose key lies in ``[start, stop)`` (byte order); None leaves a side open.

    The bounds are plain comparisons, so on a stored table they reach the
    Parquet scan, whose files are sorted by row key.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("row_key") >= start)
    if stop is not None:
        cond = cond & (F.col("row_key") < stop)
    return scan(stored.where(cond))


def delete_rows(stored: DataFrame, keys) -> DataFrame:
    """Every version of every cell of the given row keys removed; nothing else changes."""
    return _key_filter(stored, keys, keep=False)


def drop_family(stored: DataFrame, family: str) -> DataFrame:
    return stored.where(F.col("family") != family)


def logical_rows(scanned: DataFrame, family_names: list[str]) -> DataFrame:
    """One row per row key with a qualifier -> value map per family (empty when it has no cells)."""
    aggs = [
        F.map_from_entries(F.collect_list(F.when(F.col("family") == f, F.struct("qualifier", "value")))).alias(f)
        for f in family_names
    ]
    return scanned.groupBy("row_key").agg(*aggs)


# Labels of a printed cell: row key, column family, column, value.
DEFAULT_LABELS = ("行键: ", "列簇: ", "列: ", "值: ")


def format_cells(scanned: DataFrame, labels: tuple[str, str, str, str] = DEFAULT_LABELS) -> DataFrame:
    """One labelled, tab-separated line per cell, values written as they are."""
    l1, l2, l3, l4 = labels
    line = F.concat(F.lit(l1), F.col("row_key"), F.lit("\t" + l2), F.col("family"), F.lit("\t" + l3),
                    F.col("qualifier"), F.lit("\t" + l4), F.col("value"))
    return scanned.select("row_key", "family", "qualifier", line.alias("line"))


def wide_to_puts(wide: DataFrame, key_col: str, family: str, version: int, columns: list[str]) -> DataFrame:
    """Puts of one cell per non-NULL column of each wide row; the key is written as text."""
    text = wide.where(F.col(key_col).isNotNull()).select(
        F.col(key_col).cast("string").alias("row_key"), *[F.col(c).cast("string").alias(c) for c in columns])
    long = text.unpivot("row_key", columns, "qualifier", "value").where(F.col("value").isNotNull())
    return long.select("row_key", F.lit(family).alias("family"), "qualifier", "value",
                       F.lit(version).cast("bigint").alias("version"))


def family_stats(stored: DataFrame, families: list[Family]) -> DataFrame:
    """Per declared family: rows holding a cell, cells, stored versions and UTF-8 bytes of stored values.

    A declared family without cells has zeros. Row and cell counts are
    distinct counts over the family's versions (two-level aggregation, so a hot
    row is pre-aggregated before it is shuffled).
    """
    spark = stored.sparkSession
    per = stored.groupBy("family").agg(
        F.count_distinct("row_key").alias("rows"),
        F.count_distinct("row_key", "qualifier").alias("cells"),
        F.count(F.lit(1)).alias("versions"),
        F.sum(F.octet_length("value")).cast("bigint").alias("value_bytes"),
    )
    declared = spark.createDataFrame([(f.family, f.max_versions) for f in families],
                                     "family string, max_versions int")
    out = declared.join(per, "family", "left")
    return out.select("family", "max_versions", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                                  for c in ("rows", "cells", "versions", "value_bytes")])


def changes_between(mutations: DataFrame, families: list[Family], from_time: int, to_time: int) -> DataFrame:
    """Cells whose newest value differs between the tables of two points in time (epoch milliseconds).

    The table at a time comes from the mutations with versions up to it. One
    aggregation over the puts and one over the row deletes give both states, and
    deletes apply to aggregated cells, so a busy row key is joined once per cell.
    """
    kept = [f for f in families if f.max_versions > 0]
    times = {"old": from_time, "new": to_time}
    puts = valid_puts(mutations, kept).where(F.col("version") <= max(from_time, to_time))
    newest = puts.groupBy(*CELL_KEY).agg(*[
        F.max(F.when(F.col("version") <= t, F.struct("version", "value"))).alias(name) for name, t in times.items()])
    deleted = valid_row_deletes(mutations, families).groupBy("row_key").agg(*[
        F.max(F.when(F.col("version") <= t, F.col("version"))).alias(f"{name}_deleted") for name, t in times.items()])
    alive = {name: F.when(F.col(f"{name}_deleted").isNull() | (F.col(f"{name}.version") > F.col(f"{name}_deleted")),
                          F.col(f"{name}.value")) for name in times}
    states = newest.join(deleted, "row_key", "left").select(*CELL_KEY, alive["old"].alias("old_value"), alive["new"].alias("new_value"))
    change = F.when(F.col("old_value").isNull(), "added").when(F.col("new_value").isNull(), "removed").otherwise("changed")
    return states.where(~F.col("old_value").eqNullSafe(F.col("new_value"))).select(*CELL_KEY, change.alias("change"), "old_value", "new_value")


def class_scores(scanned: DataFrame) -> DataFrame:
    """Per school class and subject: students with a score, their mean, the highest score and who has it.

    ``scanned`` holds the newest cells. A row key's class is its cell info:class;
    row keys without one are left out, and so are scores that aren't integers. Equal
    highest scores go to the smallest row key.
    """
    classes = scanned.where("family = 'info' AND qualifier = 'class'").select("row_key", F.col("value").alias("class"))
    scores = scanned.where("family = 'score'").select(
        "row_key", F.col("qualifier").alias("subject"), lenient_int("value", "int").alias("score")).where("score IS NOT NULL")
    best = F.min(F.struct((-F.col("score").cast("bigint")).alias("below"), "row_key"))
    report = scores.join(classes, "row_key").groupBy("class", "subject").agg(
        F.count(F.lit(1)).alias("students"), F.avg("score").alias("avg_score"), F.max("score").alias("top_score"), best.alias("best"))
    return report.select("class", "subject", "students", "avg_score", "top_score", F.col("best.row_key").alias("top_student"))



MS_PER_HOUR = 3_600_000


def _next_row_delete(puts: DataFrame, row_deletes: DataFrame) -> DataFrame:
    """Add ``deleted_at`` to every put: the first delete of its row at or after its version, NULL without one.

    It is looked for within the put's hour first, then in the hours after it, so
    that a busy row is spread over as many tasks as it has hours.
    """
    hour = F.floor(F.col("version") / MS_PER_HOUR).alias("hour")
    deletes = row_deletes.distinct().select("row_key", hour, "version", F.col("version").alias("delete"))
    events = puts.select("*", hour).unionByName(deletes, allowMissingColumns=True)
    later = Window.partitionBy("row_key", "hour").orderBy(F.col("version").desc()).rangeBetween(Window.unboundedPreceding, 0)
    in_hour = events.withColumn("in_hour", F.min("delete").over(later)).where("delete IS NULL")
    hours_after = Window.partitionBy("row_key").orderBy(F.col("hour").desc()).rowsBetween(Window.unboundedPreceding, -1)
    hours = events.groupBy("row_key", "hour").agg(F.min("delete").alias("first")).select(
        "row_key", "hour", F.min("first").over(hours_after).alias("after"))
    return in_hour.join(hours, ["row_key", "hour"]).select(*puts.columns, F.coalesce("in_hour", "after").alias("deleted_at"))


def history(mutations: DataFrame, families: list[Family]) -> DataFrame:
    """Every value that each cell has shown, with the first millisecond it stood and the first one it no longer did.

    ``valid_to`` is NULL for values that still stand. A newer version with the
    same value continues a period; a row delete ends it. The order of the log doesn't
    matter. The versions of one cell are put in order by one task, which spills to disk if they are many.
    """
    kept = [f for f in families if f.max_versions > 0]
    puts = _next_row_delete(merge_versions(valid_puts(mutations, kept)), valid_row_deletes(mutations, families))
    cell = Window.partitionBy(*CELL_KEY).orderBy("version")
    shown = puts.withColumn("until", F.least(F.lead("version").over(cell), F.col("deleted_at"))).where(
        F.col("until").isNull() | (F.col("until") > F.col("version")))
    continues = (F.lag("until").over(cell) == F.col("version")) & (F.lag("value").over(cell) == F.col("value"))
    periods = shown.withColumn("continues", F.coalesce(continues, F.lit(False))).withColumn(
        "valid_from", F.max(F.when(~F.col("continues"), F.col("version"))).over(cell.rowsBetween(Window.unboundedPreceding, 0)))
    return periods.groupBy(*CELL_KEY, "valid_from").agg(
        F.max("value").alias("value"), F.max(F.struct("version", "until")).alias("last")).select(
        *CELL_KEY, "value", "valid_from", F.col("last.until").alias("valid_to"))
