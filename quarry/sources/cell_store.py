"""Cell tables in the Spark catalog, stored as the changes made to them.

A cell table is an entry of the catalog whose properties hold its folder, its
declared families (name, versions kept, compression codec) and the number of its newest
change, so adding or changing a family changes metadata only. ``cells`` reads it.
Change ``n`` writes no more than it brings:

* cell versions to ``<root>/cells/change=n/family=<f>/``, each family with its codec, sorted by row key,
* row deletes by version (tombstones) to ``<root>/tombstones/change=n``,
* row keys removed outright to ``<root>/removed/change=n``.

Reading merges the changes and keeps each family's newest versions, so a lower
``max_versions`` holds for all rows at once. Every ``COMPACT_EVERY`` changes the
merged table is written as a change of its own, and reading starts from that one.
Writing a change again replaces it, so a retried step is harmless.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.cells import CELL_COLUMNS, CELL_SCHEMA, TOMBSTONE_SCHEMA, Family, settle
from quarry.sources import versioned

PROP_FAMILIES = "quarry.cells.families"
PROP_ROOT = "quarry.cells.root"
PROP_CHANGE = "quarry.cells.change"
PROP_BASE = "quarry.cells.base"
PROP_SETTLED = "quarry.cells.settled"

CODECS = {"SNAPPY": "snappy", "GZ": "gzip", "GZIP": "gzip", "NONE": "none", "LZ4": "lz4", "ZSTD": "zstd"}
#: Changes between two merged ones.
COMPACT_EVERY = 50

# Roots of tables created by this process; only those may have their files removed on drop.
_created_roots: set[str] = set()


class TableMissing(Exception):
    pass


class FamilyError(Exception):
    pass


def _props(spark: SparkSession, name: str) -> dict[str, str]:
    if not spark.catalog.tableExists(name):
        raise TableMissing(f"cell table {name} does not exist")
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}


def _set_props(spark: SparkSession, name: str, props: dict[str, str]) -> None:
    pairs = ", ".join(f"'{k}' = '{v}'" for k, v in props.items())
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({pairs})")


def _stored_families(props: dict[str, str]) -> list[dict]:
    """Family settings; ``since`` is the first change whose cells belong to the family."""
    return json.loads(props[PROP_FAMILIES])


def _as_family(f: dict) -> Family:
    return Family(f["family"], int(f["max_versions"]), f["compression"])


def families(spark: SparkSession, name: str) -> list[Family]:
    return [_as_family(f) for f in _stored_families(_props(spark, name))]


def families_frame(spark: SparkSession, fams: list[Family]) -> DataFrame:
    return spark.createDataFrame([(f.family, f.max_versions, f.compression) for f in fams],
                                 "family string, max_versions int, compression string")


def _set_families(spark: SparkSession, name: str, fams: list[dict], **more: str) -> list[Family]:
    _set_props(spark, name, {PROP_FAMILIES: json.dumps(fams).replace("\\", "\\\\").replace("'", "\\'"), **more})
    return [_as_family(f) for f in fams]


def current_change(spark: SparkSession, name: str) -> int:
    return int(_props(spark, name)[PROP_CHANGE])


def root(spark: SparkSession, name: str) -> str:
    return _props(spark, name)[PROP_ROOT]


def create_table(spark: SparkSession, name: str, fams: list[Family], location_root: str) -> None:
    """Create an empty cell table with the given families, dropping any table of that name first."""
    if "." in name:
        db = name.rsplit(".", 1)[0]
        if not spark.catalog.databaseExists(db):
            spark.sql(f"CREATE DATABASE {db} LOCATION '{location_root.rstrip('/')}_db'")
    if spark.catalog.tableExists(name):
        drop_table(spark, name)
    if len({f.family for f in fams}) != len(fams):
        raise FamilyError("family declared twice")
    spark.sql(
        f"CREATE TABLE {name} (row_key STRING, qualifier STRING, value STRING, version BIGINT, change INT, family STRING) "
        f"USING parquet PARTITIONED BY (change, family) LOCATION '{location_root}/cells' "
        f"TBLPROPERTIES ('{PROP_ROOT}' = '{location_root}', '{PROP_CHANGE}' = '0', '{PROP_BASE}' = '0', '{PROP_SETTLED}' = 'true')"
    )
    _set_families(spark, name, [f.__dict__ | {"since": 0} for f in fams])
    _created_roots.add(location_root)


def _stored_rows(spark: SparkSession, props: dict[str, str]) -> DataFrame:
    path, schema = f"{props[PROP_ROOT]}/cells", f"{CELL_SCHEMA}, change int"
    return spark.read.schema(schema).parquet(path) if versioned.exists(spark, path) else spark.createDataFrame([], schema)


def _side_rows(spark: SparkSession, props: dict[str, str], kind: str, schema: str) -> DataFrame:
    """Tombstones or removed keys of the changes that count, with the number of their change."""
    path, schema = f"{props[PROP_ROOT]}/{kind}", f"{schema}, change int"
    if not versioned.exists(spark, path):
        return spark.createDataFrame([], schema)
    change = F.col("change")
    return spark.read.schema(schema).parquet(path).where((change >= int(props[PROP_BASE])) & (change <= int(props[PROP_CHANGE])))


def _not_removed(rows: DataFrame, removed: DataFrame) -> DataFrame:
    """Leave out what was written before its row key was last removed."""
    last = removed.groupBy("row_key").agg(F.max("change").alias("removed_at"))
    return rows.join(last, "row_key", "left").where("removed_at IS NULL OR change > removed_at")


def _state(spark: SparkSession, name: str) -> tuple[DataFrame, DataFrame]:
    """Stored versions and row tombstones in force."""
    props = _props(spark, name)
    fams = _stored_families(props)
    change = F.col("change")
    own = F.lit(False)
    for f in fams:
        own = own | ((F.col("family") == f["family"]) & (change >= f["since"]))
    stored = _stored_rows(spark, props).where((change >= int(props[PROP_BASE])) & (change <= int(props[PROP_CHANGE])) & own)
    marks = _side_rows(spark, props, "tombstones", TOMBSTONE_SCHEMA)
    if props[PROP_SETTLED] == "true":  # one change, written with the current settings
        return stored.select(*CELL_COLUMNS), marks.drop("change")
    removed = _side_rows(spark, props, "removed", "row_key string")
    return settle(_not_removed(stored, removed).select(*CELL_COLUMNS),
                  _not_removed(marks, removed).select("row_key", "deleted_upto"), [_as_family(f) for f in fams])


def cells(spark: SparkSession, name: str) -> DataFrame:
    """All stored versions of the table."""
    return _state(spark, name)[0]


def tombstones(spark: SparkSession, name: str) -> DataFrame:
    """Row deletes still in force."""
    return _state(spark, name)[1]


def _write_change(spark: SparkSession, name: str, n: int, new_cells: DataFrame, marks: DataFrame) -> None:
    base, fams = root(spark, name), families(spark, name)
    for codec in sorted({CODECS.get(f.compression.upper(), "snappy") for f in fams}):
        own = [f.family for f in fams if CODECS.get(f.compression.upper(), "snappy") == codec]
        part = new_cells.where(F.col("family").isin(own)).select("row_key", "qualifier", "value", "version", "family")
        (part.sortWithinPartitions("family", "row_key", "qualifier", F.col("version").desc())
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", codec)
         .partitionBy("family").parquet(f"{base}/cells/change={n}"))
    marks.select("row_key", "deleted_upto").write.mode("overwrite").parquet(f"{base}/tombstones/change={n}")


def commit(spark: SparkSession, name: str, new_cells: DataFrame, marks: DataFrame) -> int:
    """Add versions and row tombstones to the table as its next change; returns the change's number."""
    props = _props(spark, name)
    n = int(props[PROP_CHANGE]) + 1
    _write_change(spark, name, n, new_cells, marks)
    _set_props(spark, name, {PROP_CHANGE: str(n), PROP_SETTLED: "true" if n == 1 else "false"})
    _compact_if_due(spark, name)
    return n


def compact(spark: SparkSession, name: str) -> None:
    """Write the merged table as a change of its own and let reading start there."""
    n = current_change(spark, name) + 1
    _write_change(spark, name, n, *_state(spark, name))
    _set_props(spark, name, {PROP_CHANGE: str(n), PROP_BASE: str(n), PROP_SETTLED: "true"})


def _compact_if_due(spark: SparkSession, name: str) -> None:
    props = _props(spark, name)
    if int(props[PROP_CHANGE]) - int(props[PROP_BASE]) >= COMPACT_EVERY:
        compact(spark, name)


def add_family(spark: SparkSession, name: str, family: Family) -> list[Family]:
    """Declare another family; metadata only. A missing table or a declared family fails."""
    props = _props(spark, name)
    fams = _stored_families(props)
    if any(f["family"] == family.family for f in fams):
        raise FamilyError(f"family {family.family} is already declared")
    return _set_families(spark, name, fams + [family.__dict__ | {"since": int(props[PROP_CHANGE]) + 1}])


def _declared(props: dict[str, str], family: str) -> list[dict]:
    fams = _stored_families(props)
    if not any(f["family"] == family for f in fams):
        raise FamilyError(f"family {family} is not declared")
    return fams


def set_max_versions(spark: SparkSession, name: str, family: str, max_versions: int) -> list[Family]:
    """Change how many versions one family keeps, in all rows at once; a missing table or family fails.

    A higher limit brings back no version that a loaded change or a compaction left out.
    """
    props = _props(spark, name)
    fams = [f | {"max_versions": max_versions} if f["family"] == family else f for f in _declared(props, family)]
    return _set_families(spark, name, fams, **{PROP_SETTLED: "true" if props[PROP_CHANGE] == "0" else "false"})


def drop_family(spark: SparkSession, name: str, family: str) -> list[Family]:
    """Undeclare a family and forget its cells; no file changes. An undeclared family fails."""
    return _set_families(spark, name, [f for f in _declared(_props(spark, name), family) if f["family"] != family])


def delete_rows(spark: SparkSession, name: str, keys) -> None:
    """Remove all cells of the given row keys (a list, or a DataFrame whose first column holds them).

    Only the keys are written. No tombstone of these rows stays, so later puts are stored.
    """
    if not isinstance(keys, DataFrame):
        keys = spark.createDataFrame([(k,) for k in sorted(set(keys))], "row_key string")
    n = current_change(spark, name) + 1
    keys.select(F.col(keys.columns[0]).alias("row_key")).distinct().write.mode("overwrite").parquet(
        f"{root(spark, name)}/removed/change={n}")
    _set_props(spark, name, {PROP_CHANGE: str(n), PROP_SETTLED: "false"})
    _compact_if_due(spark, name)


def drop_table(spark: SparkSession, name: str) -> None:
    """Remove the table; a missing table fails.

    Cell files are removed with it if this process created the table. Those of other
    tables stay where the table's properties say, for their owner to remove.
    """
    location_root = _props(spark, name).get(PROP_ROOT)
    spark.sql(f"DROP TABLE {name}")
    if location_root in _created_roots:
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(location_root)
        p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
        _created_roots.discard(location_root)
