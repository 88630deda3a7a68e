"""Cell table jobs: each reads the ``cell_mutations`` log and the declared ``cell_families`` of an input folder.

Every job creates its own catalog table (replacing one of the same name) in
a fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import cells as C
from quarry.session import read_table, work_dir
from quarry.sources import cell_store as store
from quarry.sources import delimited, sinks

log = logging.getLogger(__name__)

DATABASE = "quarry_cells"


def declared_families(spark: SparkSession, input_dir: str) -> list[C.Family]:
    return C.family_settings(read_table(spark, input_dir, "cell_families"))


def mutations(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "cell_mutations")


def new_table(spark: SparkSession, job: str, fams: list[C.Family]) -> str:
    name = f"{DATABASE}.{job}"
    store.create_table(spark, name, fams, work_dir(spark, job))
    return name


def load_log(spark: SparkSession, name: str, log_df: DataFrame, quarantine: str | None = None) -> int:
    """Apply a mutation log to the table as its next change; rejected mutations go to ``quarantine``.

    Only what the log brings is written; reading merges it with the earlier changes.
    """
    fams = store.families(spark, name)
    if quarantine:
        sinks.write_table(C.invalid_mutations(log_df, fams), quarantine)
    return store.commit(spark, name, *C.apply_mutations(log_df, fams))


def cells_apply_mutations(spark: SparkSession, input_dir: str) -> DataFrame:
    name = new_table(spark, "cells_apply_mutations", declared_families(spark, input_dir))
    load_log(spark, name, mutations(spark, input_dir), quarantine=work_dir(spark, "cells_quarantine"))
    return store.cells(spark, name)


def cells_invalid_mutations(spark: SparkSession, input_dir: str) -> DataFrame:
    out = work_dir(spark, "cells_invalid_mutations")
    sinks.write_table(C.invalid_mutations(mutations(spark, input_dir), declared_families(spark, input_dir)), out)
    return spark.read.parquet(out)


def cells_create_table(spark: SparkSession, input_dir: str) -> DataFrame:
    name = new_table(spark, "cells_create_table", declared_families(spark, input_dir))
    return store.families_frame(spark, store.families(spark, name))


class RejectedPuts(Exception):
    pass


def put_cells(spark: SparkSession, name: str, puts: DataFrame, quarantine: str, strict: bool = False) -> DataFrame:
    """Store the valid puts, then report the rejected ones.

    Rejected puts are written to ``quarantine`` and reported as an error: raised
    when ``strict``, logged otherwise, in both cases after the valid puts are
    stored.
    """
    only_puts = puts.where(F.col("op") == C.PUT)
    load_log(spark, name, only_puts, quarantine=quarantine)
    rejected = spark.read.parquet(quarantine)
    n = rejected.count()
    if n:
        message = f"{n} puts rejected; their mutation ids and reasons are in {quarantine}"
        if strict:
            raise RejectedPuts(message)
        log.error(message)
    return store.cells(spark, name)


def cells_put(spark: SparkSession, input_dir: str) -> DataFrame:
    name = new_table(spark, "cells_put", declared_families(spark, input_dir))
    return put_cells(spark, name, mutations(spark, input_dir), work_dir(spark, "cells_put_rejected"))


# The family user records are written to: one version per cell.
USER_FAMILY = C.Family("info", 1, "SNAPPY")
USER_COLUMNS = ["sex", "age", "occupation", "zipcode"]


def cells_put_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Typed user rows written as cells of the info family, one per non-NULL column, at version 0."""
    users = delimited.users(read_table(spark, input_dir, "t_user"))
    puts = C.wide_to_puts(users, "user_id", USER_FAMILY.family, 0, USER_COLUMNS)
    log_df = puts.select(F.lit(None).cast("bigint").alias("mutation_id"), F.lit(C.PUT).alias("op"), *C.CELL_COLUMNS)
    name = new_table(spark, "cells_put_rows", [USER_FAMILY])
    load_log(spark, name, log_df)
    return store.cells(spark, name)


def applied(spark: SparkSession, input_dir: str, job: str) -> str:
    name = new_table(spark, job, declared_families(spark, input_dir))
    load_log(spark, name, mutations(spark, input_dir))
    return name


def cells_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    return C.sorted_scan(store.cells(spark, applied(spark, input_dir, "cells_scan")))


DEFAULT_GET_KEYS = ("demo_student", "no_such_row")


def cells_get(spark: SparkSession, input_dir: str, keys=DEFAULT_GET_KEYS) -> DataFrame:
    return C.get(store.cells(spark, applied(spark, input_dir, "cells_get")), list(keys))


def cells_get_range(spark: SparkSession, input_dir: str, start: str = "demo_student", stop: str = "n") -> DataFrame:
    """Newest cells of the rows with start <= row_key < stop, in key order; an empty bound leaves its side open."""
    stored = store.cells(spark, applied(spark, input_dir, "cells_get_range"))
    return C.get_range(stored, start or None, stop or None).orderBy(*C.CELL_KEY)


def cells_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    name = applied(spark, input_dir, "cells_rows")
    fams = [f.family for f in store.families(spark, name)]
    return C.logical_rows(C.scan(store.cells(spark, name)), fams)


def cells_delete_rows(spark: SparkSession, input_dir: str, keys=("demo_student",)) -> DataFrame:
    name = applied(spark, input_dir, "cells_delete_rows")
    store.delete_rows(spark, name, list(keys))
    return store.cells(spark, name)


def cells_add_family(spark: SparkSession, input_dir: str, family: str = "history",
                     max_versions: int = C.ALL_VERSIONS, compression: str = "GZ") -> DataFrame:
    name = new_table(spark, "cells_add_family", declared_families(spark, input_dir))
    fams = store.add_family(spark, name, C.Family(family, max_versions, compression))
    return store.families_frame(spark, fams)


def cells_set_max_versions(spark: SparkSession, input_dir: str, family: str = "info",
                           versions: int = C.ALL_VERSIONS) -> DataFrame:
    name = new_table(spark, "cells_set_max_versions", declared_families(spark, input_dir))
    store.set_max_versions(spark, name, family, versions)
    load_log(spark, name, mutations(spark, input_dir))
    return store.cells(spark, name).where(F.col("family") == family)


def cells_drop_family(spark: SparkSession, input_dir: str, family: str = "notes") -> DataFrame:
    name = applied(spark, input_dir, "cells_drop_family")
    store.drop_family(spark, name, family)
    return C.scan(store.cells(spark, name))


def cells_drop_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Create the table, drop it, and report each declared family with whether the table still exists."""
    name = new_table(spark, "cells_drop_table", declared_families(spark, input_dir))
    fams = store.families(spark, name)
    store.drop_table(spark, name)
    exists = spark.catalog.tableExists(name)
    return store.families_frame(spark, fams).withColumn("table_exists", F.lit(exists))


def cells_format(spark: SparkSession, input_dir: str) -> DataFrame:
    return C.format_cells(C.scan(store.cells(spark, applied(spark, input_dir, "cells_format"))))


def lifecycle(spark: SparkSession, name: str, fams: list[C.Family], log_df: DataFrame, key: str,
              result_path: str) -> DataFrame:
    """Create, load, scan, get, delete a row, scan again and drop; phases are written before the drop."""
    store.create_table(spark, name, fams, work_dir(spark, "cells_lifecycle_table"))
    load_log(spark, name, log_df)
    first = C.scan(store.cells(spark, name))
    got = C.get(store.cells(spark, name), [key])
    sinks.write_table(first.select(F.lit("scan").alias("phase"), *C.CELL_KEY, "value"), f"{result_path}/scan")
    sinks.write_table(got.select(F.lit("get").alias("phase"), *C.CELL_KEY, "value"), f"{result_path}/get")
    store.delete_rows(spark, name, [key])
    after = C.scan(store.cells(spark, name))
    sinks.write_table(after.select(F.lit("scan_after_delete").alias("phase"), *C.CELL_KEY, "value"),
                      f"{result_path}/scan_after_delete")
    store.drop_table(spark, name)
    return spark.read.parquet(f"{result_path}/scan", f"{result_path}/get", f"{result_path}/scan_after_delete")


def cells_lifecycle(spark: SparkSession, input_dir: str, key: str = "demo_student") -> DataFrame:
    return lifecycle(spark, f"{DATABASE}.cells_lifecycle", declared_families(spark, input_dir),
                     mutations(spark, input_dir), key, work_dir(spark, "cells_lifecycle"))


def cells_family_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Storage statistics per declared family after applying the log."""
    name = applied(spark, input_dir, "cells_family_stats")
    return C.family_stats(store.cells(spark, name), store.families(spark, name))


def cells_changes_between(spark: SparkSession, input_dir: str, from_time: int = 1648771200000,
                          to_time: int = 1651363200000) -> DataFrame:
    """Cells to add, change or remove in a copy made at ``from_time`` so that it equals the table at ``to_time``."""
    return C.changes_between(mutations(spark, input_dir), declared_families(spark, input_dir), from_time, to_time)


def class_score_report(spark: SparkSession, input_dir: str) -> DataFrame:
    name = applied(spark, input_dir, "class_score_report")
    return C.class_scores(C.scan(store.cells(spark, name)))


def cells_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every value that each cell has shown, and from when until when, written as a table for audits."""
    out = work_dir(spark, "cells_history")
    sinks.write_table(C.history(mutations(spark, input_dir), declared_families(spark, input_dir)), out)
    return spark.read.parquet(out)
