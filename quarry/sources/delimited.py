"""'::'-delimited text tables read leniently into declared types.

This is the text-table rule: split at each '::' from the left; missing fields
are NULL and fields past the declared ones are ignored; '\\N' is NULL; a numeric
field that is not an optional sign and ASCII digits within its type is NULL;
CHAR(n)/VARCHAR(n) text is cut to its first n characters. No row is rejected.

The parsers are column expressions over a raw ``line`` column.
``register_text_tables`` declares external tables over text folders where they lie.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numbers import lenient_int

DELIMITER = "::"
NULL_TEXT = "\\N"


@dataclass(frozen=True)
class Field:
    name: str
    sql_type: str  # tinyint, int, bigint or string
    max_chars: int | None = None
    comment: str = ""
    declared: str = ""  # the type in a table declaration, if it is another

    @property
    def table_type(self) -> str:
        return self.declared or self.sql_type


USER_FIELDS = (
    Field("user_id", "bigint", comment="用户 id"),
    Field("sex", "string", 1, "性别", "char(1)"),
    Field("age", "tinyint", comment="年龄"),
    Field("occupation", "tinyint", comment="职业"),
    Field("zipcode", "string", 5, "邮编", "char(5)"),
)
MOVIE_FIELDS = (
    Field("movie_id", "int", comment="电影 ID"),
    Field("movie_name", "string", 1024, "电影名", "varchar(1024)"),
    Field("movie_type", "string", comment="电影类型"),
)
RATING_FIELDS = (
    Field("user_id", "bigint", comment="用户 ID"),
    Field("movie_id", "int", comment="电影 ID"),
    Field("rate", "tinyint", comment="评分"),
    Field("times", "int", comment="评分时间"),
)


def _field_value(parts: Column, i: int, f: Field) -> Column:
    raw = F.get(parts, i)
    if f.sql_type == "string":
        text = raw if f.max_chars is None else F.substring(raw, 1, f.max_chars)
        return F.when(raw != NULL_TEXT, text)
    return lenient_int(raw, f.sql_type)


def parse_delimited(lines: DataFrame, fields: tuple[Field, ...], line_col: str = "line",
                    keep_line: bool = False) -> DataFrame:
    """Typed columns from '::'-delimited lines, one output row per input row."""
    parts = F.split(F.col(line_col), DELIMITER, -1)
    cols = [_field_value(parts, i, f).alias(f.name) for i, f in enumerate(fields)]
    if keep_line:
        cols.append(F.col(line_col))
    return lines.select(*cols)


def users(lines: DataFrame, **kw) -> DataFrame:
    return parse_delimited(lines, USER_FIELDS, **kw)


def movies(lines: DataFrame, **kw) -> DataFrame:
    return parse_delimited(lines, MOVIE_FIELDS, **kw)


def ratings(lines: DataFrame, **kw) -> DataFrame:
    return parse_delimited(lines, RATING_FIELDS, **kw)


TABLE_FIELDS = {"t_user": USER_FIELDS, "t_movie": MOVIE_FIELDS, "t_rating": RATING_FIELDS}


def register_text_tables(spark: SparkSession, database: str, locations: dict[str, str]) -> None:
    """Declare folders of '::'-delimited text as typed, commented external tables, by table name.

    The files stay where they are, also when a table is dropped. A table of the
    same name is replaced. Spark reads a missing, unreadable or empty field as NULL;
    unlike the parsers above, it pads short CHAR text with spaces and doesn't cut long text.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, location in locations.items():
        columns = ", ".join(f"`{f.name}` {f.table_type} COMMENT '{f.comment}'" for f in TABLE_FIELDS[name])
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
        spark.sql(f"CREATE TABLE `{database}`.`{name}` ({columns}) USING csv OPTIONS "
                  f"(sep '{DELIMITER}', quote '', escape '', nullValue '\\\\N', lineSep '\n') LOCATION '{location}'")


def declared_columns(spark: SparkSession, database: str, tables: list[str]) -> DataFrame:
    """What the catalog holds of the tables' columns: one row per column, positions counted from 1."""
    rows = [(name, i, c["col_name"], c["data_type"], c["comment"])
            for name in tables for i, c in enumerate(spark.sql(f"DESCRIBE TABLE `{database}`.`{name}`").collect(), 1)]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string, comment string")
