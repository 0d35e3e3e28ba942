"""Catalog tables backed by versioned Parquet folders.

A replace never rewrites data in place.  The new rows are written to a fresh
folder and defined as a table of their own, a version.  The name that readers
use is a view on the current version, and one catalog call points it at the new
one.  Whenever a load fails or its process dies, the name therefore shows the
complete old rows or the complete new ones.  The version before the current one
keeps its definition for readers that are still planning; old folders are left
for an operator to expire.

Table names may carry a database (``db.table``); hyphens and upper case are
mapped to the catalog form (``green_tripdata_2024-11`` becomes
``green_tripdata_2024_11``).
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.session import catalog_name, output_root, unique_suffix

log = logging.getLogger(__name__)

VERSION_MARK = "__v_"


def table_root(spark: SparkSession) -> str:
    return f"{output_root(spark)}/tables"


def _split(name: str) -> tuple[str | None, str]:
    parts = catalog_name(name).split(".")
    return (parts[0], parts[1]) if len(parts) == 2 else (None, parts[0])


def qualified(name: str) -> str:
    db, table = _split(name)
    return f"`{db}`.`{table}`" if db else f"`{table}`"


def _column_ddl(schema: T.StructType) -> str:
    return ", ".join(f"{_quoted(f.name)} {f.dataType.simpleString()}" for f in schema.fields)


def _quoted(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def version_folder(spark: SparkSession, name: str, root: str | None = None) -> str:
    db, table = _split(name)
    base = root or table_root(spark)
    return f"{base}/{db or 'default'}/{table}/v_{unique_suffix()}"


def current_version(spark: SparkSession, name: str) -> str | None:
    """The table that holds the rows of `name`: the version its view shows, or a plain table itself; None if there is neither."""
    target = qualified(name)
    if not spark.catalog.tableExists(target):
        return None
    text = spark.sql(f"DESCRIBE TABLE EXTENDED {target}").where("col_name = 'View Text'").first()
    return text.data_type.rsplit(" FROM ", 1)[1] if text else target


def point_table(spark: SparkSession, name: str, location: str, schema: T.StructType,
                partition_by: tuple[str, ...] = (), partitions: Sequence[dict[str, str]] | None = None) -> None:
    """Let `name` show the Parquet files at `location`, whatever it showed before.

    With `partitions`, the name shows only these, without the columns that tell
    them apart; what else lies at `location` stays unseen.
    A table of that name that was not made here gives way to the view: it is
    renamed first, and gets its name back if the view cannot be created.
    """
    target, fresh = qualified(name), qualified(f"{name}{VERSION_MARK}{unique_suffix()}")
    partitioned = f" PARTITIONED BY ({', '.join(map(_quoted, partition_by))})" if partition_by else ""
    spark.sql(f"CREATE TABLE {fresh} ({_column_ddl(schema)}) USING parquet{partitioned} LOCATION '{location}'")
    if partitions:
        values = (", ".join(f"{_quoted(k)} = '{v}'" for k, v in p.items()) for p in partitions)
        spark.sql(f"ALTER TABLE {fresh} ADD {' '.join(f'PARTITION ({v})' for v in values)}")
    elif partition_by and partitions is None:
        spark.sql(f"ALTER TABLE {fresh} RECOVER PARTITIONS")
    shown = "*" if partitions is None else ", ".join(_quoted(c) for c in schema.names if c not in partition_by)
    query = f"SELECT {shown} FROM {fresh}"
    before = current_version(spark, name)
    if before == target:
        before = qualified(f"{name}{VERSION_MARK}0")
        spark.sql(f"ALTER TABLE {target} RENAME TO {before}")
        try:
            spark.sql(f"CREATE VIEW {target} AS {query}")
        except Exception:
            spark.sql(f"ALTER TABLE {before} RENAME TO {target}")
            raise
    else:
        spark.sql(f"{'ALTER' if before else 'CREATE'} VIEW {target} AS {query}")
    _forget_versions(spark, name, before, fresh)


def _forget_versions(spark: SparkSession, name: str, before: str | None, current: str) -> None:
    """Drop the definitions of versions older than `before`.  No files are touched."""
    db, table = _split(name)
    mark = f"{table}{VERSION_MARK}"
    names = spark.sql(f"SHOW TABLES{f' IN `{db}`' if db else ''} LIKE '{mark}*'").collect()
    for row in names:
        version = f"`{db}`.`{row.tableName}`" if db else f"`{row.tableName}`"
        if before and row.tableName.startswith(mark) and version < before and version != current:
            spark.sql(f"DROP TABLE IF EXISTS {version}")


def replace_table(spark: SparkSession, df: DataFrame, name: str, root: str | None = None,
                  partition_by: tuple[str, ...] = ()) -> int:
    """Replace a table's schema and rows with `df`'s; return the rows written.

    If the write fails (for example on an unparseable cell), the name keeps
    showing its previous columns and rows.
    """
    location = version_folder(spark, name, root)
    observed = Observation(f"replace_{unique_suffix()}")
    writer = df.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(location)
    data_columns = [c for c in df.columns if c not in partition_by]
    schema = T.StructType([df.schema[c] for c in (*data_columns, *partition_by)])
    point_table(spark, name, location, schema, tuple(partition_by))
    return int(observed.get["rows"])


def create_empty_table(spark: SparkSession, df: DataFrame, name: str, root: str | None = None) -> str:
    """Create or recreate `name` with `df`'s columns and no rows; return its CREATE TABLE text."""
    replace_table(spark, df.limit(0), name, root)
    version = current_version(spark, name)
    return spark.sql(f"SHOW CREATE TABLE {version}").first()[0].replace(version.replace("`", ""), qualified(name).replace("`", ""), 1)


# Widenings an append accepts without looking at values, by the types' SQL names.
_INTEGRAL = ("tinyint", "smallint", "int", "bigint")
_FRACTIONAL = ("float", "double")
_SAFE_WIDENING = {(a, b) for i, a in enumerate(_INTEGRAL) for b in (*_INTEGRAL[i + 1 :], "double") if a != "bigint"} | {
    ("float", "double"), ("date", "timestamp_ntz")}
_BY_VALUE = {("bigint", "double")} | {(a, b) for a in _FRACTIONAL for b in _INTEGRAL}


def align_to_schema(df: DataFrame, target: T.StructType) -> DataFrame:
    """Project `df` onto `target` by column name.

    Columns the target lacks are rejected; target columns `df` lacks are
    filled with null.  A number bound for a column that cannot hold all numbers
    of its type must come through unchanged (2.0 fits a long column, 2.7 does
    not, nor does 2**53 + 1 fit a double one), else the job fails when it
    reaches that row, so an append adds nothing.  Other type changes must be
    safe widenings.
    """
    source = {f.name: f.dataType for f in df.schema.fields}
    unknown = [c for c in source if c not in target.fieldNames()]
    if unknown:
        raise ValueError(f"columns not in the target table: {unknown}")
    projected = []
    for field in target.fields:
        want = field.dataType
        if field.name not in source:
            projected.append(F.lit(None).cast(want).alias(field.name))
            continue
        have = source[field.name]
        column = F.col(field.name)
        pair = (have.simpleString(), want.simpleString())
        if have == want or isinstance(have, T.NullType) or pair in _SAFE_WIDENING:
            projected.append(column.cast(want).alias(field.name))
        elif pair in _BY_VALUE:
            message = F.concat(F.lit(f"value of {field.name} would narrow to {pair[1]}: "), column.cast("string"))
            new = column.try_cast(want)
            same = (new.cast(have) == column) & (column < 2.0**63) if pair[0] in _FRACTIONAL else new.cast("decimal(38,0)") == column.cast("decimal(38,0)")
            projected.append(F.when(column.isNull() | F.coalesce(same, F.lit(False)), new).otherwise(F.raise_error(message)).alias(field.name))
        else:
            raise ValueError(f"cannot append {pair[0]} to {pair[1]} column {field.name}")
    return df.select(*projected)


def append_to_table(spark: SparkSession, df: DataFrame, name: str) -> int:
    """Append `df` to an existing table by column name, without deduplication; return rows added."""
    target = current_version(spark, name) or qualified(name)
    aligned = align_to_schema(df, spark.table(target).schema)
    observed = Observation(f"append_{unique_suffix()}")
    aligned.observe(observed, F.count(F.lit(1)).alias("rows")).write.insertInto(target)
    return int(observed.get["rows"])


def create_insert_select(spark: SparkSession, zones: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Create a table (id int, name varchar(50)), insert every zone as (LocationID, Zone), read it back.

    A Zone longer than 50 characters (trailing blanks count) or an ID outside
    the int range refuses the insert as a whole, and the table stays empty.
    Any other failure is raised.
    """
    target = qualified(name)
    create_table = f"CREATE TABLE {target} (id INT, name VARCHAR(50)) USING parquet LOCATION '{version_folder(spark, name, root)}'"
    kind = "TABLE" if current_version(spark, name) in (None, target) else "VIEW"
    spark.sql(f"DROP {kind} IF EXISTS {target}")
    spark.sql(create_table)
    unfit = zones.where((F.length("Zone") > 50) | (F.col("LocationID").isNotNull() & F.col("LocationID").try_cast("int").isNull()))
    if unfit.isEmpty():
        zones.select(F.col("LocationID").cast("int").alias("id"), F.col("Zone").alias("name")).write.insertInto(target)
    else:
        log.warning("nothing inserted into %s: a zone does not fit its columns", target)
    return spark.sql(f"SELECT * FROM {target}")
