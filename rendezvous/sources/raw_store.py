"""Encounter tables of the catalogue: month partitions that are replaced by a switch, range scans,
properties and comments; day shards; a durable log of completed days.

A table is known by its name and has one partition for each month of start_time. Files inside a
partition are range-partitioned and sorted on start_time, so a scan of a few days touches few files.

New rows never go into files that readers see. They are written to a folder of their own, and then the
catalogue is told to look there:

1. The new partitions are written whole.
2. One table property names them, together with the months to drop. From here on the change is decided.
3. Each partition's location is switched, and the property is cleared.

A failure before step 2 changes nothing. After it, whoever reads or writes the table next finishes the
change first, so no reader of this module sees half of it. Tables are external: dropping or switching a
partition deletes no file, and old versions stay until someone removes them. A table has one writer at a
time.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import __version__, schemas
from ..functions.timeutil import as_date, in_date_range, utc_day
from ..session import work_dir

MONTH = "month"
_SWITCH = "rendezvous.switch"  # property that holds a decided change: folder, months in it, months to drop
_OURS = "rendezvous."


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_fs(spark, path)
    return bool(fs.exists(p))


def _text(value: str) -> str:
    """A SQL string literal."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def create_table(spark: SparkSession, name: str, schema: T.StructType, location: str | None = None) -> None:
    """Create an empty table partitioned by month, unless there is one of this name.

    Column comments come from the schema. Without a location, the files go to a folder with the table's
    name below that of its database.
    """
    if table_exists(spark, name):
        return
    if location is None:
        database, _, table = name.rpartition(".")
        location = f"{spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri.rstrip('/')}/{table}"
    columns = [f"`{f.name}` {f.dataType.simpleString()} COMMENT {_text(f.metadata.get('comment', ''))}" for f in schema.fields]
    spark.sql(
        f"CREATE TABLE {name} ({', '.join(columns)}, {MONTH} DATE COMMENT 'First day of the UTC month of start_time') "
        f"USING parquet PARTITIONED BY ({MONTH}) LOCATION {_text(location)}"
    )


def scratch_table(spark: SparkSession, label: str, schema: T.StructType = schemas.RAW_ENCOUNTERS) -> str:
    """A new empty table with its files in the shared work folder."""
    name = f"{label}_{uuid.uuid4().hex[:12]}"
    create_table(spark, name, schema, work_dir(spark, label))
    return name


def location(spark: SparkSession, name: str) -> str:
    """The folder of a table's files."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
    return rows[-1]["data_type"].rstrip("/")


def _properties(spark: SparkSession, name: str) -> dict[str, str]:
    return {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}


def month_of(ts_col: str = "start_time"):
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_day(ts_col), "month")


def months_in_range(start, end) -> list[dt.date]:
    s, e = as_date(start), as_date(end)
    out, m = [], dt.date(s.year, s.month, 1)
    while m <= e:
        out.append(m)
        m = dt.date(m.year + (m.month == 12), m.month % 12 + 1, 1)
    return out


def with_month(df: DataFrame) -> DataFrame:
    return df.withColumn(MONTH, month_of("start_time"))


def _clustered(df: DataFrame) -> DataFrame:
    # Range partitioning on start_time keeps each month in contiguous, sorted files
    # and lets a large month spread over many writer tasks. Sorting by (month,
    # start_time) also satisfies the writer's own sort on the partition column, so
    # files stay in start_time order.
    return df.repartitionByRange("start_time").sortWithinPartitions(MONTH, "start_time")


def finish_switch(spark: SparkSession, name: str) -> bool:
    """Complete a decided change that was interrupted; tells whether there was one. Doing it twice is harmless."""
    decided = _properties(spark, name).get(_SWITCH)
    if not decided:
        return False
    change = json.loads(decided)
    for month in change["written"]:
        place = _text(f"{change['folder']}/{MONTH}={month}")
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION ({MONTH} = DATE'{month}') LOCATION {place}")
        spark.sql(f"ALTER TABLE {name} PARTITION ({MONTH} = DATE'{month}') SET LOCATION {place}")
    for month in change["dropped"]:
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({MONTH} = DATE'{month}')")
    spark.sql(f"ALTER TABLE {name} UNSET TBLPROPERTIES IF EXISTS ({_text(_SWITCH)})")
    spark.catalog.refreshTable(name)
    return True


def _write_version(spark: SparkSession, name: str, rows: DataFrame) -> tuple[str, set[str]]:
    """Write rows, which have a month column, to a new folder of the table; return it and its months."""
    folder = f"{location(spark, name)}/versions/{uuid.uuid4().hex}"
    _clustered(rows).write.partitionBy(MONTH).parquet(folder)
    fs, path = _jvm_fs(spark, folder)
    return folder, {s.getPath().getName().removeprefix(f"{MONTH}=") for s in fs.listStatus(path) if s.isDirectory()}


def _switch(spark: SparkSession, name: str, folder: str, written: set[str], months: set[str]) -> None:
    """Let the table find these months in the folder, or nowhere if they aren't written there."""
    change = {"folder": folder, "written": sorted(written), "dropped": sorted(months - written)}
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({_text(_SWITCH)} = {_text(json.dumps(change))})")
    finish_switch(spark, name)


def _months_of(spark: SparkSession, name: str) -> set[str]:
    return {r.partition.partition("=")[2] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """All rows, with their month."""
    finish_switch(spark, name)
    return spark.table(name)


def scan_range(spark: SparkSession, name: str, start, end) -> DataFrame:
    """Rows whose start_time falls on the inclusive UTC dates; the month predicate
    prunes partitions and the time predicate is pushed into the Parquet scan."""
    months = months_in_range(start, end)
    return read_table(spark, name).where(
        F.col(MONTH).between(F.lit(months[0]), F.lit(months[-1])) & in_date_range("start_time", start, end)
    )


def scan_raw_encounters(spark: SparkSession, name: str, start, end) -> DataFrame:
    """Raw encounters of a date range (by start_time), without their ids."""
    return scan_range(spark, name, start, end).drop("encounter_id", MONTH)


def append(df: DataFrame, name: str) -> None:
    """Add encounters to their months, clustered by start_time."""
    spark = df.sparkSession
    finish_switch(spark, name)
    folder, months = _write_version(spark, name, with_month(df))
    if months & _months_of(spark, name):
        old = spark.table(name)
        added = spark.read.schema(old.schema).parquet(folder)
        rows = old.where(F.col(MONTH).isin([dt.date.fromisoformat(m) for m in months])).unionByName(added)
        folder, months = _write_version(spark, name, rows)
    _switch(spark, name, folder, months, months)


def replace_date_range(spark: SparkSession, new_rows: DataFrame, name: str, start, end) -> None:
    """Replace the rows whose start_time date lies in start..end by new_rows.

    Rows of other dates are kept. A month that is left without rows loses its partition.
    """
    months = months_in_range(start, end)
    old = read_table(spark, name).where(F.col(MONTH).isin(months))
    kept = old.where(~in_date_range("start_time", start, end))
    folder, written = _write_version(spark, name, kept.unionByName(with_month(new_rows)))
    _switch(spark, name, folder, written, {m.isoformat() for m in months})


def overwrite_table(df: DataFrame, name: str) -> None:
    """Replace a whole table (the merged encounters), months without new rows included."""
    spark = df.sparkSession
    finish_switch(spark, name)
    folder, written = _write_version(spark, name, with_month(df))
    _switch(spark, name, folder, written, _months_of(spark, name))


def set_table_metadata(
    spark: SparkSession, name: str, description: str, parameters: dict | None = None, labels: dict | None = None
) -> None:
    """Describe a table in the catalogue: its comment, and as properties the code version, the parameters
    of the run, when it ended, and key=value labels. Labels of earlier runs go."""
    new = {
        f"{_OURS}version": __version__,
        f"{_OURS}parameters": json.dumps(parameters or {}, sort_keys=True, default=str),
        f"{_OURS}recorded_at": dt.datetime.now(dt.timezone.utc).isoformat(),
    } | {f"{_OURS}label.{k}": str(v) for k, v in (labels or {}).items()}
    old = [k for k in _properties(spark, name) if k.startswith(f"{_OURS}label.") and k not in new]
    if old:
        spark.sql(f"ALTER TABLE {name} UNSET TBLPROPERTIES IF EXISTS ({', '.join(map(_text, old))})")
    spark.sql(f"COMMENT ON TABLE {name} IS {_text(description)}")
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({', '.join(f'{_text(k)} = {_text(v)}' for k, v in new.items())})")


def read_table_metadata(spark: SparkSession, name: str) -> dict[str, str]:
    """What set_table_metadata recorded: description, version, parameters, recorded_at, label.*"""
    found = {k.removeprefix(_OURS): v for k, v in _properties(spark, name).items() if k.startswith(_OURS) and k != _SWITCH}
    if not found:
        return {}
    comment = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Comment'").collect()
    return found | {"description": comment[-1]["data_type"] if comment else ""}


# Day-sharded tables (one shard per UTC day).

def write_date_shards(df: DataFrame, path: str, ts_col: str = "timestamp") -> None:
    """Write rows as one shard per UTC day of ts_col; rewriting a day replaces it."""
    (
        df.withColumn("day", utc_day(ts_col))
        .repartitionByRange("day", ts_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )


def read_date_shards(spark: SparkSession, path: str, schema: T.StructType, start, end) -> DataFrame:
    """Rows of the shards of the inclusive days start..end; only those shards are
    listed and read, and missing days are simply empty."""
    full = T.StructType(list(schema.fields) + [T.StructField("day", T.DateType(), True)])
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    s, e = as_date(start), as_date(end)
    return (
        spark.read.schema(full)
        .parquet(path)
        .where(F.col("day").between(F.lit(s), F.lit(e)))
        .drop("day")
    )


# Durable log of completed days, for resumable backfills.

_PROGRESS_SCHEMA = "day date, run_id string, finished_at timestamp"


def completed_days(spark: SparkSession, name: str) -> set[dt.date]:
    log = f"{location(spark, name)}/progress"
    if not path_exists(spark, log):
        return set()
    return {r.day for r in spark.read.schema(_PROGRESS_SCHEMA).json(log).select("day").distinct().collect()}


def record_completed_day(spark: SparkSession, name: str, day: dt.date, run_id: str) -> None:
    row = [(day, run_id, dt.datetime.now(dt.timezone.utc))]
    spark.createDataFrame(row, _PROGRESS_SCHEMA).coalesce(1).write.mode("append").json(f"{location(spark, name)}/progress")
