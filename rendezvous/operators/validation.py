"""Row checks before writes, and the quarantine of unusable position messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.timeutil import in_date_range


class SchemaMismatch(ValueError):
    """Rows do not have the declared output schema."""


def _same_type(a: T.DataType, b: T.DataType) -> bool:
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return _same_type(a.elementType, b.elementType)
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        return [f.name for f in a.fields] == [f.name for f in b.fields] and all(
            _same_type(x.dataType, y.dataType) for x, y in zip(a.fields, b.fields)
        )
    return type(a) is type(b)


def validate_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Check rows against a fixed schema before any write.

    A missing, extra or mistyped field fails at once, while planning. Null values
    in fields declared not nullable fail the Spark job that consumes the result,
    so a write of the validated rows aborts before its commit and writes nothing.
    The rows are returned unchanged, in the schema's column order.
    """
    have = {f.name: f for f in df.schema.fields}
    want = {f.name: f for f in schema.fields}
    missing = [n for n in want if n not in have]
    extra = [n for n in have if n not in want]
    wrong = [n for n in want if n in have and not _same_type(have[n].dataType, want[n].dataType)]
    if missing or extra or wrong:
        raise SchemaMismatch(f"missing={missing} extra={extra} mistyped={wrong}")
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if not f.nullable:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"null value in required field {f.name}"))).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


QUARANTINE_REASONS = ("no_position", "bad_coordinates", "no_speed", "no_course", "outside_dates")


def position_problems(positions: DataFrame, start, end) -> DataFrame:
    """Per position row, the array of reasons the encounter jobs cannot use it."""
    lat, lon, speed = F.col("lat"), F.col("lon"), F.col("speed")
    checks = [
        ("no_position", lat.isNull() | lon.isNull()),
        ("bad_coordinates", (lat < -90) | (lat > 90) | (lon < -180) | (lon > 180)),
        ("no_speed", speed.isNull()),
        ("no_course", F.col("course").isNull() & (speed > 0.35)),
        ("outside_dates", ~in_date_range("timestamp", start, end)),
    ]
    reasons = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]),
        lambda x: x.isNotNull(),
    )
    return positions.withColumn("reasons", reasons)


def quarantine_bad_positions(positions: DataFrame, start, end) -> DataFrame:
    """One row per distinct (msg_id, reason) that applies, with seg_id and timestamp."""
    flagged = position_problems(positions, start, end)
    return (
        flagged.where(F.size("reasons") > 0)
        .select("msg_id", F.explode("reasons").alias("reason"), "seg_id", "timestamp")
        .dropDuplicates(["msg_id", "reason"])
    )


def usable_positions(positions: DataFrame, start, end) -> DataFrame:
    """The rows that pass every check, unchanged."""
    return position_problems(positions, start, end).where(F.size("reasons") == 0).drop("reasons")


def split_usable(positions: DataFrame, start, end, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """(usable rows, one per message; rejected messages, one row per reason that applies). `keys` name
    a message; rows alike in them are copies."""
    checked = position_problems(positions.dropDuplicates(keys), start, end)
    rejected = checked.where(F.size("reasons") > 0).select(*keys, F.explode("reasons").alias("reason"), "seg_id", "timestamp")
    return checked.where(F.size("reasons") == 0).drop("reasons"), rejected
