"""Declared record schemas and the check that binds a table to one of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The member record: one row per delivered users record.
MEMBER_SCHEMA = T.StructType(
    [
        T.StructField("email", T.StringType()),
        T.StructField("numPosts", T.IntegerType()),
        T.StructField("yearSignup", T.IntegerType()),
        T.StructField("referred", T.StringType()),
        T.StructField("ipAddress", T.StringType()),
    ]
)

# The five columns the enrichment appends to a member record, in order.
ENRICHMENT_FIELDS = [
    T.StructField("high_posts", T.BooleanType()),
    T.StructField("maxYearSignup", T.BooleanType()),
    T.StructField("n_referred", T.IntegerType()),
    T.StructField("freqIPv4CFirst", T.LongType()),
    T.StructField("freqIPv4First3Octets", T.LongType()),
]

ENRICHED_MEMBER_SCHEMA = T.StructType(MEMBER_SCHEMA.fields + ENRICHMENT_FIELDS)

# A birthday row as the external birthday table exposes it.
BIRTHDAY_SCHEMA = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("birth_date", T.StringType()),
    ]
)

MEMBER_COLUMNS = [f.name for f in MEMBER_SCHEMA.fields]
ENRICHED_MEMBER_COLUMNS = [f.name for f in ENRICHED_MEMBER_SCHEMA.fields]

# Source types each declared type accepts without loss.
_LOSSLESS_SOURCES: dict[type, tuple[type, ...]] = {
    T.StringType: (T.StringType, T.VarcharType, T.CharType),
    T.IntegerType: (T.ByteType, T.ShortType, T.IntegerType),
    T.LongType: (T.ByteType, T.ShortType, T.IntegerType, T.LongType),
    T.BooleanType: (T.BooleanType,),
}


class SchemaMismatchError(ValueError):
    """A table cannot be bound to a declared record."""


def ddl(schema: T.StructType) -> str:
    """``name TYPE, ...`` text for CREATE TABLE statements."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


def schema_conform(df: DataFrame, schema: T.StructType = MEMBER_SCHEMA) -> DataFrame:
    """Bind ``df`` to a declared record by column name and type.

    Raises :class:`SchemaMismatchError` when a record column is missing or has
    a type that cannot hold the field without loss (BIGINT or STRING for an
    INT field, for example). Columns outside the record are dropped and the
    rest are returned in record order, cast to the declared types. Checking
    the schema starts no Spark job.
    """
    by_name = {f.name: f for f in df.schema.fields}
    by_lower: dict[str, list[T.StructField]] = {}
    for f in df.schema.fields:
        by_lower.setdefault(f.name.lower(), []).append(f)
    missing, lossy, picked = [], [], []
    for target in schema.fields:
        source = by_name.get(target.name)
        if source is None and len(by_lower.get(target.name.lower(), [])) == 1:
            source = by_lower[target.name.lower()][0]
        if source is None:
            missing.append(target.name)
            continue
        allowed = _LOSSLESS_SOURCES.get(type(target.dataType), (type(target.dataType),))
        if not isinstance(source.dataType, allowed):
            lossy.append(f"{source.name}: {source.dataType.simpleString()} -> {target.dataType.simpleString()}")
            continue
        picked.append(F.col(f"`{source.name}`").cast(target.dataType).alias(target.name))
    if missing or lossy:
        raise SchemaMismatchError(f"missing columns {missing}; lossy columns {lossy}")
    return df.select(*picked)
