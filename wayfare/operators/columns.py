"""Column roles of an arbitrary table, taken from its declared types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns that identify rows (file position) rather than hold data.
ID_COLUMNS = ("row_no",)

_INTEGER = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FLOATING = (T.FloatType, T.DoubleType, T.DecimalType)
_DATES = (T.DateType, T.TimestampType, T.TimestampNTZType)


def role(dtype: T.DataType) -> str:
    """'numeric', 'text', 'date' or 'other' for a column type."""
    if isinstance(dtype, _INTEGER + _FLOATING):
        return "numeric"
    if isinstance(dtype, (T.StringType, T.BooleanType)):
        return "text"
    if isinstance(dtype, _DATES):
        return "date"
    return "other"


def is_integer(dtype: T.DataType) -> bool:
    return isinstance(dtype, _INTEGER)


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, _FLOATING)


def data_fields(df: DataFrame, exclude=ID_COLUMNS) -> list[T.StructField]:
    """Fields of ``df`` in table order, without the row-identifying columns."""
    return [f for f in df.schema.fields if f.name not in exclude]


def columns_of_role(df: DataFrame, wanted: str, exclude=ID_COLUMNS,
                    limit: int | None = None) -> list[str]:
    """Names of the data columns with role ``wanted``, in table order, at most ``limit``."""
    names = [f.name for f in data_fields(df, exclude) if role(f.dataType) == wanted]
    return names[:limit] if limit is not None else names


def string_columns(df: DataFrame, exclude=ID_COLUMNS, limit: int | None = None) -> list[str]:
    """Names of the STRING data columns in table order."""
    names = [f.name for f in data_fields(df, exclude) if isinstance(f.dataType, T.StringType)]
    return names[:limit] if limit is not None else names


def q(name: str) -> Column:
    """A column reference that tolerates dots and spaces in the name."""
    return F.col(f"`{name}`")


def number(name: str) -> Column:
    """A column as double with NaN read as missing (null)."""
    v = q(name).cast("double")
    return F.nanvl(v, F.lit(None).cast("double"))


def stack(df: DataFrame, columns: list[str], value_type: str = "string",
          keep: tuple = ()) -> DataFrame:
    """Long form (``*keep``, column_name, value) of ``columns``, values cast to ``value_type``.

    Doubles read NaN as missing.
    """
    if not columns:
        raise ValueError("no columns to stack")
    def value(c):
        return number(c) if value_type == "double" else q(c).cast(value_type)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), value(c).alias("value"))
                      for c in columns])
    return df.select(*[q(k) for k in keep], F.explode(pairs).alias("_kv")).select(
        *keep, "_kv.column_name", "_kv.value")


def column_order(spark, columns: list[str]) -> DataFrame:
    """(column_name, col_index) for ``columns`` in the given order."""
    return spark.createDataFrame([(c, i) for i, c in enumerate(columns)],
                                 "column_name STRING, col_index INT")
