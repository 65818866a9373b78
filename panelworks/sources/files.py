"""Readers for delivered CSV, JSON-lines and Parquet files, found by path.

A path may name one file or a folder of them. CSV and JSON values are read as the text
that was delivered; a column becomes a number only when the text of all its values can be
told from the numbers, so codes with leading zeros, many digits or decimals that end in 0
stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_TYPES = ("csv", "json", "jsonl", "parquet")
#: Stands for an unquoted empty field while a CSV is read, so that a quoted one stays an empty text.
_NULL = "\u0001null\u0001"
_INTEGER = r"^-?(0|[1-9][0-9]{0,17})$"
_NUMBER = r"^(-?(0|[1-9][0-9]*)(\.([0-9]*[1-9]|0))?([eE][+-]?[0-9]+)?|NaN|-?Infinity)$"


def file_type(path: str) -> str:
    """The lower-case ending of a path, without its dot."""
    name = path.rstrip("/").rsplit("/", 1)[-1]
    return name.rsplit(".", 1)[-1].lower() if "." in name else ""


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """CSV rows with every column as text, named by the header line.

    Quoted fields may hold commas, line breaks and doubled quotes. An empty field is null,
    a quoted empty one an empty text. Files whose headers differ fail instead of being
    misread. A file is read by one task, since a line break may be part of a field.
    """
    return (spark.read.option("header", True).option("multiLine", True).option("escape", '"').option("nullValue", _NULL)
            .option("emptyValue", "").option("enforceSchema", False).option("maxColumns", 20_000).csv(path))


def _is_double(text: Column) -> Column:
    """Whether a double keeps all digits of a number."""
    number, exact = text.try_cast("double"), "decimal(38,18)"
    return text.rlike(_NUMBER) & ((number.cast("string") == text) | F.coalesce(
        number.cast("string").try_cast(exact) == text.try_cast(exact), F.lit(False)))


def with_number_types(df: DataFrame) -> DataFrame:
    """Text columns that hold only whole numbers as bigint, only numbers as double; one pass over the rows."""
    names = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    if not names:
        return df
    quoted = {c: F.col("`" + c.replace("`", "``") + "`") for c in names}
    facts = df.agg(*[x for k, c in enumerate(quoted.values()) for x in (
        F.count(c).alias(f"n{k}"), F.count_if(c.rlike(_INTEGER)).alias(f"i{k}"), F.count_if(_is_double(c)).alias(f"d{k}"))]).first()
    types = {c: "bigint" if facts[f"i{k}"] == facts[f"n{k}"] else "double" for k, c in enumerate(names)
             if facts[f"n{k}"] and facts[f"d{k}"] == facts[f"n{k}"]}
    return df.withColumns({c: quoted[c].cast(t) for c, t in types.items()}) if types else df


def read_file(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a file by its type; fails for a type outside ``FILE_TYPES``."""
    kind = file_type(path)
    if kind == "parquet":
        return spark.read.parquet(path)
    if kind == "csv":
        return with_number_types(read_csv_text(spark, path))
    if kind in ("json", "jsonl"):
        return with_number_types(spark.read.option("primitivesAsString", True).json(path))
    raise ValueError(f"unsupported file type {kind!r}: {path}")
