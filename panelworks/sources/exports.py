"""Result tables as CSV files in a stated order, for dashboards and spreadsheets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from .files import read_csv_text

#: Null as an empty field, empty text as a quoted one, text exactly as it is.
OPTIONS = {"header": True, "escape": '"', "nullValue": "", "emptyValue": '""', "ignoreLeadingWhiteSpace": False,
           "ignoreTrailingWhiteSpace": False, "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def write_ordered_csv(table: DataFrame, path: str, order: Sequence[Column | str]) -> bool:
    """Write ``table`` to CSV files that hold its rows in ``order``, read one after the other by name.

    Ranges of the order go to different tasks, so no task sorts the whole table. Lists are
    written with commas between their parts. An empty table writes nothing and gives False.
    """
    if table.isEmpty():
        return False
    lists = {f.name: F.array_join(f.name, ",") for f in table.schema if isinstance(f.dataType, ArrayType)}
    table.repartitionByRange(*order).sortWithinPartitions(*order).withColumns(lists).write.options(**OPTIONS).csv(path)
    return True


def read_ordered_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of such files with the types of ``schema``, and ``line``, their number in order."""
    text = read_csv_text(spark, path)
    rows = text.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema], F.col("_metadata.file_name").alias("_file"),
                       F.monotonically_increasing_id().alias("_at"))  # a file is read from top to bottom by one task
    rows = rows.withColumn("_nth", F.row_number().over(Window.partitionBy("_file").orderBy("_at")))
    before, first = 0, []
    for file in rows.groupBy("_file").count().orderBy("_file").collect():  # one row a file
        first.append((file["_file"], before))
        before += file["count"]
    return rows.join(spark.createDataFrame(first, "_file string, _before long"), on="_file").select(
        *[f.name for f in schema], (F.col("_before") + F.col("_nth")).alias("line"))
