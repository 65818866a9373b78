"""How many tasks a step is dealt to."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that one task sorts, about.
ROWS = 500_000


def in_small_tasks(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` dealt by ``keys`` to tasks of about ``ROWS`` rows, if the session's number of tasks would get more than that.

    A later grouping by the same keys keeps these tasks, so more rows make more of them, not larger ones."""
    tasks = -(-rows.count() // ROWS)
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, *keys) if tasks > usual else rows
