"""Replay a stored table as a stream, in the order in which its rows once arrived."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probelake.sources.sinks import write_partitioned_table


def replay(rows: DataFrame, arrival: str, base: str, run: Callable[[], object], step: str = "week") -> None:
    """Let the rows arrive in ``<base>/landing`` one ``step`` (month, week, day, hour) after the other, and ``run`` a stream after each.

    The rows are written once, split by step. A step arrives when its folder is moved, which needs no copy on file
    systems that can rename. ``run`` reads the landing folder with one checkpoint, so it goes on where it stopped.
    """
    spark = rows.sparkSession
    stepped = rows.withColumn("_step", F.date_format(F.date_trunc(step, arrival), "yyyyMMddHH"))
    write_partitioned_table(stepped, f"{base}/waiting", ["_step"])
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(base).getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(path(f"{base}/landing"))
    waiting = [x.getPath() for x in files.listStatus(path(f"{base}/waiting")) if x.isDirectory()]
    for folder in sorted(waiting, key=lambda x: x.getName()):
        target = path(f"{base}/landing/{folder.getName().rpartition('=')[2]}")
        if not files.rename(folder, target):
            raise OSError(f"could not move {folder} to {target}")
        run()
