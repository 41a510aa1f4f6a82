"""Cutting lineage for tables that several jobs read."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from basketlens.session import work_path

_STAGES: WeakKeyDictionary = WeakKeyDictionary()


def reliable(df: DataFrame, *folders: str) -> DataFrame:
    """Write ``df`` as a parquet table in the shared checkpoint folder and read it back.

    Per-customer and per-group tables are read by several later steps
    (edges, counts, fits). Writing them once computes the upstream plan a
    single time (an RDD checkpoint would compute it twice: once to count and
    once to save), survives the loss of any executor, unlike a cache or a
    local checkpoint, and gives the optimizer the true size of the table.
    Rows with different values of the columns ``folders`` are stored apart, so
    that a filter on them reads only its part.
    """
    path = work_path(df.sparkSession, "stage")
    df.write.partitionBy(*folders).parquet(path)
    reader = df.sparkSession.read
    # A table stored apart by folder has no file to tell its columns if it is empty.
    stage = (reader.schema(df.schema) if folders else reader).parquet(path)
    _STAGES[stage] = path
    return stage


def discard(*stages: DataFrame) -> None:
    """Delete stage tables that :func:`reliable` wrote and that nothing reads any more.

    Other DataFrames are left alone.
    """
    for stage in stages:
        if path := _STAGES.pop(stage, None):
            jvm = stage.sparkSession.sparkContext._jvm
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(stage.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(target, True)
