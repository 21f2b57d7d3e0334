"""Table sinks: rebuild or append a stored table, optionally partitioned.

``table_load`` is the one place loads write through:

* ``mode="errorifexists"`` (default) creates a new table and refuses an
  existing folder;
* ``mode="overwrite"`` drops and rebuilds the table (a rerun on the same input
  leaves the same table);
* ``mode="append"`` inserts the rows of another load.

Rows are written by the tasks that hold them — nothing is funnelled into one
task per partition value — and may be sorted within files so later range
filters skip row groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

MODES = ("errorifexists", "overwrite", "append")


def table_load(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: Sequence[str] = (),
               sort_within: Sequence[str] = ()) -> str:
    """Write ``df`` as Parquet at ``path``; returns the path."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str, file_format: str = "parquet") -> DataFrame:
    """The table at ``path``, or no rows if nothing has been written there yet. Other errors are raised."""
    try:
        return spark.read.schema(schema).format(file_format).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
