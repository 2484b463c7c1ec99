"""Table writers.

A stage table is always replaced whole by a static overwrite, then marked
complete with a small parameter record written inside the table folder
(Spark skips names starting with ``_`` when it lists Parquet files).  A rerun
with the same parameters can therefore tell a complete table from one left
half-written by a stopped run: the overwrite removes the old record first,
and the new record appears only after every data file is committed.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

PARAMS_FOLDER = "_caskcast_params"


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  cluster_by: list[str] | None = None) -> None:
    """Create or wholly replace a Parquet table.

    With ``partition_by`` the rows are rebalanced by the partition columns in
    one shuffle, without a sampling pass: adaptive execution joins small dates
    in one task and splits a large one over several.  Every file holds rows
    sorted by the cluster keys, so row-group statistics let readers skip data
    on those keys.
    """
    writer_df = df
    if partition_by:
        writer_df = (df.hint("rebalance", *partition_by)
                     .sortWithinPartitions(*partition_by, *(cluster_by or [])))
    elif cluster_by:
        writer_df = writer_df.sortWithinPartitions(*cluster_by)
    writer = writer_df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def mark_complete(spark: SparkSession, path: str, params: dict) -> None:
    """Record that ``path`` holds a complete table built with ``params``."""
    record = json.dumps(params, sort_keys=True, default=str)
    schema = T.StructType([T.StructField("params", T.StringType())])
    (spark.createDataFrame([(record,)], schema).coalesce(1)
     .write.mode("overwrite").json(f"{path}/{PARAMS_FOLDER}"))


def is_complete(spark: SparkSession, path: str, params: dict) -> bool:
    """True when ``path`` was completed by a run with exactly ``params``."""
    record = json.dumps(params, sort_keys=True, default=str)
    try:
        rows = spark.read.schema("params string").json(f"{path}/{PARAMS_FOLDER}").collect()
    except AnalysisException:
        return False
    return len(rows) == 1 and rows[0]["params"] == record
