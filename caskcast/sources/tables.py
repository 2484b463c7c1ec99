"""Validated table readers.

Every raw table is read with its declared schema.  Before the scan, the
footer of every file is compared with the declaration, so a file with a
missing column or a different type fails the job by its name instead of
silently yielding nulls.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from caskcast.session import ship_package
from caskcast.sources import schemas


class SchemaMismatch(ValueError):
    """A stored table does not match its declared schema."""


def _same_type(declared: T.DataType, found: T.DataType) -> bool:
    if isinstance(declared, T.TimestampType):
        return isinstance(found, (T.TimestampType, T.TimestampNTZType))
    return declared == found


def check_schema(found: T.StructType, declared: T.StructType, path: str) -> None:
    """Raise SchemaMismatch when a declared column is absent or typed otherwise."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif not _same_type(field.dataType, have[field.name]):
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))


def schema_fault(file: str, declared: T.StructType) -> str | None:
    """What is wrong with one Parquet file's own schema, or None."""
    store, place = fs.FileSystem.from_uri(file)
    wanted = {f.name for f in declared.fields}
    found = pq.read_schema(place, filesystem=store)
    try:
        check_schema(from_arrow_schema(pa.schema([f for f in found if f.name in wanted])), declared, file)
    except SchemaMismatch as fault:
        return str(fault)
    return None


def check_files(spark: SparkSession, path: str, declared: T.StructType) -> None:
    """Raise SchemaMismatch for the first file of a table that does not match.

    Tasks read the footers, about 100 files each.  A store that only Spark can
    open has its files' schemas merged by Spark instead, which finds types that
    differ but not a column that only some files lack.
    """
    table = spark.read.parquet(path)
    check_schema(table.schema, declared, path)
    files = table.inputFiles()
    if len(files) < 2:
        return
    try:
        fs.FileSystem.from_uri(files[0])
    except pa.ArrowInvalid:
        check_schema(spark.read.option("mergeSchema", True).parquet(path).schema, declared, path)
        return

    def faults(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [schema_fault(file, declared) for file in batch.column("file").to_pylist()]
            yield pa.record_batch({"fault": pa.array([f for f in found if f], pa.string())})

    ship_package(spark)
    listed = spark.createDataFrame([(f,) for f in files], "file string")
    found = listed.repartition(-(-len(files) // 100)).mapInArrow(faults, "fault string").limit(1).collect()
    if found:
        raise SchemaMismatch(found[0]["fault"])


def read_table(spark: SparkSession, path: str, schema: T.StructType,
               validate: bool = True) -> DataFrame:
    """Read a Parquet table with a declared schema.

    With ``validate`` the footers are checked first (metadata only), then the
    data is scanned with the declared schema so Catalyst can prune columns
    and push filters into the reader.
    """
    if validate:
        check_files(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the raw input tables from a folder of ``<name>.parquet``."""
    return read_table(spark, table_path(data_dir, name), schemas.RAW_TABLES[name])


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "invoice_lines")


def store_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "store_directory")


def name_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "name_exclusions")


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "holiday_calendar")


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "products")
