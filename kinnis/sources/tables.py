"""Table storage: the marketplace tables as Parquet datasets below one root.

A table ``name`` lives at ``<root>/<name>.parquet`` (a file or a folder of part
files; Spark reads both).  Reads always apply the declared schema, never an
inferred one, so a column is typed the same way whatever files hold it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from kinnis import schema as S


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def empty_frame(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], S.ALL_TABLES[name].schema)


def ensure_table(spark: SparkSession, root: str, name: str) -> None:
    """Create the table empty but typed when it is missing; an existing table is untouched.

    Appending zero rows creates the folder on first use and adds nothing
    otherwise, so no existence test (and no race between test and write) is
    needed.
    """
    write_table(empty_frame(spark, name), root, name, mode="append")


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a named table with its declared schema."""
    spec = S.ALL_TABLES[name]
    return spark.read.schema(spec.schema).parquet(table_path(root, name))


class Tables:
    """Lazily read bundle of the tables below one root.

    ``t.users``, ``t.properties`` ... return DataFrames with the declared
    schema; nothing is scanned until an action runs.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        return scan_table(self.spark, self.root, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in S.ALL_TABLES:
            return self[name]
        raise AttributeError(name)

    def path(self, name: str) -> str:
        return table_path(self.root, name)


def write_table(df: DataFrame, root: str, name: str, mode: str = "append") -> None:
    """Write rows in the table's declared column order and types."""
    spec = S.ALL_TABLES[name]
    cols = [df[f.name].cast(f.dataType).alias(f.name) for f in spec.schema.fields]
    df.select(*cols).write.mode(mode).parquet(table_path(root, name))


def create_tables(spark: SparkSession, root: str,
                  names: Iterable[str] = S.LOAD_ORDER) -> None:
    """Create the given tables empty but typed, leaving existing tables alone."""
    for name in names:
        ensure_table(spark, root, name)


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A log table with its fixed schema; empty when nothing was logged yet."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def clone_tables(spark: SparkSession, src_root: str, dst_root: str,
                 names: Iterable[str]) -> None:
    """Copy tables into another root, for example a sandbox a load can change."""
    for name in names:
        write_table(scan_table(spark, src_root, name), dst_root, name, mode="overwrite")


def register_views(spark: SparkSession, root: str,
                   names: Iterable[str] = S.LOAD_ORDER) -> list[str]:
    """Expose tables as temporary views for ``spark.sql`` users, with their declared schemas.

    Tables that are missing below ``root`` are skipped.
    """
    from pyspark.errors import AnalysisException

    registered = []
    for name in names:
        try:
            scan_table(spark, root, name).createOrReplaceTempView(name)
        except AnalysisException:
            continue
        registered.append(name)
    return registered
