"""Catalog tables and partitioned datasets."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.schema import MONTH, string_schema

# Upper bound on rows per output file, so a large month is split into files.
MAX_RECORDS_PER_FILE = 5_000_000

MONTH_SCHEMA = string_schema(MONTH)


def save_table(df: DataFrame, name: str, path: str) -> None:
    """Replace catalog table ``name`` with ``df``, stored as Parquet under ``path``.

    The rows are written to a new folder there, and only then does the table
    change over to it. Readers always find the old or the new table, a failed
    write leaves the old one, and leftover files at ``path`` do no harm.
    """
    # The order may differ: a table by month has its month keys last.
    if df.sparkSession.catalog.tableExists(name) and sorted(df.sparkSession.table(name).columns) != sorted(df.columns):
        raise ValueError(f"table {name} exists with other columns")
    folder = f"{path.rstrip('/')}/rows-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    register_table(df.sparkSession, name, folder)


def save_month_table(df: DataFrame, name: str, path: str) -> None:
    """Replace catalog table ``name`` with ``df``, stored at ``path`` (a new folder) by month directories.

    All rows are written before the old table goes, so replacing it takes only
    a moment in the catalog and a failed write leaves it as it was.
    """
    spark = df.sparkSession
    write_partitioned(df, path)
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in df.schema.fields)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY ({', '.join(MONTH)}) LOCATION '{path}'")
    spark.catalog.recoverPartitions(name)


def register_table(spark: SparkSession, name: str, path: str) -> None:
    """Make catalog table ``name`` read the Parquet files already at ``path``.

    Nothing is copied. An existing table is pointed at the new location in one
    catalog change, so readers see the old or the new rows, never a mix. Only a
    table that was stored by month has to be created anew.
    """
    exists = spark.catalog.tableExists(name)
    if exists and any(column.isPartition for column in spark.catalog.listColumns(name)):
        spark.sql(f"DROP TABLE {name}")
        exists = False
    if exists:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=path, source="parquet")


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table by name, fresh from storage."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = MONTH,
    dynamic: bool = False,
) -> None:
    """Write ``df`` as Parquet in ``partition_by`` directories under ``path``.

    By default the whole dataset is replaced, so partitions absent from ``df``
    disappear. The new one is complete before it takes the place of the old one
    (see :func:`switch_datasets`), so a failed write changes nothing. With
    ``dynamic`` only the partitions present in ``df`` are rewritten. The
    rebalance hint lets adaptive execution split a large partition value over
    several writers and merge small ones, instead of sending each month to a
    single task.
    """
    folder = path if dynamic else new_version(path)
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite" if dynamic else "errorifexists")
        .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(*partition_by)
        .parquet(folder)
    )
    if not dynamic:
        switch_datasets(df.sparkSession, {path: folder})


def new_version(path: str) -> str:
    """A new folder beside ``path`` for the dataset that is to replace it."""
    return f"{path.rstrip('/')}.new-{uuid.uuid4().hex}"


def switch_datasets(spark: SparkSession, versions: dict[str, str]) -> None:
    """Put complete datasets, given by the path that each is to have, in the place of the old ones.

    Only folder names change. The replaced dataset stays beside the new one,
    with ``.old-`` and an id in its name, until the caller drops it.
    """
    for path, folder in versions.items():
        old, new = (spark._jvm.org.apache.hadoop.fs.Path(name) for name in (path.rstrip("/"), folder))
        store = new.getFileSystem(spark._jsc.hadoopConfiguration())
        if store.exists(old) and not store.rename(old, old.suffix(f".old-{uuid.uuid4().hex}")):
            raise OSError(f"can't set {path} aside")
        if not store.rename(new, old):
            raise OSError(f"can't rename {folder} to {path}")
        spark.catalog.refreshByPath(path)


def switch_months(spark: SparkSession, path: str, folder: str, months: DataFrame) -> None:
    """Put the months of the dataset ``folder`` in the place of ``months`` in the dataset at ``path``.

    Months that ``folder`` lacks are gone afterwards, and files of other months
    stay as they are. Only folder names change. The replaced files are kept in a
    folder of ``path`` that readers skip, as its name starts with a dot.
    """
    if months.isEmpty():
        return
    first, last = months.agg(F.min(MONTH[1]), F.max(MONTH[1])).first()
    old = text_months(spark.read.schema(MONTH_SCHEMA).parquet(path).select(*MONTH, "_metadata.file_path"))
    old = old.where(F.col(MONTH[1]).between(first, last))
    place = F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B")))
    # pickup_year=.../pickup_year_month=..., as the folders are spelled in storage
    place = F.regexp_extract(place, r"([^/]+/[^/]+)/[^/]+$", 1).alias("place")
    # One name a month reaches Spark's driver, which has to rename them.
    places = [row.place for row in old.join(months, list(MONTH), "left_semi").select(place).distinct().collect()]
    hadoop = spark._jvm.org.apache.hadoop.fs
    store = hadoop.Path(path).getFileSystem(spark._jsc.hadoopConfiguration())
    aside = f"{path.rstrip('/')}/.replaced-{uuid.uuid4().hex}"
    for name in places:
        current, kept, new = (hadoop.Path(f"{root.rstrip('/')}/{name}") for root in (path, aside, folder))
        store.mkdirs(kept.getParent())
        if not store.rename(current, kept):
            raise OSError(f"can't set {current} aside")
        if store.exists(new) and not store.rename(new, current):
            raise OSError(f"can't rename {new} to {current}")
    spark.catalog.refreshByPath(path)


def read_dataset(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a (partitioned) Parquet dataset with an explicit schema.

    Partition values are read as the schema's types, so month keys stay text,
    and an empty dataset still has its columns. A directory name cannot tell
    an empty month key from a missing one. Datasets hold complete rows only,
    so it is read as ``''``.
    """
    return text_months(spark.read.schema(schema).parquet(path).select(*schema.fieldNames()))


def text_months(rows: DataFrame) -> DataFrame:
    """``rows`` with month keys that came back as NULL from directory names as ``''``."""
    return rows.withColumns({key: F.coalesce(key, F.lit("")) for key in MONTH if key in rows.columns})


class BatchedTable:
    """A catalog table that grows by whole batches, each made visible atomically.

    Every batch is written to its own folder under ``root`` and then registered
    as one partition (``batch=<id>``) of the table. Registering a partition is a
    single catalog change, so readers of the table see all of a batch or none
    of it, and no existing file is ever rewritten. A batch whose write failed
    before registration stays invisible.
    """

    def __init__(self, spark: SparkSession, name: str, root: str, schema: T.StructType):
        self.spark = spark
        self.name = name
        self.root = root.rstrip("/")
        self.schema = schema

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def create(self) -> None:
        """Create the empty table if it does not exist yet."""
        if self.exists():
            return
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)
        self.spark.sql(
            f"CREATE TABLE {self.name} ({cols}, batch string) USING parquet "
            f"PARTITIONED BY (batch) LOCATION '{self.root}'"
        )

    def add_batch(self, df: DataFrame) -> str:
        """Write ``df`` as a new batch folder and register it; returns the batch id."""
        self.create()
        batch = uuid.uuid4().hex
        path = f"{self.root}/batch={batch}"
        df.select(*self.schema.fieldNames()).write.mode("errorifexists").parquet(path)
        self.spark.sql(f"ALTER TABLE {self.name} ADD PARTITION (batch='{batch}') LOCATION '{path}'")
        self.spark.catalog.refreshTable(self.name)
        return batch

    def read(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name).select(*self.schema.fieldNames())
