"""Layer tables stored as folders under one warehouse root.

Tables live at ``<root>/<layer>/<name>`` in a columnar format (Parquet by
default; any ``DataFrameWriter`` format can be passed), so every executor
reads and writes them directly and nothing depends on a session-local
catalog: a table written by one session is seen by the next. The tables can
also be registered in the session catalog as ``<layer>.<name>`` for SQL.

A Parquet table has two slots, the folders ``a`` and ``b``. An overwrite writes the slot that
is not in use and ends with an empty file that numbers the write. Readers take the slot
with the highest number, so that file is the one step in which the table changes: a write
that fails before it leaves the old rows in place, on object stores as well. The slot written
before stays for those still reading it, until the next overwrite. A transactional format
passed as ``fmt`` does its own overwrites.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

# Column of a stored table that identifies the source row behind each of its rows.
ROW_KEY = "_row_key"
# Table of digests of erased patient ids.
ERASED_TABLE = "erased_patients"


LAYERS = BRONZE, SILVER, GOLD, MONITORING = "bronze", "silver", "gold", "monitoring"


class SchemaMismatchError(ValueError):
    """A write would change a stored table's columns (names, types or order)."""


class PublishError(RuntimeError):
    """A stored table does not hold the rows that were written."""


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields if f.name != ROW_KEY]


def conform_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Shape rows to a stored schema: match columns by name, cast, order.

    Missing nullable columns are filled with NULL; extra columns are dropped.
    A missing column that may not be NULL raises.
    """
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.nullable:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        else:
            raise SchemaMismatchError(f"column {f.name!r} is required by the target schema")
    return df.select(*cols)


WRITE_NUMBER = "_write-"

# Of Parquet files; a third smaller than with Spark's default.
COMPRESSION = "zstd"

# Bytes of a row group, the least that a task reads. Spark's default of 128 MB leaves most cores idle
# when a table of a few files is read.
ROW_GROUP_BYTES = 16 << 20


def _newest_slot(spark: SparkSession, path: str) -> tuple[str | None, int]:
    """The slot that holds the table at ``path``, if there is one, and the number of its write."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/[ab]/{WRITE_NUMBER}*")
    files = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    found = [file.getPath() for file in files]
    number, slot = max(((int(f.getName().removeprefix(WRITE_NUMBER)), f.getParent().getName()) for f in found), default=(0, None))
    return slot, number


def stored_path(spark: SparkSession, path: str) -> str:
    """The folder with the current files of the Parquet table at ``path``; raises if there is none."""
    slot, _ = _newest_slot(spark, path)
    if slot is None:
        raise AnalysisException(f"there is no stored table {path}")
    return f"{path}/{slot}"


def replace_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as the Parquet table at ``path``; until that is done the old rows stay."""
    spark = df.sparkSession
    current, number = _newest_slot(spark, path)
    target = f"{path}/{'b' if current == 'a' else 'a'}"
    df.write.mode("overwrite").option("parquet.block.size", ROW_GROUP_BYTES).parquet(target, compression=COMPRESSION)
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{target}/{WRITE_NUMBER}{number + 1}")
    done.getFileSystem(spark._jsc.hadoopConfiguration()).create(done).close()
    spark.catalog.refreshByPath(target)


class LayerTables:
    """The stored tables of one layer as attributes, for SQL that names them ``{layer.table}``."""

    def __init__(self, warehouse: Warehouse, layer: str):
        self._warehouse, self._layer = warehouse, layer

    def __getattr__(self, name: str) -> DataFrame:
        return self._warehouse.read(self._layer, name)


class Warehouse:
    """Bronze, Silver, Gold and monitoring tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    # -- reading ---------------------------------------------------------------

    def files(self, layer: str, name: str) -> str:
        """The folder with the table's current files; raises if the table does not exist."""
        path = self.path(layer, name)
        return stored_path(self.spark, path) if self.fmt == "parquet" else path

    def read(self, layer: str, name: str, with_row_keys: bool = False) -> DataFrame:
        """The stored table; raises if it does not exist.

        Keys of source rows, which some tables carry for updates, are left out unless asked for.
        """
        df = self.spark.read.format(self.fmt).load(self.files(layer, name))
        return df if with_row_keys else df.drop(ROW_KEY)

    def stored_schema(self, layer: str, name: str) -> T.StructType | None:
        """The stored table's schema, or None when there is no readable table."""
        try:
            return self.read(layer, name, with_row_keys=True).schema
        except AnalysisException:
            return None

    def exists(self, layer: str, name: str) -> bool:
        return self.stored_schema(layer, name) is not None

    def row_count_or_zero(self, layer: str, name: str) -> DataFrame:
        """One row (table_name, gold_record_count): stored rows, or 0 when unreadable."""
        try:
            df = self.read(layer, name)
            return df.agg(F.count(F.lit(1)).cast("bigint").alias("gold_record_count")).select(
                F.lit(name).alias("table_name"), "gold_record_count")
        except AnalysisException as err:
            log.warning("table %s.%s cannot be read, counting 0: %s", layer, name, err)
            return self.spark.range(1).select(F.lit(name).alias("table_name"),
                                              F.lit(0).cast("bigint").alias("gold_record_count"))

    # -- writing ---------------------------------------------------------------

    def _write(self, df: DataFrame, layer: str, name: str, mode: str) -> None:
        path = self.path(layer, name)
        if self.fmt == "parquet" and (mode == "overwrite" or not self.exists(layer, name)):
            replace_table(df, path)
        else:
            writer = df.write.option("compression", COMPRESSION) if self.fmt == "parquet" else df.write
            writer.format(self.fmt).mode(mode).save(self.files(layer, name) if mode == "append" and self.fmt == "parquet" else path)

    def overwrite_keep_schema(self, df: DataFrame, layer: str, name: str) -> None:
        """Replace all rows, refusing a write whose columns differ from the stored ones.

        Creates the table when absent. On refusal the stored table is untouched.
        """
        stored = self.stored_schema(layer, name)
        if stored is not None and _shape(stored) != _shape(df.schema):
            raise SchemaMismatchError(
                f"{layer}.{name}: stored columns {_shape(stored)} differ from {_shape(df.schema)}")
        self._write(df, layer, name, "overwrite")

    def overwrite_replace_schema(self, df: DataFrame, layer: str, name: str) -> None:
        """Replace rows and columns together."""
        self._write(df, layer, name, "overwrite")

    def drop_older_version(self, layer: str, name: str) -> None:
        """Overwrite the slot that is not in use with an empty table, so that only current rows are left."""
        current = self.files(layer, name)
        if self.fmt == "parquet":
            other = f"{self.path(layer, name)}/{'b' if current.endswith('/a') else 'a'}"
            self.read(layer, name).limit(0).write.mode("overwrite").parquet(other)

    def append(self, df: DataFrame, layer: str, name: str) -> None:
        """Append rows, creating the table on first use; stored rows are kept.

        Rows are shaped to the stored schema first, so an append never
        changes the table's columns. Columns that the table lacks are refused.
        """
        stored = self.stored_schema(layer, name)
        if stored is not None:
            unknown = [c for c in df.columns if c not in stored.names]
            if unknown:
                raise SchemaMismatchError(f"{layer}.{name} has no columns {unknown}")
            df = conform_to_schema(df, stored)
        self._write(df, layer, name, "append")

    def publish_and_verify(self, df: DataFrame, layer: str, name: str) -> tuple[int, int]:
        """Store a table (rows and schema replaced), read it back, compare counts.

        The built table is persisted (memory, spilling to disk) while it is
        counted and written, so its plan is evaluated once; a mart is an
        aggregate, small next to the facts it summarises. Raises
        :class:`PublishError` if the stored count differs from the built one.
        """
        built_df = df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            built = built_df.count()
            self.overwrite_replace_schema(built_df, layer, name)
        finally:
            built_df.unpersist()
        stored = self.read(layer, name).count()
        if built != stored:
            raise PublishError(f"{layer}.{name}: built {built} rows, stored {stored}")
        return built, stored

    # -- catalog ---------------------------------------------------------------

    def ensure_namespace(self, layer: str, comment: str | None = None) -> None:
        """Create the layer's SQL namespace (database) if it does not exist yet."""
        db_comment = " COMMENT '" + comment.replace("'", "") + "'" if comment else ""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`{db_comment}")

    def register(self, layer: str, name: str, comment: str | None = None) -> str:
        """Expose a stored table to other tools as ``<layer>.<name>`` of the session's catalog; returns that name.

        The catalog names the table's current files, so register it again after an overwrite.
        """
        self.ensure_namespace(layer, comment)
        qualified = f"`{layer}`.`{name}`"
        self.spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        self.spark.sql(f"CREATE TABLE {qualified} USING {self.fmt} LOCATION '{self.files(layer, name)}'")
        return f"{layer}.{name}"

    def sql(self, statement: str) -> DataFrame:
        """Run one SQL query over this warehouse's tables, written as ``{layer.table}``.

        For example ``SELECT count(*) FROM {silver.billing}``. Only the tables named are looked
        up, in this warehouse alone; other braces have to be doubled. A statement that is not
        valid, or that names a missing table, raises.
        """
        return self.spark.sql(statement, **{layer: LayerTables(self, layer) for layer in LAYERS})
