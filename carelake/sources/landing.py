"""Readers for landing data: one file or folder per dataset."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from carelake.sources.datasets import DATASET_BY_NAME, DATASETS, Dataset

# Values between double quotes, which are doubled inside a value. All other characters, spaces
# at either end and backslashes included, belong to the value.
CSV_FORMAT = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """CSV with a header line; an empty field is NULL, a lone space is kept.

    With a schema, a column has its declared type whatever its values look like, and text if
    it isn't declared. The header says which columns there are. A row that doesn't fit is
    refused when it is read. Without a schema, types are inferred, which is lossy: an id such
    as 007 becomes 7.
    """
    reader = spark.read.options(**CSV_FORMAT)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    declared = {f.name: f.dataType for f in schema.fields}
    columns = [T.StructField(f.name, declared.get(f.name, f.dataType)) for f in reader.csv(path).schema.fields]
    return reader.schema(T.StructType(columns)).options(enforceSchema=False, mode="FAILFAST").csv(path)


def landing_path(folder: str, name: str, fmt: str = "parquet") -> str:
    """Location of one dataset inside a landing folder."""
    suffix = "csv" if fmt == "csv" else fmt
    return f"{folder.rstrip('/')}/{name}.{suffix}"


def read_landing(spark: SparkSession, folder: str, dataset: Dataset | str,
                 fmt: str = "parquet") -> DataFrame:
    """Read one landing dataset, ``<folder>/<name>.<fmt>``, as it is."""
    ds = DATASET_BY_NAME[dataset] if isinstance(dataset, str) else dataset
    path = landing_path(folder, ds.name, fmt)
    if fmt == "csv":
        return read_csv(spark, path, ds.schema)
    return spark.read.format(fmt).load(path)


class LazyTables(Mapping[str, DataFrame]):
    """A read-only mapping that builds each DataFrame on first access only.

    Queries that touch one dataset read one file; iterating visits every
    dataset in order.
    """

    def __init__(self, names: list[str], load: Callable[[str], DataFrame]):
        self._names = list(names)
        self._load = load
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._cache:
            self._cache[name] = self._load(name)
        return self._cache[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def read_all_landing(spark: SparkSession, folder: str, fmt: str = "parquet") -> LazyTables:
    """All five landing datasets of a folder, keyed by dataset name; each read on first use."""
    by_name = {d.name: d for d in DATASETS}
    return LazyTables([d.name for d in DATASETS],
                      lambda name: read_landing(spark, folder, by_name[name], fmt))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Any Parquet table ``<folder>/<name>.parquet`` (for example the audit log)."""
    return spark.read.parquet(landing_path(folder, name))
