"""Lazy layer builders over a folder of landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.operators.cleansing import cleanse_all
from carelake.operators.marts import build_marts
from carelake.sources.landing import read_all_landing


class Layers:
    """Bronze, Silver and Gold DataFrames over one landing folder.

    Nothing is computed when the object is built: every property is a lazy
    plan, so a query only reads the tables and columns it needs (the
    Parquet scans prune columns and push filters down).
    """

    def __init__(self, spark: SparkSession, landing_folder: str, fmt: str = "parquet"):
        self.spark = spark
        self.landing_folder = landing_folder
        self.fmt = fmt
        self._bronze: dict[str, DataFrame] | None = None
        self._silver: dict[str, DataFrame] | None = None
        self._gold: dict[str, DataFrame] | None = None

    @property
    def bronze(self) -> dict[str, DataFrame]:
        if self._bronze is None:
            self._bronze = read_all_landing(self.spark, self.landing_folder, self.fmt)
        return self._bronze

    @property
    def silver(self) -> dict[str, DataFrame]:
        if self._silver is None:
            self._silver = cleanse_all(self.bronze)
        return self._silver

    @property
    def gold(self) -> dict[str, DataFrame]:
        if self._gold is None:
            self._gold = build_marts(self.silver)
        return self._gold
