"""Every version of the patients' details, kept over complete deliveries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.cleansing import source_row_key
from carelake.sources.storage import ROW_KEY, SILVER, Warehouse

HISTORY_TABLE = "patient_history"


def record_versions(warehouse: Warehouse, rows: DataFrame, day: dt.date, name: str = HISTORY_TABLE) -> None:
    """Bring the stored history up to the delivery of ``day``, whose cleansed rows are ``rows``.

    A row is valid from the first delivery that holds it to the next one that doesn't, and has a
    NULL ``valid_to`` until then. Rows are the same if all columns are equal, NULL included.
    Handling the latest delivery again changes nothing; an earlier one is refused.
    """
    distinct = rows.distinct()
    delivered = distinct.withColumns({"valid_from": F.lit(day), "valid_to": F.lit(None).cast("date"), ROW_KEY: source_row_key(distinct)})
    if warehouse.exists(SILVER, name):
        history = warehouse.read(SILVER, name, with_row_keys=True)
        last = history.agg(F.greatest(F.max("valid_from"), F.max("valid_to"))).first()[0]
        if last is not None and last > day:
            raise ValueError(f"the history has a delivery of {last}, later than {day}")
        current = history.where(F.col("valid_to").isNull())
        gone = current.join(delivered.select(ROW_KEY), ROW_KEY, "left_anti").withColumn("valid_to", F.lit(day))
        delivered = (history.where(F.col("valid_to").isNotNull()).unionByName(gone)
                     .unionByName(current.join(delivered.select(ROW_KEY), ROW_KEY, "left_semi"))
                     .unionByName(delivered.join(current.select(ROW_KEY), ROW_KEY, "left_anti")))
    warehouse.overwrite_keep_schema(delivered.select(*rows.columns, "valid_from", "valid_to", ROW_KEY), SILVER, name)
