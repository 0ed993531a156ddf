"""Faulty source records that cleansing drops or papers over, for correction at the source."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions import parse_iso_date
from carelake.operators.cleansing import LANDING_COLUMNS, date_column_names, sql_date, trim_string_columns
from carelake.operators.frames import union_all

# Columns that refer to the first column of another table.
LINKS = {
    "appointments": {"patient_id": "patients", "doctor_id": "doctors"},
    "treatments": {"appointment_id": "appointments"},
    "billing": {"treatment_id": "treatments"},
}

MISSING, UNKNOWN_LINK, UNREADABLE_DATE = "missing", "unknown", "unreadable date"


def _checked_values(name: str, rows: DataFrame) -> DataFrame:
    """(table_name, record_id, column_name, value, fault, target) for links and dates that may be faulty.

    One pass turns the columns of a table into rows. A link that has a value gets its
    ``target`` table, where the value remains to be looked up, and no fault yet.
    """
    none = F.lit(None).cast("string")
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"),
                      F.when(F.coalesce(F.col(c), F.lit("")) == "", MISSING).alias("fault"), F.lit(target).alias("target"))
             for c, target in LINKS.get(name, {}).items()]
    cells += [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"),
                       F.when((F.col(c) != "") & parse_iso_date(c).isNull(), UNREADABLE_DATE).alias("fault"), none.alias("target"))
              for c in date_column_names(rows)]
    if not cells:
        cells = [F.struct(none.alias("column_name"), none.alias("value"), none.alias("fault"), none.alias("target"))]
    return (rows.select(F.lit(name).alias("table_name"), F.col(rows.columns[0]).alias("record_id"), F.explode(F.array(*cells)).alias("cell"))
            .select("table_name", "record_id", "cell.*").where(F.col("fault").isNotNull() | F.col("target").isNotNull()))


def source_corrections(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, record_id, column_name, value, fault), each combination once.

    ``tables`` are the landing tables; text is compared without surrounding spaces. A link is
    'missing' when it is NULL or blank and 'unknown' when no record of the other table has its
    value. A date is unreadable when it has text that cleansing turns into NULL. All links are
    looked up in one join.
    """
    trimmed = {name: trim_string_columns(df) for name, df in tables.items()}
    checked = union_all([_checked_values(name, df) for name, df in trimmed.items()]).distinct()
    targets = sorted({target for links in LINKS.values() for target in links.values()})
    known = union_all([trimmed[t].select(F.lit(t).alias("target"), F.col(trimmed[t].columns[0]).alias("value")) for t in targets]).distinct()
    columns = ["table_name", "record_id", "column_name", "value", "fault"]
    unknown = (checked.where(F.col("fault").isNull()).join(known, ["target", "value"], "left_anti")
               .withColumn("fault", F.lit(UNKNOWN_LINK)))
    return checked.where(F.col("fault").isNotNull()).select(columns).union(unknown.select(columns))


# -- equivalent SQL ---------------------------------------------------------------

def _faults_sql() -> str:
    parts = []
    for table, columns in LANDING_COLUMNS.items():
        record = columns[0][0]
        head = f"SELECT DISTINCT '{table}' AS table_name, trim({record}, ' ') AS record_id, "
        for column, target in LINKS.get(table, {}).items():
            key = LANDING_COLUMNS[target][0][0]
            value = f"trim({column}, ' ')"
            parts.append(f"{head}'{column}' AS column_name, {value} AS value, CASE WHEN coalesce({value}, '') = '' THEN 'missing' "
                         f"ELSE 'unknown' END AS fault FROM {table} WHERE coalesce({value}, '') = '' OR {value} NOT IN "
                         f"(SELECT trim({key}, ' ') FROM {target} WHERE {key} IS NOT NULL)")
        parts += [f"{head}'{c}' AS column_name, trim({c}, ' ') AS value, 'unreadable date' AS fault FROM {table} "
                  f"WHERE trim({c}, ' ') <> '' AND {sql_date(c)} IS NULL" for c, _ in columns if "date" in c]
    return " UNION ALL ".join(parts)


SOURCE_CORRECTIONS_SQL = _faults_sql()
