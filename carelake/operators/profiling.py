"""Profiles of raw tables: rows, repeats, NULL cells and missing keys.

All table-level figures come from ONE grouped scan per table: grouping by
96 bits of hash over every column yields the distinct rows with their repeat
counts, from which rows, distinct rows, duplicates, NULL cells and missing keys
all follow. Only hashes and these few figures are shuffled, never the rows
themselves. They are grouped after the shuffle, as most rows occur once, and
NULLs group together (unlike ``count(DISTINCT ...)``, which would skip rows
containing a NULL).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.operators.frames import dealt_by, union_all
from carelake.functions import is_missing_key
from carelake.operators.cleansing import LANDING_COLUMNS


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _null_bits(df: DataFrame) -> list[Column]:
    """Numbers with a bit for each NULL cell of the current row ('' and spaces are not NULL), 60 columns to a number.

    Each is written as one SQL expression, so a wide table costs few calls to build.
    """
    return [F.expr(" + ".join(f"IF({_quoted(c)} IS NULL, {1 << i}L, 0L)" for i, c in enumerate(df.columns[start:start + 60])))
            for start in range(0, len(df.columns), 60)]


# Bits of a group's second number that hold what its rows have in common: NULL cells and a missing key.
_COMMON_BITS = 20


def profile_counts(df: DataFrame, table_name: str, required_keys: Iterable[str] = ()) -> DataFrame:
    """One row of table figures from a single grouped scan.

    Columns: table_name, column_count, row_count, distinct_rows,
    duplicate_rows, null_cells, missing_key_rows (rows, repeats counted, with
    a NULL or blank required key) and clean_rows (distinct rows whose keys
    are all present, which is the row count of the table's Silver form).
    """
    keys = list(required_keys)
    missing = F.lit(False)
    for k in keys:
        missing = missing | is_missing_key(F.col(k))
    bits = _null_bits(df)
    nulls = sum((F.bit_count(b) for b in bits), F.lit(0)).cast("bigint")
    common = F.shiftleft(nulls, 1) + missing.cast("bigint")
    hashes = df.select(F.xxhash64(*bits, *df.columns).alias("first"),
                       (F.shiftleft(F.hash(*bits, *df.columns).cast("bigint"), _COMMON_BITS) + common).alias("second"))
    groups = (dealt_by(hashes, "first").groupBy("first", "second").agg(F.count(F.lit(1)).alias("rows"))
              .select("rows", F.shiftright(F.pmod("second", F.lit(1 << _COMMON_BITS)), 1).alias("nulls"),
                      (F.pmod("second", F.lit(2)) == 1).alias("missing")))
    rows = F.col("rows")
    zero = F.lit(0).cast("bigint")
    return (groups.agg(
                F.coalesce(F.sum(rows), zero).alias("row_count"),
                F.count(F.lit(1)).alias("distinct_rows"),
                F.coalesce(F.sum(rows * F.col("nulls")), zero).alias("null_cells"),
                F.coalesce(F.sum(F.when(F.col("missing"), rows).otherwise(zero)), zero).alias("missing_key_rows"),
                F.count_if(~F.col("missing")).alias("clean_rows"))
            .select(F.lit(table_name).alias("table_name"),
                    F.lit(len(df.columns)).cast("bigint").alias("column_count"),
                    F.col("row_count").cast("bigint").alias("row_count"),
                    F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
                    (F.col("row_count") - F.col("distinct_rows")).cast("bigint").alias("duplicate_rows"),
                    F.col("null_cells").cast("bigint").alias("null_cells"),
                    F.col("missing_key_rows").cast("bigint").alias("missing_key_rows"),
                    F.col("clean_rows").cast("bigint").alias("clean_rows")))


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: columns, rows, distinct rows, repeated rows and NULL cells."""
    return union_all([profile_counts(df, name).select(
        "table_name", "column_count", "row_count", "distinct_rows", "duplicate_rows", "null_cells")
        for name, df in tables.items()])


def column_null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per column of each table: 1-based position, lower-case type, NULLs and rows.

    One aggregate per table (all columns at once), reshaped to long form.
    """
    frames = []
    for name, df in tables.items():
        counts = df.agg(F.count(F.lit(1)).alias("row_count"),
                        *[F.count_if(df[c].isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)])
        entries = [F.struct(F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"),
                            F.lit(i + 1).alias("position"),
                            F.lit(f.dataType.simpleString().lower()).alias("data_type"),
                            F.col(f"n{i}").cast("bigint").alias("null_count"),
                            F.col("row_count").cast("bigint").alias("row_count"))
                   for i, f in enumerate(df.schema.fields)]
        frames.append(counts.select(F.inline(F.array(*entries))))
    return union_all(frames)


def missing_key_count(df: DataFrame, key: str = "patient_id",
                      alias: str = "missing_patient_ids") -> DataFrame:
    """Rows (repeats counted) whose key is NULL or blank after trimming spaces."""
    return df.agg(F.count_if(is_missing_key(F.col(key))).cast("bigint").alias(alias))


def cleansing_attrition(tables: Mapping[str, DataFrame],
                        required_keys: Mapping[str, Iterable[str]]) -> DataFrame:
    """Rows removed by each cleansing step, per table, from one grouped scan each.

    bronze_rows = silver_rows + removed_repeats + removed_missing_key. Keys are
    tested on the de-duplicated rows, as the chain does.
    """
    frames = []
    for name, df in tables.items():
        p = profile_counts(df, name, required_keys.get(name, ()))
        frames.append(p.select(
            "table_name",
            F.col("row_count").alias("bronze_rows"),
            F.col("duplicate_rows").alias("removed_repeats"),
            (F.col("distinct_rows") - F.col("clean_rows")).alias("removed_missing_key"),
            F.col("clean_rows").alias("silver_rows")))
    return union_all(frames)


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """A few rows for a look at the data; sort first when the choice matters."""
    return df.limit(n)


def describe_schema(df: DataFrame) -> str:
    """The schema as a printable tree (no job runs)."""
    return df.schema.treeString()


# -- equivalent SQL ---------------------------------------------------------------
# Plain SQL over the landing tables (registered as views by dataset name).

def _null_cells_sql(table: str) -> str:
    return " + ".join(f"CAST({c} IS NULL AS BIGINT)" for c, _ in LANDING_COLUMNS[table])


def _missing_sql(key: str) -> str:
    return f"({key} IS NULL OR trim({key}, ' ') = '')"


def _table_profile_sql(table: str) -> str:
    n = len(LANDING_COLUMNS[table])
    return (f"SELECT '{table}' AS table_name, CAST({n} AS BIGINT) AS column_count, "
            f"CAST(count(*) AS BIGINT) AS row_count, "
            f"CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS BIGINT) AS distinct_rows, "
            f"CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS BIGINT) "
            f"AS duplicate_rows, "
            f"CAST(coalesce(sum({_null_cells_sql(table)}), 0) AS BIGINT) AS null_cells FROM {table}")


def _column_profile_sql(table: str) -> str:
    parts = []
    for i, (c, _) in enumerate(LANDING_COLUMNS[table]):
        kind = (f"CASE any_value(typeof({c})) WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' "
                f"WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' ELSE 'string' END")
        parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, CAST({i + 1} AS INTEGER) "
                     f"AS position, {kind} AS data_type, "
                     f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count, "
                     f"CAST(count(*) AS BIGINT) AS row_count FROM {table}")
    return " UNION ALL ".join(parts)


def _attrition_sql(table: str, keys: tuple[str, ...]) -> str:
    missing = " OR ".join(_missing_sql(k) for k in keys) or "FALSE"
    return (f"SELECT '{table}' AS table_name, CAST((SELECT count(*) FROM {table}) AS BIGINT) AS bronze_rows, "
            f"CAST((SELECT count(*) FROM {table}) - count(*) AS BIGINT) AS removed_repeats, "
            f"CAST(count(*) FILTER (WHERE {missing}) AS BIGINT) AS removed_missing_key, "
            f"CAST(count(*) FILTER (WHERE NOT ({missing})) AS BIGINT) AS silver_rows "
            f"FROM (SELECT DISTINCT * FROM {table})")


_TABLES = tuple(LANDING_COLUMNS)

TABLE_PROFILE_SQL = " UNION ALL ".join(_table_profile_sql(t) for t in _TABLES)
COLUMN_NULL_PROFILE_SQL = " UNION ALL ".join(_column_profile_sql(t) for t in _TABLES)
MISSING_PATIENT_KEY_COUNT_SQL = (
    "SELECT CAST(count(*) AS BIGINT) AS missing_patient_ids FROM appointments "
    f"WHERE {_missing_sql('patient_id')}")
CLEANSING_ATTRITION_SQL = " UNION ALL ".join(
    _attrition_sql(t, ("patient_id",) if t == "appointments" else ()) for t in _TABLES)
