"""The Silver rule chain: de-duplicate, trim, require keys, fill defaults, parse dates.

Each step is a lazy ``DataFrame -> DataFrame`` function that picks its columns
from the schema, so it works on any flat table. The order matters and is kept
as the chain defines it: de-duplication runs *before* trimming, so two rows
that differ only in padding both survive; defaults are filled *after* the key
filter, so a missing key is dropped rather than turned into 'Unknown'.

Only step 1 shuffles (a hash aggregate over all columns with a map-side
combine, so even a row repeated a billion times collapses before the
exchange); the other four steps are narrow projections and filters that fuse
into the same code-generated stage. Where it is known which rows may have
copies, only those are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions import is_missing_key, parse_iso_date, strip_spaces
from carelake.functions.columns import ISO_DATE_PATTERN
from carelake.operators.frames import dealt_by
from carelake.sources.datasets import DATASET_BY_NAME, Dataset
from carelake.sources.landing import LazyTables

UNKNOWN = "Unknown"


def repeated_hashes(df: DataFrame) -> DataFrame:
    """Hashes (column ``_hash``) that several rows of ``df`` share: those of all copies, and a few others by chance."""
    hashes = dealt_by(df.select(F.xxhash64(*df.columns).alias("_hash")), "_hash")
    return hashes.groupBy("_hash").count().where("count > 1").select("_hash")


def drop_exact_duplicates(df: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Step 1: keep one copy of rows equal in every column (NULL equals NULL).

    Values compare as stored, so padding and case make rows different. With ``repeated``, the
    :func:`repeated_hashes` of ``df``, only rows with such a hash are shuffled and compared;
    every executor then holds these hashes.
    """
    if repeated is None:
        return df.dropDuplicates()
    hashed, several = df.withColumn("_hash", F.xxhash64(*df.columns)), F.broadcast(repeated)
    return (hashed.join(several, "_hash", "left_anti").select(df.columns)
            .union(hashed.join(several, "_hash", "left_semi").select(df.columns).dropDuplicates()))


def trim_string_columns(df: DataFrame) -> DataFrame:
    """Step 2: strip surrounding U+0020 spaces from every string column.

    A value of only spaces becomes '' (not NULL); tabs and no-break spaces
    stay. Other columns pass unchanged. One projection for all columns.
    """
    string_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not string_cols:
        return df
    return df.withColumns({c: strip_spaces(F.col(c)) for c in string_cols})


def require_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Step 3: drop rows whose required key is NULL or blank after trimming.

    Surviving values are returned unchanged. A no-break space or a tab counts
    as present.
    """
    keys = list(keys)
    if not keys:
        return df
    condition = None
    for key in keys:
        present = ~is_missing_key(F.col(key))
        condition = present if condition is None else condition & present
    return df.where(condition)


def _default_for(data_type: T.DataType) -> Column | None:
    if isinstance(data_type, T.StringType):
        return F.lit(UNKNOWN)
    if isinstance(data_type, T.NumericType):
        return F.lit(0).cast(data_type)
    return None


def fill_null_defaults(df: DataFrame) -> DataFrame:
    """Step 4: NULL strings become 'Unknown', NULL numbers 0 of the column's type.

    Other types are unchanged, as are '', spaces, negative numbers and NaN.
    Keys are filled too, so missing keys become 'Unknown' and can match
    each other in later joins.
    """
    filled = {}
    for f in df.schema.fields:
        default = _default_for(f.dataType)
        if default is not None:
            filled[f.name] = F.coalesce(F.col(f.name), default)
    return df.withColumns(filled) if filled else df


def date_column_names(df: DataFrame, explicit: Sequence[str] | None = None) -> list[str]:
    """Text columns to parse: the explicit list, or every string column whose
    name contains 'date' in any case."""
    if explicit is not None:
        return [c for c in explicit if c in df.columns]
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and "date" in f.name.lower()]


def standardize_date_columns(df: DataFrame, columns: Sequence[str] | None = None,
                             formats: Sequence[str] = ()) -> DataFrame:
    """Step 5: parse text date columns into dates; unparseable values give NULL.

    Columns that are already dates or timestamps, or not text, are left alone.
    ``formats`` adds patterns tried for values that are not ISO dates.
    """
    cols = date_column_names(df, columns)
    if not cols:
        return df
    return df.withColumns({c: parse_iso_date(F.col(c), formats) for c in cols})


def row_hashes(df: DataFrame) -> list[Column]:
    """Two 64-bit numbers that together tell rows of ``df`` apart; NULL and '' differ, and -0.0 equals 0.0."""
    missing = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in df.columns])
    return [F.xxhash64(F.lit(i), missing, *df.columns) for i in range(2)]


def source_row_key(df: DataFrame) -> Column:
    """The :func:`row_hashes` of a row as one value of 128 bits."""
    return F.unhex(F.concat(*[F.lpad(F.hex(half), 16, "0") for half in row_hashes(df)]))


def cleanse(df: DataFrame, dataset: Dataset | str, row_key: str | None = None, repeated: DataFrame | None = None) -> DataFrame:
    """The full Silver chain for one dataset, as one lazy plan.

    With ``row_key``, a column of that name identifies the source row of each Silver row.
    ``repeated`` is passed to :func:`drop_exact_duplicates`.

    Equivalent to applying steps 1-5 in order, but the four row-level steps
    are fused into one filter and one projection built from a single look at
    the schema: the key filter tests the raw key with the same trim the
    chain applies first, and each output column is trim, then default, then
    date parse of its input. Fewer plan nodes means less analysis on the
    driver; the executed plan is the same single code-generated stage.
    """
    return cleanse_rows(drop_exact_duplicates(df, repeated), dataset, row_key)


def cleanse_rows(df: DataFrame, dataset: Dataset | str, row_key: str | None = None) -> DataFrame:
    """Steps 2 to 5 of :func:`cleanse`, which leave copies of a row in place."""
    ds = DATASET_BY_NAME[dataset] if isinstance(dataset, str) else dataset
    fields = df.schema.fields
    dates = set(date_column_names(df, ds.date_columns))
    present = None
    for key in ds.required_keys:
        ok = ~is_missing_key(F.col(key))
        present = ok if present is None else present & ok
    columns = []
    for f in fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = strip_spaces(c)
        default = _default_for(f.dataType)
        if default is not None:
            c = F.coalesce(c, default)
        if f.name in dates:
            c = parse_iso_date(c, ds.date_formats)
        columns.append(c.alias(f.name))
    if row_key is not None:
        columns.append(source_row_key(df).alias(row_key))
    filtered = df.where(present) if present is not None else df
    return filtered.select(*columns)


def cleanse_all(bronze: Mapping[str, DataFrame]) -> Mapping[str, DataFrame]:
    """Silver forms of every dataset in ``bronze`` (keyed by dataset name).

    Each Silver plan is built when first asked for, so a query reads only
    the datasets it uses.
    """
    return LazyTables(list(bronze), lambda name: cleanse(bronze[name], name))


def dedupe_after_trim(silver: DataFrame) -> DataFrame:
    """Optional second de-duplication of a Silver table.

    Removes rows that only became equal once trimmed (padded twins); case still
    matters. The row set equals the Silver table's, with no row twice.
    """
    return silver.dropDuplicates()


# -- equivalent SQL -------------------------------------------------------------
# The same chain written in plain SQL over the landing tables (registered as
# views under their dataset names), used by the tests as an independent check
# of the DataFrame code. Column lists are those of the landing extracts.

LANDING_COLUMNS = {
    "patients": [("patient_id", "text"), ("first_name", "text"), ("last_name", "text"),
                 ("gender", "text"), ("date_of_birth", "text"), ("contact_number", "text"),
                 ("email", "text"), ("address", "text"), ("registration_date", "text"),
                 ("insurance_provider", "text")],
    "doctors": [("doctor_id", "text"), ("first_name", "text"), ("last_name", "text"),
                ("specialization", "text"), ("hospital_branch", "text"),
                ("years_experience", "number"), ("email", "text")],
    "appointments": [("appointment_id", "text"), ("patient_id", "text"), ("doctor_id", "text"),
                     ("appointment_date", "text"), ("appointment_time", "text"),
                     ("reason_for_visit", "text"), ("status", "text")],
    "treatments": [("treatment_id", "text"), ("appointment_id", "text"), ("patient_id", "text"),
                   ("doctor_id", "text"), ("treatment_type", "text"), ("description", "text"),
                   ("cost", "number"), ("treatment_date", "text")],
    "billing": [("bill_id", "text"), ("patient_id", "text"), ("appointment_id", "text"),
                ("treatment_id", "text"), ("bill_date", "text"), ("amount", "number"),
                ("payment_method", "text"), ("payment_status", "text")],
}

def sql_date(expr: str) -> str:
    return (f"TRY_CAST(NULLIF(regexp_extract(trim({expr}, ' '), '{ISO_DATE_PATTERN}', 1), '') "
            "AS DATE)")


def silver_sql(table: str, required: tuple[str, ...] = ()) -> str:
    """SQL text of the Silver chain for one landing table."""
    cols = LANDING_COLUMNS[table]
    trimmed = ", ".join(f"trim({c}, ' ') AS {c}" if k == "text" else c for c, k in cols)
    where = " AND ".join(f"{k} IS NOT NULL AND {k} <> ''" for k in required) or "TRUE"
    final = []
    for c, k in cols:
        if k == "text":
            filled = f"coalesce({c}, 'Unknown')"
            final.append(f"{sql_date(filled)} AS {c}" if "date" in c.lower() else f"{filled} AS {c}")
        else:
            final.append(f"coalesce({c}, 0) AS {c}")
    return (f"SELECT {', '.join(final)} FROM (SELECT {trimmed} FROM "
            f"(SELECT DISTINCT * FROM {table})) WHERE {where}")


SILVER_PATIENTS_SQL = silver_sql("patients")
SILVER_DOCTORS_SQL = silver_sql("doctors")
SILVER_APPOINTMENTS_SQL = silver_sql("appointments", ("patient_id",))
SILVER_TREATMENTS_SQL = silver_sql("treatments")
SILVER_BILLING_SQL = silver_sql("billing")

# Common table expressions naming every Silver table, for mart-level SQL.
SILVER_CTES = ("WITH silver_patients AS (" + SILVER_PATIENTS_SQL + "), "
               "silver_doctors AS (" + SILVER_DOCTORS_SQL + "), "
               "silver_appointments AS (" + SILVER_APPOINTMENTS_SQL + "), "
               "silver_treatments AS (" + SILVER_TREATMENTS_SQL + "), "
               "silver_billing AS (" + SILVER_BILLING_SQL + ")")

DROP_EXACT_DUPLICATES_SQL = "SELECT DISTINCT * FROM appointments"
TRIM_STRING_COLUMNS_SQL = "SELECT " + ", ".join(
    f"trim({c}, ' ') AS {c}" for c, _ in LANDING_COLUMNS["patients"]) + " FROM patients"
REQUIRE_PATIENT_KEY_SQL = ("SELECT * FROM appointments "
                           "WHERE patient_id IS NOT NULL AND trim(patient_id, ' ') <> ''")
FILL_NULL_DEFAULTS_SQL = "SELECT " + ", ".join(
    f"coalesce({c}, 'Unknown') AS {c}" if k == "text" else f"coalesce({c}, 0) AS {c}"
    for c, k in LANDING_COLUMNS["treatments"]) + " FROM treatments"
STANDARDIZE_DATE_COLUMNS_SQL = "SELECT " + ", ".join(
    f"{sql_date(c)} AS {c}" if "date" in c else c
    for c, _ in LANDING_COLUMNS["billing"]) + " FROM billing"
DEDUPE_AFTER_TRIM_SQL = "SELECT DISTINCT * FROM (" + SILVER_APPOINTMENTS_SQL + ")"
