"""The single cleansing rules, on small rows built here (made up for the tests)."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from carelake.operators import cleansing, profiling


def test_trim_keeps_tabs_and_no_break_spaces(spark):
    df = spark.createDataFrame([("  a  ",), ("   ",), (" b\t",), (None,)], "s string")
    got = [r[0] for r in cleansing.trim_string_columns(df).collect()]
    assert got == ["a", "", " b\t", None]


def test_required_key_filter(spark):
    df = spark.createDataFrame([("A1", None), ("A2", " "), ("A3", ""), ("A4", " "), ("A5", "\t"),
                                ("A6", " P1 ")], "appointment_id string, patient_id string")
    got = [r[0] for r in cleansing.require_keys(df, ["patient_id"]).orderBy("appointment_id").collect()]
    assert got == ["A4", "A5", "A6"]
    assert profiling.missing_key_count(df).first()[0] == 3


def test_defaults_keep_types_and_blanks(spark):
    df = spark.createDataFrame(
        [(None, None, None, None), ("", decimal.Decimal("1.50"), -2.0, 3)],
        "s string, d decimal(5,2), x double, i int")
    out = cleansing.fill_null_defaults(df)
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["string", "decimal(5,2)", "double", "int"]
    got = [tuple(r) for r in out.collect()]
    assert got == [("Unknown", decimal.Decimal("0.00"), 0.0, 0), ("", decimal.Decimal("1.50"), -2.0, 3)]


def test_missing_keys_join_each_other(spark):
    a = cleansing.fill_null_defaults(spark.createDataFrame([(None, "x")], "appointment_id string, v string"))
    t = cleansing.fill_null_defaults(spark.createDataFrame([(None, "y")], "appointment_id string, w string"))
    assert a.join(t, "appointment_id").first()["appointment_id"] == "Unknown"


def test_date_parsing(spark):
    df = spark.createDataFrame([(None,), ("2024-02-30",), ("2024-1-2",), (" 2024-03-04 ",),
                                ("05/03/2024",), ("2024-05-06T10:00",), ("2024-05-07 09:00",),
                                ("Unknown",), ("2024",)], "some_date string")
    got = [r[0] for r in cleansing.standardize_date_columns(df).collect()]
    assert got == [None, None, dt.date(2024, 1, 2), dt.date(2024, 3, 4), None,
                   dt.date(2024, 5, 6), dt.date(2024, 5, 7), None, None]


def test_date_columns_by_name_or_list(spark):
    df = spark.createDataFrame([("2024-01-01", "alice", dt.date(2024, 1, 1))],
                               "Visit_DATE string, updated_by string, paid_date date")
    # The name test is a substring match, so 'updated_by' is caught too and
    # its text becomes NULL unless an explicit column list is given.
    assert cleansing.date_column_names(df) == ["Visit_DATE", "updated_by"]
    assert cleansing.standardize_date_columns(df).first()["updated_by"] is None
    kept = cleansing.standardize_date_columns(df, columns=["Visit_DATE"]).first()
    assert kept["updated_by"] == "alice" and kept["Visit_DATE"] == dt.date(2024, 1, 1)


def test_dedupe_counts_nulls_as_equal(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("a", "x")], "k string, v string")
    assert cleansing.drop_exact_duplicates(df).count() == 2
    p = profiling.profile_counts(df, "t").first()
    assert (p["row_count"], p["distinct_rows"], p["duplicate_rows"], p["null_cells"]) == (3, 2, 1, 2)


def test_padded_twins_survive_silver_but_not_second_pass(spark):
    df = spark.createDataFrame([("A1", "P1", "Completed"), ("A1", "P1", " Completed")],
                               "appointment_id string, patient_id string, status string")
    silver = cleansing.cleanse(df, "appointments")
    assert silver.count() == 2
    assert cleansing.dedupe_after_trim(silver).count() == 1


def test_optional_date_formats(spark):
    df = spark.createDataFrame([("05/03/2024",), ("2024-1-2",), ("31/02/2024",), ("x",)], "bill_date string")
    got = [r[0] for r in cleansing.standardize_date_columns(df, formats=["dd/MM/yyyy"]).collect()]
    assert got == [dt.date(2024, 3, 5), dt.date(2024, 1, 2), None, None]


def test_a_profile_shuffles_hashes_instead_of_rows(spark, capsys):
    rows = [("a", None, 0.0), ("a", None, -0.0), (None, "a", 0.0), ("", "a", 0.0), ("b", "c", float("nan")), ("b", "c", float("nan"))]
    profile = profiling.profile_counts(spark.createDataFrame(rows, "name string, street string, paid double"), "rows", ["name"])
    found = profile.first()
    assert (found["row_count"], found["distinct_rows"], found["null_cells"], found["missing_key_rows"], found["clean_rows"]) == (6, 4, 3, 2, 2)
    capsys.readouterr()
    profile.explain()
    assert not any("street" in line for line in capsys.readouterr().out.splitlines() if "Exchange" in line)


def test_a_profile_shuffles_two_numbers_and_a_count(spark):
    columns = [f"c{i}" for i in range(130)]
    rows = [tuple(None if i % 3 == n else i for i in range(130)) for n in (0, 1, 1, 2)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} bigint" for c in columns))
    profile = profiling.profile_counts(df, "wide", ["c1"])
    found = profile.first()
    assert (found["row_count"], found["distinct_rows"], found["null_cells"], found["missing_key_rows"]) == (4, 3, 44 + 2 * 43 + 43, 2)
    plan = profile._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(first#" in plan and "nulls#" not in plan.split("hashpartitioning(first#")[1]


def test_only_rows_that_may_have_copies_are_compared(spark):
    rows = [("a", None, 0.0), ("a", None, -0.0), (None, "a", 0.0), ("", "a", 0.0), ("b", "c", float("nan")), ("b", "c", float("nan")), ("d", "c", 1.0)]
    df = spark.createDataFrame(rows, "name string, street string, paid double").repartition(3)
    repeated = cleansing.repeated_hashes(df)
    found = cleansing.drop_exact_duplicates(df, repeated)
    assert found.columns == df.columns and found.count() == 5
    assert sorted(map(str, found.collect())) == sorted(map(str, df.dropDuplicates().collect()))
    assert repeated.count() < 5  # rows that are alone are not among those shuffled
    # Hashes of rows without copies do no harm.
    every = df.select(F.xxhash64(*df.columns).alias("_hash")).distinct()
    assert cleansing.drop_exact_duplicates(df, every).count() == 5
