"""Fill-in-the-middle training texts.

A text is cut at two random places into prefix, middle and suffix, which are written in an
order that lets a model see both sides before it writes the middle. Cuts fall between
units, such as words, lines or single code points. An indexable skip list of the units
turns the rank of a unit into its place in the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.tables import computed_once, read_table

STEP = 16  # links of one lane that a link of the next lane passes over


class UnitList:
    """An indexable skip list over the units of one text.

    The lowest lane has a link for every unit, and a link of an express lane passes over
    ``STEP`` links of the lane below. Each link carries two widths: the units and the code
    points that it passes.
    """

    def __init__(self, widths: np.ndarray):
        self.lanes = [(np.ones(len(widths), np.int64), widths)]
        while len(self.lanes[-1][0]) > STEP:
            heads = np.arange(0, len(self.lanes[-1][0]), STEP)
            self.lanes.append(tuple(np.add.reduceat(lane, heads) for lane in self.lanes[-1]))

    def place(self, rank: int) -> int:
        """Number of code points in the first ``rank`` units."""
        link = points = 0
        for units, code_points in reversed(self.lanes):
            link *= STEP
            while link < len(units) and units[link] <= rank:
                rank -= int(units[link])
                points += int(code_points[link])
                link += 1
        return points


def unit_widths(text: str, unit: re.Pattern | None) -> np.ndarray:
    """Code points of each unit of a text.

    Without a pattern every code point is a unit. Otherwise a unit ends where a match ends, so
    text between two matches belongs to the second; text after the last match is a unit.
    """
    if unit is None:
        return np.ones(len(text), np.int64)
    ends = [m.end() for m in unit.finditer(text) if m.end() > m.start()]
    if text and (not ends or ends[-1] < len(text)):
        ends.append(len(text))
    return np.diff(np.array([0, *ends], np.int64))


def _cuts(text: Column, one: Column, other: Column, unit: str | None) -> Column:
    """(n, first, second): number of units, and the code points before each of two random cuts."""
    @F.arrow_udf("n bigint, first bigint, second bigint")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        pattern = None if unit is None else re.compile(unit)
        for batch in batches:
            rows = []
            for content, a, b in zip(*(column.to_pylist() for column in batch)):
                units = UnitList(unit_widths(content, pattern))
                n = len(units.lanes[0][0])
                first, second = sorted((a % (n + 1), b % (n + 1)))
                rows.append((n, units.place(first), units.place(second)))
            yield pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else ([], [], []))],
                                             ["n", "first", "second"])

    return cut(text, one, other)


MARKS = ("<P>", "<S>", "<M>")  # before the prefix, the suffix and the middle
RESULTS = ["n_units", "form", "prefix_chars", "middle_chars", "output"]


def fill_in_middle(docs: DataFrame, id_column: str = "doc_id", text: str = "text", unit: str | None = None,
                   marks: tuple[str, str, str] = MARKS, percent: int = 90, suffix_first_percent: int = 20,
                   seed: str = "1") -> DataFrame:
    """``docs`` with the columns of ``RESULTS``; columns of those names are replaced.

    ``output`` is the text in one of three forms. ``psm`` is prefix, suffix and middle, each
    after its mark; ``spm`` has the suffix first; ``plain`` is the text as it is. Of all texts,
    ``percent`` are rearranged, ``suffix_first_percent`` of these as ``spm``. Empty and missing
    texts and those that contain a mark stay plain, without numbers of characters. The draws
    depend on ``seed`` and the id alone, so equal ids get equal draws; a missing id counts as ''.
    ``unit`` is a pattern for units between which cuts may fall, by default any code point.
    """
    if any(a == b or a.endswith(b[:k]) for a, b in permutations(marks, 2) for k in range(1, len(b) + 1)) or any(
            mark.endswith(mark[:k]) for mark in marks for k in range(1, len(mark))) or not all(marks):
        raise ValueError("marks must not overlap each other, or texts could not be restored")
    before, after, between = marks
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("row")[id_column].cast("string"), F.lit(""))), 256)
    draws = {f"draw{i}": F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)}
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumns(draws)
    cut = rows.withColumn("cut", computed_once(_cuts(F.col("text"), F.col("draw0"), F.col("draw1"), unit)))
    plain = (F.col("text") == "") | (F.col("draw2") % 100 >= percent)
    for mark in marks:
        plain = plain | F.contains("text", F.lit(mark))
    form = F.when(plain, "plain").when(F.col("draw3") % 100 < suffix_first_percent, "spm").otherwise("psm")
    first, second = F.col("cut")["first"], F.col("cut")["second"]
    prefix = F.substring("text", F.lit(1), first.cast("int"))
    middle = F.substring("text", (first + 1).cast("int"), (second - first).cast("int"))
    suffix = F.substring("text", (second + 1).cast("int"), F.char_length("text"))
    output = (F.when(F.col("form") == "plain", F.col("text"))
              .when(F.col("form") == "psm", F.concat(F.lit(before), prefix, F.lit(after), suffix, F.lit(between), middle))
              .otherwise(F.concat(F.lit(after), suffix, F.lit(before), prefix, F.lit(between), middle)))
    done = cut.withColumn("form", form).withColumn("output", output).withColumns({
        "n_units": F.col("cut")["n"], "prefix_chars": F.when(F.col("form") != "plain", first),
        "middle_chars": F.when(F.col("form") != "plain", second - first)})
    return done.select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in RESULTS], *RESULTS)


def restored(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that ``fill_in_middle`` brought into this form."""
    before, after, between = marks

    def parts(first: str, second: str) -> tuple[Column, Column, Column]:
        rest = F.substring(output, F.lit(len(first) + 1), F.char_length(output))
        one = F.substring_index(rest, second, 1)
        two = F.substring_index(F.substring_index(rest, between, 1), second, -1)
        return one, two, F.substring_index(rest, between, -1)

    prefix, suffix, middle = parts(before, after)
    last, start, centre = parts(after, before)
    return (F.when(form == "plain", output).when(form == "psm", F.concat(prefix, middle, suffix))
            .otherwise(F.concat(start, centre, last)))


def document_fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Form, cuts and digests of the rearranged text of every document, and of the text restored from it."""
    docs = fill_in_middle(read_table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
