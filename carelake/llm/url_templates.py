"""URL verdicts from rules and, where no rule fits, from path templates learned per host.

Pages that a rule decides serve as labelled examples. For every host the path segments
form a tree. Branches whose share of blocked pages does not differ clearly from that of
their parent become ``*``, however many there are and however deep they lie. Each
remaining template blocks its pages if the share of blocked examples, smoothed towards
the overall share, is high.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.tables import read_table, stored
from carelake.operators.frames import join_per_key

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}

CLEAR_DIFFERENCE = 3  # standard errors between a branch and its parent
PRIOR_PAGES = 5       # weight of the overall share, in pages
BLOCK_SHARE = 0.8

JUDGED = ["host", "path", "rule", "template", "verdict"]

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z only) and path without query or fragment; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)\z", 1), F.lit(""))
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), CAPITALS, CAPITALS.lower()),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is the page's or a parent domain and whose path begins the page's."""
    def fits(rule: str) -> Column:
        domain, slash, start = rule.partition("/")
        return ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)

    ordered = sorted(rules, key=lambda rule: (-len(rule), rule))
    return F.coalesce(*[F.when(fits(rule), F.lit(rule)) for rule in ordered], F.lit(None).cast("string"))


def _templates(shapes: DataFrame) -> DataFrame:
    """``shapes`` (host, shape, labelled, blocked) with the template of each shape.

    Goes down one segment at a time. Below a template whose examples all have the same
    verdict, or that has none, no branch can differ, so its paths are finished at once.
    """
    current = shapes.withColumn("template", F.lit(""))
    finished = []
    for level in count():
        current = current.withColumn("segment", F.get("shape", F.lit(level)))
        branches = (current.where(F.col("segment").isNotNull()).groupBy("host", "template", "segment")
                    .agg(F.sum("labelled").alias("examples"), F.sum("blocked").alias("bad")))
        mixed = (branches.groupBy("host", "template").agg(F.sum("examples").alias("all"), F.sum("bad").alias("all_bad"))
                 .where((F.col("all_bad") > 0) & (F.col("all_bad") < F.col("all")))
                 .select("host", "template", (F.col("all_bad") / F.col("all")).alias("share")))
        # Both sides of the comparison are multiplied by the number of examples, which can be 0.
        apart = F.abs(F.col("bad") - F.col("share") * F.col("examples"))
        # One page more or less is never clear, however rare blocked pages are.
        clear = apart - 1 > CLEAR_DIFFERENCE * F.sqrt(F.col("share") * (1 - F.col("share")) * F.col("examples"))
        steps = join_per_key(branches, mixed, ["host", "template"]).select("host", "template", "segment", clear.alias("own"))
        step = (F.when(F.col("own"), F.concat(F.lit("/"), F.replace("segment", F.lit("*"), F.lit("%2A"))))
                .when(~F.col("own"), "/*").otherwise(F.repeat(F.lit("/*"), F.size("shape") - level)))
        current = stored(current.join(steps, ["host", "template", "segment"], "left").select(
            *shapes.columns, F.concat("template", step).alias("template"),
            (F.col("own").isNotNull() & (F.size("shape") > level + 1)).alias("deeper")), "url-templates")
        finished.append(current.where(~F.col("deeper")).drop("deeper"))
        current = current.where("deeper").drop("deeper")
        if current.isEmpty():
            return reduce(DataFrame.union, finished)


def judge_urls(pages: DataFrame, rules: dict[str, str], url: str = "url") -> DataFrame:
    """``pages`` with the columns of ``JUDGED``; columns of those names are replaced.

    A missing URL has an empty host and path and, like every page without examples
    near it, gets the verdict of the overall share of blocked examples.
    """
    host, path = split_url(F.col(url))
    shaped = (pages.select(F.struct("*").alias("row"), host.alias("host"), path.alias("path"))
              .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
              .withColumn("shape", F.filter(F.split("path", "/"), lambda s: s != "")))
    verdicts = F.coalesce(*[F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()],
                          F.lit(None).cast("string"))
    shapes = stored(shaped.groupBy("host", "shape").agg(
        F.count("rule").alias("labelled"), F.count(F.when(verdicts == "block", 1)).alias("blocked")), "url-shapes")
    templates = _templates(shapes)
    labelled, blocked = shapes.agg(F.coalesce(F.sum("labelled"), F.lit(0)), F.coalesce(F.sum("blocked"), F.lit(0))).first()
    prior = (blocked + 1) / (labelled + 2)
    purity = (F.sum("blocked") + PRIOR_PAGES * prior) / (F.sum("labelled") + PRIOR_PAGES)
    judged = templates.groupBy("host", "template").agg((purity >= BLOCK_SHARE).alias("bad"))
    known = join_per_key(templates.select("host", "shape", "template"), judged, ["host", "template"])
    return (shaped.join(known, ["host", "shape"], "left")
            .withColumn("verdict", F.coalesce(verdicts, F.when(F.col("bad"), "block").otherwise("allow")))
            .select(*[F.col("row")[c].alias(c) for c in pages.columns if c not in JUDGED], *JUDGED))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    judged = judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "template")
