"""Document quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores what was measured
and one bit per failed rule, so that a policy (a named set of rules) is applied,
compared or changed later without reading the texts again.

Words are runs of anything but the six ASCII white-space characters. Missing
texts count as empty. All work is done by built-in column functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.tables import computed_once, read_table

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals"]

# Bit position of each rule. Positions are never reused, so old ledgers stay readable.
RULE_BITS = {
    "too_few_words": 0,
    "repeated_passages": 1,
    "many_symbols": 2,
    "repeated_lines": 3,
    "odd_word_length": 4,
    "mostly_capitals": 5,
}

# Rules that reject a document, by policy version.
POLICIES = {
    "v1": ["too_few_words", "repeated_passages"],
    "v2": ["too_few_words", "repeated_passages", "many_symbols", "repeated_lines",
           "odd_word_length", "mostly_capitals"],
}


def _rule_conditions() -> dict[str, Column]:
    """Column that is true where a document fails the rule."""
    n_words = F.col("n_words")
    return {
        "too_few_words": n_words < 20,
        "repeated_passages": 100 * F.col("n_repeat_words") > 30 * n_words,
        "many_symbols": 5 * F.col("n_symbols") > n_words,
        "repeated_lines": 10 * F.col("n_dup_lines") > n_words,
        "odd_word_length": (F.col("word_chars") < 2 * n_words) | (F.col("word_chars") > 20 * n_words),
        "mostly_capitals": 2 * F.col("n_capitals") > F.col("word_chars"),
    }


def _joined_hashes(hashes: Column, step: int) -> Column:
    """Each hash combined with the one ``step`` places later."""
    return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + step)))


def _repeated_words(windows: Column) -> Column:
    """Words covered by window starts (ascending positions), each word once."""
    covered = F.transform(windows, lambda start, i: F.least(
        F.lit(WINDOW), F.coalesce(F.get(windows, i + 1) - start, F.lit(WINDOW))))
    return F.aggregate(covered, F.lit(0).cast("bigint"), lambda total, n: total + n)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the columns of ``MEASURES``; columns of those names are replaced.

    ``n_repeat_words`` counts the words inside any 8-word window that occurs at
    least twice in the text. Windows are compared by 64-bit hash, made from the
    hashes of 1, 2 and 4 words; only texts with a repeated window are sorted to find
    where the repeats lie.
    """
    content = F.col("_text")
    lines = F.filter(F.split(content, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    steps = [
        {"_words": F.array_remove(F.split(content, SPACE), ""), "_lines": lines},
        {"n_words": F.size("_words").cast("bigint"),
         "word_chars": F.char_length(F.array_join("_words", "")).cast("bigint"),
         "n_symbols": F.regexp_count(content, F.lit(r"[#*$%&|<>]")).cast("bigint"),
         "n_capitals": F.regexp_count(content, F.lit(r"\p{Lu}")).cast("bigint"),
         "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
         "_hashes": F.transform("_words", lambda word: F.xxhash64(word))},
        *[{"_hashes": _joined_hashes(F.col("_hashes"), step)} for step in (1, 2, 4)],
        {"_windows": F.slice("_hashes", 1, F.greatest(F.size("_hashes") - (WINDOW - 1), F.lit(0)))},
        {"_sorted": F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))},
        {"_starts": F.sort_array(F.transform(
            F.filter("_sorted", lambda w, i:
                     (F.coalesce(F.get("_sorted", i - 1)["h"] == w["h"], F.lit(False)))
                     | (F.coalesce(F.get("_sorted", i + 1)["h"] == w["h"], F.lit(False)))),
            lambda w: w["i"]))},
        {"n_repeat_words": F.coalesce(_repeated_words(F.col("_starts")), F.lit(0).cast("bigint"))},
    ]
    source = docs.select(F.struct("*").alias("_row"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    measured = reduce(lambda df, columns: df.withColumns(columns), steps, source)
    return measured.select(*[F.col("_row")[c].alias(c) for c in docs.columns if c not in MEASURES], *MEASURES)


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with its measurements and ``failures``, a bit mask of failed rules."""
    bits = [F.when(failed, F.lit(1 << RULE_BITS[rule])).otherwise(F.lit(0))
            for rule, failed in _rule_conditions().items()]
    return measure(docs, text).withColumn(
        "failures", computed_once(reduce(lambda a, b: a.bitwiseOR(b), bits)).cast("int"))


def policy_mask(policy: str) -> int:
    """The bits that reject a document under a policy."""
    return sum(1 << RULE_BITS[rule] for rule in POLICIES[policy])


def passes(policy: str) -> Column:
    """True for ledger rows that break none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablations(rows: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: (rule, n_failed, n_only).

    ``n_failed`` counts the documents that fail the rule and ``n_only`` those that
    fail no other rule of the policy, which would stay if the rule were dropped.
    Documents are first counted per bit pattern, of which there are at most
    2 ** number of rules, whatever the number of documents.
    """
    patterns = (rows.groupBy(F.col("failures").bitwiseAND(F.lit(policy_mask(policy))).alias("mask"))
                .agg(F.count(F.lit(1)).alias("n")))
    rules = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(1 << RULE_BITS[rule]).alias("bit"))
                                for rule in POLICIES[policy]]))
    failed = F.col("mask").bitwiseAND(F.col("r.bit")) != 0
    return (patterns.select("mask", "n", rules.alias("r")).groupBy("r.rule")
            .agg(F.coalesce(F.sum(F.when(failed, F.col("n"))), F.lit(0)).alias("n_failed"),
                 F.coalesce(F.sum(F.when(F.col("mask") == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("n_only")))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements and verdict of the current policy for every document."""
    rows = ledger(read_table(spark, folder, "documents").select("doc_id", "text"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       (~passes("v1")).alias("base_failed"), passes("v2").alias("kept"), "failures")
