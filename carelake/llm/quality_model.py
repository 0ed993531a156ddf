"""Quality classifier made of rules over text statistics.

Shallow decision trees are grown on labelled documents. Every path from a root is a rule:
a conjunction of bounds on statistics. A logistic regression with a lasso penalty keeps
the few rules that matter and weighs them. The model is then one column expression, so
that scoring a corpus is a projection without Python.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.quality_rules import SPACE
from carelake.llm.tables import computed_once, read_table, stored

FEATURES = ["words", "word_length", "distinct_words", "distinct_lines", "capitals", "symbols", "marks", "digits"]

Condition = tuple[str, bool, float]  # statistic, whether it must be above, bound


@dataclass(frozen=True)
class Rule:
    """A conjunction of bounds and its weight in the score."""

    conditions: tuple[Condition, ...]
    weight: float

    def holds(self) -> Column:
        return reduce(lambda a, b: a & b, [F.col(name) > bound if above else F.col(name) <= bound
                                           for name, above, bound in self.conditions])


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules and an intercept on the log-odds scale."""

    intercept: float
    rules: tuple[Rule, ...]

    def score(self) -> Column:
        """Probability of good quality, from the columns of ``FEATURES``."""
        total = reduce(lambda a, b: a + b, [F.when(rule.holds(), F.lit(rule.weight)).otherwise(F.lit(0.0))
                                            for rule in self.rules], F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the columns of ``FEATURES``, replacing columns of those names.

    All are shares of the words or characters of the whole text but for ``words``, the
    logarithm of the word count, and ``word_length``, the mean. A missing or empty text
    has zeros.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    size = F.greatest(F.char_length(content), F.lit(1))

    def share(pattern: str) -> Column:
        return 1 - F.char_length(F.regexp_replace(content, pattern, "")) / size - F.when(content == "", 1).otherwise(0)

    count = F.greatest(F.size("_words"), F.lit(1))
    lines = F.split(content, "\n")
    return (docs.withColumn("_words", F.array_remove(F.split(content, SPACE), ""))
            .withColumns({
                "words": F.log1p(F.size("_words").cast("double")),
                "word_length": F.char_length(F.array_join("_words", "")) / count,
                "distinct_words": F.size(F.array_distinct("_words")) / count,
                "distinct_lines": F.when(content == "", 0.0).otherwise(F.size(F.array_distinct(lines)) / F.size(lines)),
                "capitals": share(r"\p{Lu}+"), "symbols": share(r"[#*$%&|<>]+"), "marks": share(r"[!?]+"),
                "digits": share(r"[0-9]+")})
            .drop("_words"))


def _paths(node, conditions: tuple[Condition, ...] = ()) -> list[tuple[Condition, ...]]:
    """The conditions that lead to every node of a tree below its root."""
    below = [conditions] if conditions else []
    if node.subtreeDepth() == 0:
        return below
    name, bound = FEATURES[node.split().featureIndex()], node.split().threshold()
    return (below + _paths(node.leftChild(), (*conditions, (name, False, bound)))
            + _paths(node.rightChild(), (*conditions, (name, True, bound))))


def fit_rules(labelled: DataFrame, label: str = "label", trees: int = 12, depth: int = 3,
              penalty: float = 0.002, seed: int = 7) -> RuleEnsemble:
    """Fit a rule ensemble to statistics with a 0/1 label.

    ``labelled`` should be a stored table: it is read several times. Without both
    labels there is nothing to learn and the score is the share of label 1.
    """
    rows = labelled.where(F.col(label).isin(0, 1)).select(*FEATURES, F.col(label).cast("double").alias("label"))
    total, good = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if good in (0, total):
        share = (good + 1) / (total + 2)
        return RuleEnsemble(math.log(share / (1 - share)), ())
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, subsamplingRate=0.7,
                                    featureSubsetStrategy="onethird").fit(vectors)
    paths = sorted({tuple(sorted(path)) for tree in forest.trees for path in _paths(tree._java_obj.rootNode())})
    names = [f"rule{i}" for i in range(len(paths))]
    truths = rows.select("label", *[Rule(path, 0.0).holds().cast("double").alias(name)
                                    for path, name in zip(paths, names)])
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(
        VectorAssembler(inputCols=names, outputCol="features").transform(truths))
    weights = lasso.coefficients.toArray().tolist()
    return RuleEnsemble(float(lasso.intercept), tuple(Rule(p, w) for p, w in zip(paths, weights) if w))


# Labelled documents that a model learns from; more add little to rules of a few statistics.
TRAINING_ROWS = 20_000


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents whose labels are kept for evaluation."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def train_quality_model(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> RuleEnsemble:
    """Learn ``labels.quality`` from at most ``rows`` labelled documents outside the held-out fifth.

    Which rows are taken depends on a hash of doc_id alone. Labels other than 0 and 1 are ignored.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
    sample = (usable.select("doc_id", F.col("quality").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows))
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # at most ``rows`` pairs of numbers
    return fit_rules(stored(text_statistics(texts).select("label", *FEATURES), "quality-sample"))


def score_documents(docs: DataFrame, model: RuleEnsemble, text: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the model's score of each text; an existing column ``name`` is replaced."""
    source = docs.withColumn("_row", F.struct(*docs.columns)).select("_row", F.col(f"_row.{text}").alias("_text"))
    kept = [F.col("_row")[column].alias(column) for column in docs.columns if column != name]
    return text_statistics(source, "_text").select(*kept, computed_once(model.score()).alias(name))


def document_quality(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Quality score and prediction for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = train_quality_model(docs, read_table(spark, folder, "labels"))
    return score_documents(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
