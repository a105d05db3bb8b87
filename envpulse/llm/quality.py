"""A text quality classifier made of a few readable rules.

Small decision trees are grown on text statistics; every path in them is a rule
such as "few capitals and few marks".  A logistic regression with an L1 penalty
weighs the rules and drops most.  The rest becomes one Spark column expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from envpulse.llm.batches import saved

#: About how many labelled rows are learned from.
SAMPLE_ROWS = 20_000
TREES, DEPTH, PENALTY = 12, 3, 0.001

STATISTICS = ["capitals", "marks", "digits", "spaces", "word_length", "distinct_words", "words"]
#: (statistic, at most, threshold): one condition of a rule.
Condition = tuple[str, bool, float]


def statistics(text: Column) -> Column:
    """Statistics of a whole text as a struct of doubles; null counts as empty."""
    def of(x: Column) -> Column:
        size = F.greatest(F.length(x), F.lit(1))
        share = lambda pattern: F.regexp_count(x, F.lit(pattern)) / size
        counted = F.transform(F.array(F.split(F.lower(x), r"\s+")), lambda w: F.struct(
            (F.size(F.array_distinct(w)) / F.size(w)).alias("distinct_words"), F.size(w).cast("double").alias("words")))[0]
        return F.transform(F.array(counted), lambda c: F.struct(
            share(r"[\p{Lu}]").alias("capitals"), share(r"[^\p{L}\p{N}\s]").alias("marks"), share(r"[0-9]").alias("digits"),
            share(r"\s").alias("spaces"), (F.length(x) / c.words).alias("word_length"), c.distinct_words.alias("distinct_words"), c.words.alias("words")))[0]

    return F.transform(F.array(F.coalesce(text, F.lit(""))), of)[0]


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; a text's score is the logistic function of the weights of those that hold."""

    base: float
    rules: tuple[tuple[tuple[Condition, ...], float], ...]

    def score(self, text: Column) -> Column:
        """0 to 1, larger where label 1 is likelier."""
        def weigh(s: Column) -> Column:
            total = F.lit(self.base)
            for rule, weight in self.rules:
                total = total + F.when(holds(rule, s), weight).otherwise(0.0)
            return 1 / (1 + F.exp(-total))

        return F.transform(F.array(statistics(text)), weigh)[0]


def holds(rule: tuple[Condition, ...], s: Column) -> Column:
    met = F.lit(True)
    for name, at_most, threshold in rule:
        met = met & (s[name] <= threshold if at_most else s[name] > threshold)
    return met


def tree_paths(node, before: tuple[Condition, ...] = ()) -> list[tuple[Condition, ...]]:
    """The conditions that lead to each node under the root of a fitted tree."""
    paths = [before] if before else []
    if node.subtreeDepth() > 0:
        name, threshold = STATISTICS[node.split().featureIndex()], float(node.split().threshold())
        paths += tree_paths(node.leftChild(), (*before, (name, True, threshold)))
        paths += tree_paths(node.rightChild(), (*before, (name, False, threshold)))
    return paths


def fit_rules(labelled: DataFrame, *, text: str = "text", label: str = "label") -> RuleEnsemble:
    """Learn from rows with a label of 0 or 1; others are left out.

    Above ``SAMPLE_ROWS`` rows, a share of them chosen by a hash of the whole row
    is used, so that copies of a text with other ids are drawn one by one.  With
    only one label among all rows or those drawn, or no rows, the score is constant.
    """
    drawn_by = F.pmod(F.xxhash64(F.to_json(F.struct("*")), F.lit("quality sample")), F.lit(1_000_000))
    rows = labelled.select(F.col(text).alias("text"), F.col(label).cast("double").alias("label"), drawn_by.alias("draw")).where("label in (0, 1)")
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        return RuleEnsemble({0.0: -5.0, 1.0: 5.0}.get(next(iter(counts), None), 0.0), ())
    share = min(1.0, SAMPLE_ROWS / sum(counts.values()))
    sample = rows.where(F.col("draw") < share * 1_000_000)
    learned = saved(sample.select("label", statistics(F.col("text")).alias("s")))
    if learned.select("label").distinct().count() < 2:
        return RuleEnsemble(log(counts[1.0] / counts[0.0]), ())
    vectors = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(learned.select("label", "s.*"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=7, featureSubsetStrategy="onethird").fit(vectors)
    rules = sorted({p for tree in forest.trees for p in tree_paths(tree._call_java("rootNode"))})
    if not rules:
        return RuleEnsemble(0.0, ())
    columns = [f"rule{k}" for k in range(len(rules))]
    met = learned.select("label", *[holds(r, F.col("s")).cast("double").alias(c) for r, c in zip(rules, columns)])
    model = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=50, standardization=False).fit(
        VectorAssembler(inputCols=columns, outputCol="features").transform(met))
    kept = tuple((r, float(w)) for r, w in zip(rules, model.coefficients) if w)
    return RuleEnsemble(float(model.intercept), kept)
