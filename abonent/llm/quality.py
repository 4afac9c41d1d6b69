"""Document quality by a sparse ensemble of rules.

Every document is reduced to a few statistics of its text. A forest of shallow
trees over them suggests rules: each path from a root to a node is a
conjunction of comparisons. A logistic regression with lasso penalty weighs the
rules and drops most. What remains is compiled into one column expression, so
scoring needs no model at run time and a score can be read rule by rule.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from py4j.java_gateway import JavaObject
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE = 200_000  # labelled documents that the rules are learnt from, at most
TREES, DEPTH = 30, 3
PENALTY = 0.0005


def statistics(text: str) -> dict[str, Column]:
    """Statistics of a text column; null counts as the empty text."""
    t = F.coalesce(F.col(text), F.lit(""))
    count = lambda pattern: F.regexp_count(t, F.lit(pattern)).cast("double")
    size = F.greatest(F.char_length(t), F.lit(1)).cast("double")
    words, lines = F.split(t, r"\s+"), F.split(t, "\n")
    n_words, n_lines = F.size(words).cast("double"), F.size(lines).cast("double")
    return {
        "length": F.log1p(F.char_length(t).cast("double")),
        "letters": 1 - count(r"\P{L}") / size,
        "capitals": count(r"\p{Lu}") / size,
        "digits": count(r"\p{N}") / size,
        "symbols": count(r"[\p{S}#%&*@\\/_{}\[\]]") / size,
        "stops": count(r"[.!?]") / n_words,
        "calls": count(r"[!?]") / n_words,
        "commas": count(r"[,;:]") / n_words,
        "word_length": size / n_words,
        "line_length": F.log1p(size / n_lines),
        "distinct_words": F.size(F.array_distinct(words)) / n_words,
        "distinct_lines": F.size(F.array_distinct(lines)) / n_lines,
    }


@dataclass(frozen=True)
class Rule:
    """All comparisons hold: (statistic, whether at most, threshold)."""

    tests: tuple[tuple[str, bool, float], ...]

    def column(self) -> Column:
        each = [F.col(name) <= value if at_most else F.col(name) > value for name, at_most, value in self.tests]
        return reduce(Column.__and__, each)

    def __str__(self) -> str:
        return " and ".join(f"{name} {'<=' if at_most else '>'} {value:.4g}" for name, at_most, value in self.tests)


@dataclass(frozen=True)
class RuleModel:
    base: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """Probability of label 1, over columns named like the statistics."""
        marks = [F.when(rule.column(), F.lit(w)).otherwise(F.lit(0.0)) for rule, w in self.weights.items()]
        return 1 / (1 + F.exp(-reduce(Column.__add__, marks, F.lit(self.base))))


def _paths(node: JavaObject, names: list[str], tests: dict[tuple[str, bool], float]) -> set[Rule]:
    """The rules of all nodes below one; of several tests of a statistic the tightest counts."""
    rules = {Rule(tuple((name, at_most, value) for (name, at_most), value in sorted(tests.items())))} if tests else set()
    if node.subtreeDepth():
        name, value = names[node.split().featureIndex()], node.split().threshold()
        for at_most, child in ((True, node.leftChild()), (False, node.rightChild())):
            rules |= _paths(child, names, tests | {(name, at_most): value})
    return rules


def fit_rules(
    labelled: DataFrame, names: list[str], label: str, trees: int = TREES, depth: int = DEPTH, penalty: float = PENALTY
) -> RuleModel:
    """Learn rules over the statistics ``names`` from rows whose ``label`` is 0 or 1.

    Rows without a label are left out. Where only one label occurs, or none,
    the model has no rules and its score is the smoothed share of label 1.
    """
    rows = labelled.filter(F.col(label).isin(0, 1)).select(
        F.col(label).cast("double").alias("label"), *names, array_to_vector(F.array(*names)).alias("features")
    )
    seen = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    good, bad = seen.get(1.0, 0), seen.get(0.0, 0)
    if not good or not bad:
        return RuleModel(math.log((good + 1) / (bad + 1)), {})
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, maxBins=64, subsamplingRate=0.5, seed=7).fit(rows)
    found = set().union(*(_paths(tree._java_obj.rootNode(), names, {}) for tree in forest.trees))
    rules = sorted(found, key=str)
    marks = F.array(*[r.column().cast("double") for r in rules])
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=50, tol=1e-4)
    fitted = lasso.fit(rows.select("label", array_to_vector(marks).alias("features")))
    weights = {r: float(w) for r, w in zip(rules, fitted.coefficients, strict=True) if w}
    return RuleModel(float(fitted.intercept), weights)


def sample_of(labelled: DataFrame, id_col: str, most: int = SAMPLE) -> DataFrame:
    """About ``most`` rows chosen by a hash of their id; all, where there are fewer."""
    count = labelled.count()
    if count <= most:
        return labelled
    return labelled.filter(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < int(1_000_000 * most / count))
