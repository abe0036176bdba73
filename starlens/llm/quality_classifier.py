"""An interpretable rule-ensemble (RuleFit) quality classifier over text statistics.

Every path from the root of a shallow tree is a candidate rule, a conjunction of thresholds. An
L1-regularized logistic regression weights the candidates and sets most weights to zero. The rest
compile to a single column expression, so scoring runs entirely in the JVM. See Friedman and
Popescu, "Predictive learning via rule ensembles", Annals of Applied Statistics, 2008.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    expr,
    regexp_replace,
    split,
    struct,
    when,
)

from starlens.llm.frames import deterministic_sample, temp_column_name, sanitize_text
from starlens.operators.lookups import MaterializedLookup
from starlens.sources.storage import materialize, spill

MAX_TRAINING_ROWS = 30_000
ACCEPT_THRESHOLD = 0.3


def _char_count_sql(column: str, char_class: str) -> str:
    return rf"length(regexp_replace({column}, r'[^{char_class}]+', ''))"


# (numerator, denominator) SQL for each feature, in terms of `text`, `words`, `lines` and `marks`
# (the text without spaces and lowercase or caseless letters).
STATISTICS = {
    "log_words": ("ln(1 + size(words))", "1"),
    "word_length": ("length(text)", "size(words)"),
    "line_length": ("size(words)", "size(lines)"),
    "distinct_words": ("size(array_distinct(words))", "size(words)"),
    "distinct_lines": ("size(array_distinct(lines))", "size(lines)"),
    "stutters": (
        r"regexp_count(text, r'(?<!\S)(\S++)\s++(?=\1(?!\S))')",
        "size(words)",
    ),
    "capitals": (_char_count_sql("marks", r"\p{Lu}"), "length(text)"),
    "digits": (_char_count_sql("marks", r"\p{N}"), "length(text)"),
    "symbols": (_char_count_sql("marks", r"\p{S}#*%&@_\\"), "size(words)"),
    "exclamations": (_char_count_sql("marks", "!?"), "size(words)"),
    "stops": (_char_count_sql("marks", ".,;:"), "size(words)"),
}

# A conjunction of (statistic, low, high) conditions, each requiring a value in (low, high].
Rule = tuple[tuple[str, float, float], ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of good quality as an intercept plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, stats_col: str) -> Column:
        """Build the probability expression over a struct column from `with_text_statistics`."""
        terms = [
            f"if({_rule_to_sql(rule, f'{stats_col}.')}, {weight!r}D, 0D)"
            for rule, weight in self.weights.items()
        ]
        return expr(f"1 / (1 + exp(-({' + '.join([f'{self.intercept!r}D', *terms])})))")

    def __str__(self) -> str:
        ranked_rules = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        lines = [
            f"{weight:+.3f} if {_rule_to_sql(rule)}" for rule, weight in ranked_rules
        ]
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def with_text_statistics(docs: DataFrame, output_col: str) -> DataFrame:
    """Add the `STATISTICS` of the full `text` as a struct column. A zero denominator yields 0."""
    text_parts = struct(
        sanitize_text(),
        array_remove(split(sanitize_text(), r"\s+"), "").alias("words"),
        array_remove(split(sanitize_text(), "\n"), "").alias("lines"),
        regexp_replace(sanitize_text(), r"[ \p{Ll}\p{Lo}]+", "").alias("marks"),
    )
    ratios_sql = ", ".join(
        f"'{statistic}', cast({numerator} AS double) / greatest({denominator}, 1)"
        for statistic, (numerator, denominator) in STATISTICS.items()
    )
    qualified_sql = re.sub(r"(?<=\()(text|words|lines|marks)\b", r"part.\1", ratios_sql)

    # The explode stops the optimizer from inlining this work into every rule or filter that uses it.
    stats_expr = expr(
        f"explode(transform(array({output_col}), part -> named_struct({qualified_sql})))"
    )
    return docs.withColumn(output_col, text_parts).withColumn(output_col, stats_expr)


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    num_trees: int = 16,
    max_depth: int = 3,
    l1_penalty: float = 3e-4,
) -> RuleEnsemble:
    """Fit a rule ensemble on at most `max_rows` documents whose `quality` in `labels` is 0 or 1.

    Null ids and other label values are ignored. Duplicate labels count once, and conflicting labels
    are both kept. If either class is missing, the model has no rules, only the smoothed class prior.
    """
    train_df = _sample_training_examples(docs, labels, max_rows)
    class_counts = dict(train_df.groupBy("label").count().collect())
    prior_model = RuleEnsemble(
        math.log((class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 1)), {}
    )
    if len(class_counts) < 2:
        return prior_model
    forest = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, maxBins=128, seed=42
    ).fit(
        train_df.select("label", array_to_vector(array(*STATISTICS)).alias("features"))
    )
    rules = sorted(
        {
            rule
            for tree in forest.trees
            for rule in extract_tree_rules(tree.toDebugString)
        }
    )
    if not rules:
        return prior_model

    # Most examples match the same rules, so fit on distinct indicator vectors weighted by count.
    indicators_sql = ", ".join(
        f"cast({_rule_to_sql(rule)} AS tinyint)" for rule in rules
    )
    indicator_counts_df = train_df.groupBy(
        "label", expr(f"array({indicators_sql}) AS met")
    ).count()
    weighted_df = indicator_counts_df.coalesce(1).sortWithinPartitions("label", "met")
    lasso = LogisticRegression(
        regParam=l1_penalty,
        elasticNetParam=1.0,
        standardization=False,
        weightCol="count",
        maxIter=80,
    ).fit(
        materialize(
            weighted_df.select(
                "label", "count", array_to_vector("met").alias("features")
            )
        )
    )
    weights = zip(rules, lasso.coefficients.toArray().tolist())
    return RuleEnsemble(
        lasso.intercept, {rule: weight for rule, weight in weights if weight}
    )


def score_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = ACCEPT_THRESHOLD
) -> DataFrame:
    """Add `score`, the probability of good quality, and `predicted`, 1 if `score >= threshold`.

    The score depends only on the text, so identical texts get identical scores. Null or blank texts
    score 0, and long texts are not truncated. Other columns pass through, and empty input returns
    an empty result.
    """
    scored_df = _with_score(docs, model, "score")
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = ACCEPT_THRESHOLD
) -> DataFrame:
    """Filter to the rows that `score_quality` accepts, leaving the schema unchanged."""
    score_col = temp_column_name(docs)
    return (
        _with_score(docs, model, score_col)
        .filter(col(score_col) >= threshold)
        .drop(score_col)
    )


def extract_tree_rules(debug_string: str) -> Iterator[Rule]:
    """Yield the path to each node in an MLlib tree debug string, merging splits on one feature."""
    feature_names = list(STATISTICS)
    paths: dict[int, dict] = {}
    branches = re.findall(
        r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", debug_string, re.M
    )
    for indent, feature_index, op, threshold in branches:
        name = feature_names[int(feature_index)]
        parent_path = paths.get(len(indent) - 1, {})
        low, high = parent_path.get(name, (-math.inf, math.inf))
        bounds = (low, float(threshold)) if op == "<=" else (float(threshold), high)
        path = paths[len(indent)] = {**parent_path, name: bounds}
        yield tuple((statistic, *path[statistic]) for statistic in sorted(path))


def _rule_to_sql(rule: Rule, prefix: str = "") -> str:
    return " AND ".join(
        f"{prefix}{name} {op} {bound!r}D"
        for name, low, high in rule
        for op, bound in ((">", low), ("<=", high))
        if math.isfinite(bound)
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return sampled labels and statistics, sorted in one partition for reproducible training."""
    valid_labels_df = labels.filter("quality IN (0, 1)").selectExpr(
        "doc_id", "double(quality) AS label"
    )
    matched_labels_df = valid_labels_df.distinct().join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    sampled_labels_df = MaterializedLookup(
        deterministic_sample(spill(matched_labels_df), max_rows)
    ).hinted
    labelled_df = docs.select("doc_id", "text").join(sampled_labels_df, "doc_id")
    stats_df = with_text_statistics(labelled_df, "statistics").select(
        "doc_id", "label", "statistics"
    )
    deduplicated_df = stats_df.groupBy("doc_id", "label").agg(
        F.min("statistics").alias("statistics")
    )
    train_df = deduplicated_df.select("label", "statistics.*").repartition(1)
    return materialize(train_df.sortWithinPartitions(*train_df.columns))


def _with_score(docs: DataFrame, model: RuleEnsemble, output_col: str) -> DataFrame:
    score = when(
        col(f"{output_col}.log_words") > 0, model.probability(output_col)
    ).otherwise(0.0)
    return with_text_statistics(docs, output_col).withColumn(output_col, score)
