"""Quality rules with adaptive thresholds per language and source.

German words are longer than English ones, and forums are more repetitive than encyclopedias, so a
fixed threshold is too strict for some groups and too lax for others. Each group's thresholds are
instead derived from its own interquartile range (IQR). Quartiles are estimated from logarithmic
histograms (DDSketch; Masson, Rim and Lee, 2019), which merge by summing counts and are therefore
independent of partitioning.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    explode,
    greatest,
    isnotnull,
    lit,
    log,
    map_from_entries,
    max_by,
    size,
    struct,
    try_divide,
    when,
)

from orderloom.llm.frames import pack_rows, unpack_rows
from orderloom.operators.skew import lookup
from orderloom.scratch import cut_lineage

# Ratio between consecutive bucket boundaries; gives quantiles within 1% relative error.
_BUCKET_GROWTH_FACTOR = 1.02
_BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


@dataclass(frozen=True)
class Rule:
    """A threshold rule on the ratio of two text statistics.

    ``least_spread`` is a lower bound on the IQR. Without it, a group in which most texts have no
    symbols would reject every text that has one.
    """

    name: str
    part: str
    whole: str
    least_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        """Return the ratio, or null for a text without words."""
        return try_divide(self.part, self.whole)


RULES = (
    Rule("word_length", "word_chars", "n_words", 0.5, two_sided=True),
    Rule("symbols", "n_symbols", "n_words", 0.03),
    Rule("capitals", "n_capitals", "word_chars", 0.05),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", 0.1),
    Rule("repeated_words", "n_repeat_words", "n_words", 0.1),
)


def apply_quality_rules(
    text_stats: DataFrame,
    group_cols: Sequence[str] = ("lang", "source"),
    rules: Sequence[Rule] = RULES,
    *,
    reach: float = 3.0,
    min_docs: int = 50,
) -> DataFrame:
    """Add ``base_failed``, ``broken_rules`` and ``kept`` to a DataFrame of text statistics.

    A text fails the base check if it has fewer than 50 words or more than half are repeated. It
    violates a rule if its ratio is more than ``reach`` IQRs beyond its group's quartiles; a value
    equal to the threshold passes. ``kept`` is true if the text passes every check. The input is
    materialized once in the shared directory, so drop any columns you don't need first.

    Null is treated as a regular group value. A text without words fails the base check and violates
    no rules. Duplicate rows are counted and evaluated individually. Output columns replace existing
    columns of the same name, and empty input returns an empty DataFrame.
    """
    materialized_stats = cut_lineage(text_stats)
    sketches = cut_lineage(sketch_ratios(materialized_stats, group_cols, rules))
    thresholds = fit_thresholds(sketches, rules, reach=reach, min_docs=min_docs)
    return apply_thresholds(materialized_stats, thresholds, group_cols, rules)


def sketch_ratios(
    text_stats: DataFrame, group_cols: Sequence[str], rules: Sequence[Rule]
) -> DataFrame:
    """Build a quantile sketch per group and rule, as rows of ``group, rule, bucket, docs``.

    ``group`` is an array of the ``group_cols`` values as strings. Zero ratios go in the null
    bucket. To merge sketches from several corpora, union their rows.
    """
    ratios = create_map(
        *(expr for rule in rules for expr in (lit(rule.name), rule.value()))
    )
    bucket = when(col("value") > 0, ceil(log(_BUCKET_GROWTH_FACTOR, "value")))
    return (
        text_stats.select(
            _group_key(group_cols).alias("group"),
            explode(ratios).alias("rule", "value"),
        )
        .filter(isnotnull("value"))
        .groupBy("group", "rule", bucket.alias("bucket"))
        .agg(count("*").alias("docs"))
    )


def fit_thresholds(
    sketches: DataFrame, rules: Sequence[Rule], *, reach: float, min_docs: int
) -> DataFrame:
    """Compute the ``low`` and ``high`` thresholds for each ``group`` and ``rule``.

    A group with fewer than ``min_docs`` texts falls back to the merged sketches of its parent
    level: first its language, then the whole corpus.
    """
    prefixes = F.expr(
        "transform(sequence(0, size(`group`)), n -> slice(`group`, 1, n))"
    )
    exploded = sketches.withColumn("scope", explode(prefixes))
    merged = exploded.groupBy("scope", "rule", "bucket").agg(
        F.sum("docs").alias("docs")
    )
    eligible_scopes = _estimate_quartiles(merged).filter(
        (col("docs") >= min_docs) | (size("scope") == 0)
    )

    group_quartiles = (
        lookup(
            exploded.select("group", "scope", "rule").distinct(),
            eligible_scopes,
            ["scope", "rule"],
        )
        .groupBy("group", "rule")
        .agg(*(max_by(name, size("scope")).alias(name) for name in ("lower", "upper")))
    )
    min_iqr = coalesce(
        *(when(col("rule") == rule.name, rule.least_spread) for rule in rules)
    )
    margin = reach * greatest(col("upper") - col("lower"), min_iqr)
    is_two_sided = col("rule").isin([rule.name for rule in rules if rule.two_sided])
    return group_quartiles.select(
        "group",
        "rule",
        when(is_two_sided, col("lower") - margin).otherwise(-math.inf).alias("low"),
        (col("upper") + margin).alias("high"),
    )


def apply_thresholds(
    text_stats: DataFrame,
    thresholds: DataFrame,
    group_cols: Sequence[str],
    rules: Sequence[Rule],
) -> DataFrame:
    """Evaluate each row against its group's thresholds. Rules without thresholds pass."""
    by_rule = map_from_entries(collect_list(struct("rule", struct("low", "high"))))
    group_thresholds = cut_lineage(
        thresholds.groupBy("group").agg(by_rule.alias("limits"))
    )
    packed_stats = pack_rows(
        text_stats,
        group=_group_key(group_cols),
        base_failed=F.expr(_BASE_FAILURE_CONDITION),
        ratios=struct(*(rule.value().alias(rule.name) for rule in rules)),
    )

    def flag_violation(name: str) -> Column:
        bounds = col("limits")[name]
        return when(~col("ratios")[name].between(bounds["low"], bounds["high"]), name)

    violations = array_compact(array(*(flag_violation(rule.name) for rule in rules)))
    results = (
        lookup(packed_stats, group_thresholds, ["group"], "left")
        .withColumn("broken_rules", violations)
        .withColumn("kept", ~col("base_failed") & (size("broken_rules") == 0))
    )
    return unpack_rows(results, "base_failed", "broken_rules", "kept")


def _group_key(group_cols: Sequence[str]) -> Column:
    return array(*(col(name).cast("string") for name in group_cols)).cast(
        "array<string>"
    )


def _estimate_quartiles(sketches: DataFrame) -> DataFrame:
    """Estimate the lower and upper quartiles for each scope and rule.

    Each window partition holds one sketch: at most about 2,000 buckets, regardless of group size.
    """
    window = Window.partitionBy("scope", "rule")
    cdf = F.sum("docs").over(window.orderBy("bucket")) / F.sum("docs").over(window)
    bucket_value = coalesce(
        2 * F.pow(lit(_BUCKET_GROWTH_FACTOR), "bucket") / (_BUCKET_GROWTH_FACTOR + 1),
        lit(0.0),
    )
    return (
        sketches.withColumn("share", cdf)
        .groupBy("scope", "rule")
        .agg(
            F.sum("docs").alias("docs"),
            F.min(when(col("share") >= 0.25, bucket_value)).alias("lower"),
            F.min(when(col("share") >= 0.75, bucket_value)).alias("upper"),
        )
    )
