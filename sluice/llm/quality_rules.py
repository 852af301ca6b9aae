"""Quality rules with thresholds that adapt to each language and source.

Every text is measured once.  Two fixed base rules reject texts that are
very short or mostly repeat themselves.  The other limits are learned: KLL
quantile sketches summarize each measure per language and source.  Sketches
are mergeable, so Spark combines them from every partition without moving
rows.  A source's quartiles are averaged with those of its language, which
count as much as ``PRIOR_ROWS`` rows, and these with those of all rows in the
same way: a small source mostly follows its language, and one row more never
changes its limits much.  A text fails when a measure lies far outside the middle
half of its group; measures of an ordinary text never do, whatever the
share of junk (as long as it stays under a quarter).

Null and blank texts have no words and fail the base rules.  Null languages
and sources form groups of their own.  Repeated rows are judged alike.  An
empty table stays empty.  Columns of the input named like a measure are
replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.columns import let, without, words
from sluice.llm.storage import written

WINDOW = 8
PRIOR_ROWS = 200
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class AdaptiveRule:
    """A text fails when ``value`` exceeds the group's upper quartile (or, if
    two-sided, falls below the lower one) by more than ``reach`` times the
    quartile distance, which counts as ``least_spread`` at least."""

    name: str
    value: str
    least_spread: float
    reach: float = 4.0
    two_sided: bool = False


RULES = (
    AdaptiveRule("symbols_per_word", "n_symbols / n_words", 0.05),
    AdaptiveRule("word_length", "word_chars / n_words", 0.5, two_sided=True),
    AdaptiveRule("repeated_words", "n_repeat_words / n_words", 0.1),
    AdaptiveRule("repeated_lines", "n_dup_lines / n_lines", 0.1),
)


def window_hashes(tokens: Column, size: int = WINDOW) -> Column:
    """A hash of every run of ``size`` consecutive words."""
    starts = F.when(F.size(tokens) >= size, F.sequence(F.lit(0), F.size(tokens) - size)).otherwise(
        F.array().cast("array<int>"))
    return let(F.transform(tokens, lambda w: F.xxhash64(w)), lambda h: F.transform(
        starts, lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(size)])))


def covered_by_repeats(hashes: Column, size: int = WINDOW) -> Column:
    """How many words lie in a window that occurs twice or more."""

    def covered(ordered: Column) -> Column:
        repeated = F.filter(ordered, lambda x, j: F.coalesce(x["h"] == F.get(ordered, j - 1)["h"], F.lit(False))
                            | F.coalesce(x["h"] == F.get(ordered, j + 1)["h"], F.lit(False)))
        starts = F.array_sort(F.transform(repeated, lambda x: x["i"]))
        nothing = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        return F.aggregate(starts, nothing, lambda a, i: F.struct(
            (i + size).alias("end"), (a["n"] + i + size - F.greatest(a["end"], i)).alias("n")), lambda a: a["n"])

    pairs = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
        let(F.array_sort(pairs), covered))


def with_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with the measures of its texts, ``n_lines`` (lines with a word) and ``base_failed``."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    out = (
        without(docs, *MEASURES, "n_lines", "base_failed", "_words", "_lines", "_windows")
        .withColumns({"_words": words(F.col("text")), "_lines": F.transform(lines, lambda x: F.xxhash64(x))})
        .withColumn("_windows", window_hashes(F.col("_words")))
        .withColumns({
            "n_words": F.size("_words").cast("bigint"),
            "word_chars": F.length(F.array_join("_words", "")).cast("bigint"),
            "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("bigint"),
            "n_lines": F.size("_lines").cast("bigint"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
            "n_repeat_words": covered_by_repeats(F.col("_windows")).cast("bigint"),
        })
        .drop("_words", "_lines", "_windows")
    )
    return out.withColumn("base_failed", F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words"))


def adaptive_limits(measured: DataFrame, rules: tuple[AdaptiveRule, ...] = RULES,
                    prior_rows: int = PRIOR_ROWS) -> DataFrame:
    """Per (lang, source) the lowest and highest accepted value of each rule.

    One row per group, from the sketches of rows that pass the base rules.
    """
    sketches = [F.kll_sketch_agg_double(F.expr(f"CAST({r.value} AS DOUBLE)")).alias(r.name) for r in rules]
    merged = [F.kll_merge_agg_double(r.name).alias(r.name) for r in rules]
    own = written(measured.where("NOT base_failed").groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *sketches), "quality-sketches")
    lang = own.groupBy("lang").agg(F.sum("n").alias("n"), *merged)
    every = own.agg(*merged).first()  # one row of sketches

    def named(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(*[F.col(c).alias(f"{prefix}_{c}") for c in df.columns])

    groups = own.join(named(lang, "lang"), F.col("lang").eqNullSafe(F.col("lang_lang")), "left")

    def limits(rule: AdaptiveRule) -> list[Column]:
        def quartile(q: float) -> Column:
            wide = F.kll_sketch_get_quantile_double(F.lit(every[rule.name]).cast("binary"), F.lit(q))
            for n, sketch in (("lang_n", f"lang_{rule.name}"), ("n", rule.name)):
                own = F.kll_sketch_get_quantile_double(F.col(sketch), F.lit(q))
                wide = (F.col(n) * own + prior_rows * wide) / (F.col(n) + prior_rows)
            return wide

        low, high = quartile(0.25), quartile(0.75)
        slack = rule.reach * F.greatest(high - low, F.lit(rule.least_spread))
        floor = low - slack if rule.two_sided else F.lit(float("-inf"))
        return [floor.alias(f"{rule.name}_low"), (high + slack).alias(f"{rule.name}_high")]

    return groups.select("lang", "source", *[c for r in rules for c in limits(r)])


def judged(measured: DataFrame, rules: tuple[AdaptiveRule, ...] = RULES) -> DataFrame:
    """Rows of ``with_measures`` with ``kept``: whether they pass all rules.

    The measured rows are written once; sketches and verdicts read them.
    """
    measured = written(without(measured, "kept"), "quality-measures")
    limits = adaptive_limits(measured, rules).select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"), F.struct(*[
            F.struct(F.col(f"{r.name}_low").alias("low"), F.col(f"{r.name}_high").alias("high")).alias(r.name)
            for r in rules]).alias("_limits"))
    same_group = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    inside = F.lit(True)
    for r in rules:
        value = F.expr(r.value)
        inside &= value.between(F.col(f"_limits.{r.name}.low"), F.col(f"_limits.{r.name}.high"))
    kept = F.when(F.col("base_failed"), F.lit(False)).otherwise(F.coalesce(inside, F.lit(True)))
    return measured.join(limits, same_group, "left").withColumn("kept", kept).drop("_lang", "_source", "_limits")
