"""Keep or reject documents by a short list of rules learned from labels.

Each rule is a conjunction of thresholds on statistics of the text, such as
``repeat_share > 0.31 and mark_share > 0.02``.  Sequential covering learns them
one after another: a rule grows by the condition that best separates the bad
documents still uncovered from the good ones, is pruned on labelled documents
that it did not grow on, and then removes what it covers.  The result is an
ordered Spark conditional expression that a reader can check line by line.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gearwatch.functions.expressions import with_evaluated_once
from gearwatch.llm.corpus import read_documents, words
from gearwatch.session import discard, materialize, table_path

SYMBOLS = "#*$%&|<>"
MARKS = "!?"
REPEAT_WINDOW = 5
MIN_WORDS, MAX_REPEAT_PERCENT = 10, 20

#: Shares the rules may test, as SQL over the counts; each is defined for texts of any length.
FEATURES = {
    "symbol_share": "n_symbols / greatest(n_words, 1)",
    "mark_share": "n_marks / greatest(n_words, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "distinct_share": "n_distinct_words / greatest(n_words, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "mean_word_chars": "word_chars / greatest(n_words, 1)",
}
#: Thresholds tried per feature, conditions per rule and rules per list.
CUTS, MOST_CONDITIONS, MOST_RULES = 32, 4, 8
#: A rule must be right about this share of the labelled documents it covers.
PRECISION = 0.9
#: ... and cover this share of the bad ones.
COVERAGE = 0.005


@dataclass(frozen=True)
class Condition:
    """``feature > threshold`` if ``above``, else ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def sql(self) -> str:
        return f"({FEATURES[self.feature]}) {'>' if self.above else '<='} {self.threshold!r}D"


def rejected_by(rules: list[list[Condition]]) -> Column:
    """The number, from 1, of the first rule that covers a row of counts; 0 for a row that none covers."""
    verdict = F.lit(0)
    for number, rule in reversed(list(enumerate(rules, start=1))):
        verdict = F.when(F.expr(" and ".join(c.sql() for c in rule)), number).otherwise(verdict)
    return verdict


def _count_of(characters: str, text: Column) -> Column:
    """How many of the given characters a text has."""
    rest = text
    for c in characters:
        rest = F.replace(rest, F.lit(c), F.lit(""))
    return F.length(text) - F.length(rest)


def with_text_counts(df: DataFrame, text: str) -> DataFrame:
    """Add ``counts``, a struct of word, line and character counts of a text column (null: as empty).

    ``n_dup_lines`` counts lines with a word that equal an earlier line, and
    ``n_repeat_words`` the words inside five-word windows that the text has
    twice or more.  Both take time in proportion to the text, but for a sort.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    df = with_evaluated_once(df, "_words", words(text))
    df = with_evaluated_once(df, "_lines", lines)
    n_words, width = F.size("_words"), REPEAT_WINDOW
    windows = F.transform(F.sequence(F.lit(1), n_words - (width - 1)), lambda i: F.xxhash64(F.slice("_words", i, width)))
    df = with_evaluated_once(df, "_windows", F.when(n_words >= width, windows))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    ordered = F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = with_evaluated_once(df, "_ordered", F.when(repeats, ordered))

    def same(j: Column, k: Column) -> Column:
        return F.coalesce(F.get("_ordered", j)["h"] == F.get("_ordered", k)["h"], F.lit(False))

    places = F.sequence(F.lit(0), F.size("_ordered") - 1)
    # Starts of the repeated windows, in the order of the text.
    starts = F.array_sort(
        F.transform(F.filter(places, lambda j: ((j > 0) & same(j, j - 1)) | same(j, j + 1)), lambda j: F.get("_ordered", j)["i"])
    )
    df = with_evaluated_once(df, "_starts", F.when(F.col("_ordered").isNotNull(), starts))
    # A window adds the words up to the next window, or all of its own.
    covered = F.aggregate(
        F.sequence(F.lit(0), F.size("_starts") - 1),
        F.lit(0),
        lambda n, k: n + F.coalesce(F.least(F.get("_starts", k + 1) - F.get("_starts", k), F.lit(width)), F.lit(width)),
    )
    counts = {
        "n_words": n_words,
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": _count_of(SYMBOLS, whole),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.when(F.col("_starts").isNotNull(), covered).otherwise(0),
        "n_lines": F.size("_lines"),
        "n_marks": _count_of(MARKS, whole),
        "n_distinct_words": F.size(F.array_distinct("_words")),
    }
    packed = F.struct(*[c.cast("long").alias(name) for name, c in counts.items()])
    return with_evaluated_once(df, "counts", packed).drop("_words", "_lines", "_windows", "_ordered", "_starts")


def base_failed() -> Column:
    """Whether a row of counts fails whatever the learned rules say: too short, or too repetitive."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def _gain(bad: int, good: int, bad_before: int, good_before: int) -> float:
    """How much purer a condition makes a rule, weighed by the bad documents that it keeps."""
    if not bad:
        return 0.0
    return bad * (math.log2(bad / (bad + good)) - math.log2(bad_before / (bad_before + good_before)))


def learn_rules(counts: DataFrame, labels: DataFrame) -> list[list[Condition]]:
    """Rules that cover documents labelled bad: ``labels`` has ``doc_id`` and ``quality``, 0 for bad.

    All labelled documents take part.  Each step is one aggregation into at
    most ``CUTS`` cells per feature, and only those cells reach the driver.
    Documents that fail the base rules anyway are left to them.  Without bad
    labels there are no rules.
    """
    values = counts.where(~base_failed()).select("doc_id", *[F.expr(sql).alias(name) for name, sql in FEATURES.items()])
    cuts_at = [i / CUTS for i in range(1, CUTS)]
    # Cut points come from the bad documents, whose values the rules have to enclose, and from all.
    known = materialize(labels.select("doc_id", (F.col("quality") == 0).alias("bad")).where("bad is not null").distinct().join(values, "doc_id"))
    found = known.select(
        *[F.percentile_approx(c, cuts_at, 10_000).alias(c) for c in FEATURES],
        *[F.percentile_approx(F.when(F.col("bad"), F.col(c)), cuts_at, 10_000).alias(f"{c}_bad") for c in FEATURES],
    ).first()
    values_at = {c: sorted({*(found[c] or []), *(found[f"{c}_bad"] or [])}) for c in FEATURES}
    # Halfway between neighbouring values, so that a rule keeps its distance from both classes.
    cuts = {c: sorted({(a + b) / 2 for a, b in zip(at, at[1:])}) for c, at in values_at.items()}
    # The cell of a value is the number of cut points below it.
    names = [c for c in FEATURES if cuts[c]]

    def cell_of(feature: str) -> Column:
        return F.size(F.filter(F.array(*map(F.lit, cuts[feature])), lambda cut: cut < F.col(feature))).alias(feature)

    binned = materialize(known.select("bad", (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("pruning"), *map(cell_of, names)))
    discard(known)

    def histogram(rows: DataFrame) -> dict:
        """Per feature and cell: bad and good documents to grow on, bad and good ones to prune on."""
        cell = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("cell")) for c in names])).alias("at")
        sums = [F.count_if((F.col("bad") == bad) & (F.col("pruning") == pruning)) for pruning in (False, True) for bad in (True, False)]
        out: dict = {c: {} for c in names}
        for row in rows.select("bad", "pruning", cell).groupBy("at.feature", "at.cell").agg(*sums).collect():
            out[row[0]][row[1]] = tuple(row[2:])
        return out

    def covered(conditions: list[Condition]) -> Column:
        tests = [F.col(c.feature) > cuts[c.feature].index(c.threshold) for c in conditions]
        return F.expr("true") if not tests else _all([t if c.above else ~t for t, c in zip(tests, conditions)])

    rules: list[list[Condition]] = []
    left, bad_at_first = binned, None
    while names and len(rules) < MOST_RULES:
        rule: list[Condition] = []
        pruned_counts: list[tuple[int, int]] = []
        while len(rule) < MOST_CONDITIONS:
            seen = histogram(left.where(covered(rule)))
            whole = [sum(cell[i] for cell in seen[names[0]].values()) for i in range(4)]
            bad_at_first = bad_at_first if bad_at_first is not None else whole[0]
            if not whole[0] or not whole[1]:
                break
            best = (0.0, None, None)
            for feature in names:
                below = [0, 0, 0, 0]
                for i, threshold in enumerate(cuts[feature]):
                    below = [a + b for a, b in zip(below, seen[feature].get(i, (0, 0, 0, 0)))]
                    for above in (False, True):
                        inside = [w - b for w, b in zip(whole, below)] if above else below
                        gain = _gain(inside[0], inside[1], whole[0], whole[1])
                        if gain > best[0]:
                            best = (gain, Condition(feature, above, threshold), (inside[2], inside[3]))
            if best[1] is None:
                break
            rule.append(best[1])
            pruned_counts.append(best[2])
        # Cut the rule back to the conditions that serve documents it has not grown on.
        worth = [(bad - good) / max(bad + good, 1) for bad, good in pruned_counts]
        if not worth:
            break
        length = worth.index(max(worth)) + 1
        bad, good = pruned_counts[length - 1]
        if bad < PRECISION * (bad + good) or bad < max(1, COVERAGE * (bad_at_first or 0)):
            break
        rules.append(rule[:length])
        left = left.where(~covered(rule[:length]))
    discard(binned)
    return rules


def _all(tests: list[Column]) -> Column:
    out = tests[0]
    for test in tests[1:]:
        out = out & test
    return out


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the base rules and the rules learned from ``labels``."""
    counted = docs.select("doc_id", F.col("text").alias("text"))
    rules = learn_rules(materialize(with_text_counts(counted, "text").select("doc_id", "counts.*")), labels)
    # The caller's columns travel in one struct, so none can clash with those used here.
    rows = with_text_counts(docs.select(F.struct("*").alias("row"), "text"), "text").select("row", "counts.*")
    return rows.where(~base_failed() & (rejected_by(rules) == 0)).select("row.*")


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts of every document, whether it fails the base rules, and whether the learned list keeps it."""
    counts = materialize(with_text_counts(read_documents(spark, data_dir).select("doc_id", "text"), "text").select("doc_id", "counts.*"))
    rules = learn_rules(counts, spark.read.parquet(table_path(data_dir, "labels")))
    number = rejected_by(rules)
    return counts.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed().alias("base_failed"),
        (~base_failed() & (number == 0)).alias("kept"),
        number.alias("rejecting_rule"),
    )
