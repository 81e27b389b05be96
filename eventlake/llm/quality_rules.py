"""Quality filtering by a learned decision list.

Each text is described by a few counts. From labelled texts, sequential covering
learns rules that reject: a rule is a conjunction of thresholds on ratios of those
counts, grown condition by condition on one part of the labelled rows and pruned
on the other. The rules come out as SQL conditions, tried in order by one
conditional expression, so they can be read, reviewed and edited.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper_words", "n_exclamations", "n_lines")

# The ratios that rules may test: one count over another.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "upper_word_share": ("n_upper_words", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
}


def count_text(text: str) -> tuple[int, ...]:
    """The counts of one text, in the order of ``COUNTS``."""
    words = _WORD.findall(text)
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        seen = Counter(windows)
        end = 0  # words before this position are counted already
        for start, window in enumerate(windows):
            if seen[window] > 1:
                repeated += start + 3 - max(end, start)
                end = start + 3
    lines = [line for line in text.split("\n") if _WORD.search(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, _SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
        sum(map(str.isupper, words)),
        text.count("!"),
        len(lines),
    )


def text_counts(text: Column) -> Column:
    """A struct of the counts; a null text counts as empty."""

    @F.pandas_udf(", ".join(f"{name} long" for name in COUNTS))
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([count_text(t) for t in texts], columns=COUNTS, dtype="int64")

    return count(F.coalesce(text, F.lit("")))


def base_failed(counts: Column) -> Column:
    """True for texts under 50 words, or with over half of their words in repeated 3-word windows."""
    return (counts["n_words"] < 50) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])


def ratio(counts: Column, name: str) -> Column:
    """One of ``RATIOS``; null where its divisor is zero."""
    above, below = RATIOS[name]
    return F.try_divide(counts[above].cast("double"), counts[below])


@dataclass(frozen=True)
class Rule:
    """Rejects a text when every condition (ratio, ``>`` or ``<=``, threshold) holds."""

    conditions: tuple[tuple[str, str, float], ...]
    precision: float

    def condition(self, counts: Column) -> Column:
        tests = [ratio(counts, name) > v if sign == ">" else ratio(counts, name) <= v for name, sign, v in self.conditions]
        return reduce(and_, tests)

    def __str__(self) -> str:
        return "reject if " + " and ".join(f"{name} {sign} {value:.4g}" for name, sign, value in self.conditions)

    def covers(self, rows: pd.DataFrame) -> np.ndarray:
        hit = np.ones(len(rows), bool)
        for name, sign, value in self.conditions:
            column = rows[name].to_numpy()
            hit &= column > value if sign == ">" else column <= value
        return hit


def _best_condition(rows: pd.DataFrame, bad: np.ndarray):
    """The condition with the greatest information gain for the bad rows that it keeps."""
    here = np.log2(bad.mean())
    best, choice = 1e-9, None
    for name in rows.columns:
        values = rows[name].to_numpy()
        order = np.argsort(values, kind="stable")
        ordered, hits = values[order], np.cumsum(bad[order])
        cut = np.flatnonzero(ordered[1:] > ordered[:-1])
        if not len(cut):
            continue
        low_bad, low_all = hits[cut], cut + 1
        for sign, n_bad, n_all in (("<=", low_bad, low_all), (">", hits[-1] - low_bad, len(values) - low_all)):
            gain = n_bad * (np.log2(np.maximum(n_bad, 0.5) / n_all) - here)
            k = int(np.argmax(gain))
            if gain[k] > best:
                best, choice = gain[k], (name, sign, float((ordered[cut[k]] + ordered[cut[k] + 1]) / 2))
    return choice


def _worth(rule: Rule, rows: pd.DataFrame, bad: np.ndarray) -> float:
    """Precision on ``rows``, drawn towards one half where few rows are covered."""
    hit = rule.covers(rows)
    return (bad[hit].sum() + 1) / (hit.sum() + 2)


def learn_rules(rows: pd.DataFrame, bad: np.ndarray, min_precision: float = 0.9, max_conditions: int = 4) -> list[Rule]:
    """Sequential covering over rows of ratios; ``bad`` marks the rows to reject.

    Two thirds of the rows grow each rule, one third prunes it and decides whether
    it is precise enough. Learning ends when the next rule is not, or nothing bad is left.
    """
    prune = np.arange(len(rows)) % 3 == 2
    rules: list[Rule] = []
    while bad[~prune].any() and bad[prune].any():
        kept, kept_bad = rows[~prune], bad[~prune]
        conditions: tuple = ()
        while len(conditions) < max_conditions and not kept_bad.all():
            found = _best_condition(kept, kept_bad)
            if found is None:
                break
            conditions += (found,)
            inside = Rule((found,), 0).covers(kept)
            kept, kept_bad = kept[inside], kept_bad[inside]
        if not conditions:
            break
        cuts = [Rule(conditions[:n], 0) for n in range(1, len(conditions) + 1)]
        worth = [_worth(rule, rows[prune], bad[prune]) for rule in cuts]
        best = int(np.argmax(worth))
        if worth[best] < min_precision:
            break
        rule = Rule(conditions[: best + 1], round(float(worth[best]), 4))
        rules.append(rule)
        left = ~rule.covers(rows)
        rows, bad, prune = rows[left], bad[left], prune[left]
    return rules


def learn_from_labels(
    documents: DataFrame, labels: DataFrame, sample_rows: int = 20_000, min_precision: float = 0.9
) -> list[Rule]:
    """Rules from texts with a ``quality`` label (0 is bad).

    At most ``sample_rows`` labelled ids take part, those with the smallest hash;
    ids that are null or labelled both ways are left out. Only counts of these
    rows reach the driver. Without labels of both kinds there are no rules.
    """
    sample = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("_most"))
        .where("quality = _most")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
        .select("doc_id", "quality")
    )
    counted = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")  # at most sample_rows pairs of numbers
        .select("doc_id", "quality", text_counts(F.col("text")).alias("_counts"))
        .where("_counts.n_words > 0")
        .select("quality", F.xxhash64("doc_id").alias("_order"), *[ratio(F.col("_counts"), name).alias(name) for name in RATIOS])
    )
    rows = counted.toPandas().sort_values(["_order", *RATIOS], ignore_index=True)
    return learn_rules(rows[list(RATIOS)], (rows["quality"] == 0).to_numpy(), min_precision)


def verdict(rules: list[Rule], counts: Column) -> Column:
    """False for texts that fail the base or that a rule rejects, tried in order by one conditional expression."""
    decision = F.when(base_failed(counts), False)
    for rule in rules:
        decision = decision.when(rule.condition(counts), False)
    return decision.otherwise(True)


def judge_documents(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """Per row: ``doc_id``, the counts of its text, ``base_failed`` and ``kept``.

    A null or empty text has no words and fails the base. Repeated rows get equal verdicts.
    """
    counted = documents.select("doc_id", text_counts(documents["text"]).alias("_counts"))
    counts = F.col("_counts")
    return counted.select("doc_id", "_counts.*", base_failed(counts).alias("base_failed"), verdict(rules, counts).alias("kept"))


def keep_good_documents(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """The rows of ``documents`` that pass the base and every rule, with all their columns."""
    return documents.where(verdict(rules, text_counts(documents["text"])))
