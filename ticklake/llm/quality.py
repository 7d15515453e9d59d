"""Quality rules: fixed limits, then a decision list learned from labelled documents.

Every text is measured once (words, symbols, repeats, ...).  The learner reads
the measures of a bounded sample of labelled documents and grows rules by
sequential covering: each rule is a conjunction of thresholds that picks out
rejected documents, is cut back on documents it was not grown on, and is added
if it holds there.  The result is an ordered list of plain conditions, applied
as one Spark expression.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklake.llm.staging import staged

#: Labelled documents that the learner reads, about.
SAMPLE = 10_000
#: Limits of the learner: rules in a list, conditions in a rule, thresholds tried for a measure.
MAX_RULES, MAX_CONDITIONS, THRESHOLDS = 12, 3, 40
#: Share of a rule's unseen documents that must be rejected ones, and how many it must pick out.
MIN_PRECISION, MIN_COVER = 0.95, 5

#: Characters that count as symbols.
SYMBOLS = b"#*$%&|<>"
WHITE = b" \t\n\v\f\r"
REPEAT_WINDOW = 5

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_digits", "n_marks"]


def measure(text: str | None) -> tuple[int, ...]:
    """The ``MEASURES`` of one text."""
    text = text or ""
    data = text.encode("utf-8", "replace")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    windows = list(zip(*(words[k:] for k in range(REPEAT_WINDOW)), strict=False))
    repeated = 0
    if len(set(windows)) < len(windows):
        times, covered = Counter(windows), 0
        for start, window in enumerate(windows):
            if times[window] > 1:
                repeated += start + REPEAT_WINDOW - max(start, covered)
                covered = start + REPEAT_WINDOW
    without = lambda characters: len(data) - len(data.translate(None, characters))
    return (
        len(words),
        len(text) - without(WHITE),
        without(SYMBOLS),
        len(lines) - len(set(lines)),
        repeated,
        len(lines),
        without(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        without(b"0123456789"),
        without(b"!?"),
    )


@F.pandas_udf(T.StructType([T.StructField(m, T.LongType()) for m in MEASURES]))
def _measured(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure(t) for t in texts], columns=MEASURES)


def _ratios(stats: Column) -> dict[str, Column]:
    """What rules may test: measures by word, line or character, so that long and short texts compare."""
    per = lambda a, b: F.coalesce(F.try_divide(stats[a].cast("double"), stats[b]), F.lit(0.0))
    return {
        "word_length": per("word_chars", "n_words"),
        "symbols_per_word": per("n_symbols", "n_words"),
        "marks_per_word": per("n_marks", "n_words"),
        "upper_share": per("n_upper", "word_chars"),
        "digit_share": per("n_digits", "word_chars"),
        "repeat_share": per("n_repeat_words", "n_words"),
        "dup_line_share": per("n_dup_lines", "n_lines"),
        "words_per_line": per("n_words", "n_lines"),
    }


@dataclass(frozen=True)
class Condition:
    """A measure above (or at most) a threshold."""

    measure: str
    above: bool
    threshold: float

    def holds(self, values: dict) -> Column | np.ndarray:
        value = values[self.measure]
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def _covers(rule: Rule, values: dict[str, np.ndarray], n: int) -> np.ndarray:
    return reduce(np.logical_and, (c.holds(values) for c in rule), np.ones(n, dtype=bool))


def _grow(values: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """Add the condition with the highest information gain until only rejected documents are left."""
    rule: Rule = ()
    inside = np.ones(len(bad), dtype=bool)
    while len(rule) < MAX_CONDITIONS and bad[inside].sum() < inside.sum():
        before = np.log2(bad[inside].mean())
        best = (0.0, None)
        for name, column in values.items():
            for threshold in np.unique(np.quantile(column[inside], np.linspace(0, 1, THRESHOLDS + 1)[:-1], method="lower")):
                for above in (True, False):
                    condition = Condition(name, above, float(threshold))
                    picked = inside & condition.holds(values)
                    hits = int(bad[picked].sum())
                    if hits:
                        best = max(best, (hits * (np.log2(hits / picked.sum()) - before), condition), key=lambda b: b[0])
        if best[1] is None:
            break
        rule += (best[1],)
        inside &= best[1].holds(values)
    return rule


def _prune(rule: Rule, values: dict[str, np.ndarray], bad: np.ndarray) -> tuple[Rule, float, int]:
    """The start of the rule that does best on documents it was not grown on, its precision and cover there."""

    def worth(short: Rule) -> tuple[float, int]:
        picked = _covers(short, values, len(bad))
        return (float(bad[picked].mean()) if picked.any() else 0.0), int(picked.sum())

    short = max((rule[:k] for k in range(1, len(rule) + 1)), key=lambda r: (worth(r)[0], worth(r)[1]))
    return short, *worth(short)


def learn(values: dict[str, np.ndarray], bad: np.ndarray) -> list[Rule]:
    """An ordered list of rules that pick out rejected documents; the rest is kept.

    Every third document is held back for pruning.  Documents that a rule
    covers are taken out before the next one grows.
    """
    rules: list[Rule] = []
    held = np.arange(len(bad)) % 3 == 0
    left = np.ones(len(bad), dtype=bool)
    while len(rules) < MAX_RULES:
        own, other = left & ~held, left & held
        if not bad[own].any() or not bad[other].any():
            break
        rule = _grow({k: v[own] for k, v in values.items()}, bad[own])
        if not rule:
            break
        rule, precision, cover = _prune(rule, {k: v[other] for k, v in values.items()}, bad[other])
        if precision < MIN_PRECISION or cover < MIN_COVER:
            break
        rules.append(rule)
        left &= ~_covers(rule, values, len(bad))
    return rules


def as_expression(rules: list[Rule], values: dict[str, Column]) -> Column:
    """The decision list as nested conditions: false at the first rule that holds, else true."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        verdict = F.when(reduce(lambda a, b: a & b, (c.holds(values) for c in rule)), F.lit(False)).otherwise(verdict)
    return verdict


def learned_rules(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> list[Rule]:
    """Learn from about ``sample`` labelled documents, chosen by a hash of their ids.

    labels: (doc_id, quality), 0 for documents to reject.  Rows with a null in
    either are left out, and so are labels without a document.  An id counts
    once: the lowest of its labels, with the first of its texts in their order.
    """
    labels = labels.select("doc_id", "quality").dropna()
    share = min(1.0, sample / max(1, labels.count()))
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 1)
    chosen = staged(labels.where(place <= min(int(share * 2**63), 2**63 - 1)).groupBy("doc_id").agg(F.min("quality").alias("quality")), "quality-labels")
    texts = docs.select("doc_id", "text").join(chosen, "doc_id").groupBy("doc_id", "quality").agg(F.min("text").alias("text"))
    stats = texts.select("doc_id", "quality", _measured("text").alias("stats"))
    rows = stats.select("doc_id", "quality", *[c.alias(n) for n, c in _ratios(F.col("stats")).items()]).toPandas()
    rows = rows.sort_values(list(rows.columns)).sample(frac=1, random_state=0)
    return learn({n: rows[n].to_numpy() for n in _ratios(F.col("stats"))}, rows["quality"].to_numpy() == 0)


def judge(docs: DataFrame, labels: DataFrame, min_words: int = 10, max_repeat_percent: int = 20) -> DataFrame:
    """Add the measures, ``base_failed`` and ``kept`` to every document.

    base_failed: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them in repeated five-word windows.  kept: not
    failed, and no learned rule holds.  Null texts count as empty ones and
    fail.  Without usable labels nothing is learned and the fixed limits
    decide alone.
    """
    rules = learned_rules(docs, labels)
    stats = F.col("_stats")
    failed = (stats["n_words"] < min_words) | (100 * stats["n_repeat_words"] > max_repeat_percent * stats["n_words"])
    return (
        docs.drop(*MEASURES, "base_failed", "kept")
        .withColumn("_stats", _measured("text"))
        .withColumns({m: stats[m] for m in MEASURES} | {"base_failed": failed, "kept": ~failed & as_expression(rules, _ratios(stats))})
        .drop("_stats")
    )
