"""Filter web pages by URL: rules first, then a character model of their verdicts.

Rules name hosts and path prefixes to allow or block.  They also label the
URLs that they decide.  From those, two smoothed variable-order Markov models
learn what accepted and rejected URLs look like, character by character.  A
URL without a rule is judged by the difference of its log-likelihoods under
the two models, per character, against a threshold set on URLs that neither
model has seen.

Counts, probabilities and scores are all joins and aggregates over tables of
character strings.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.llm.staging import staged

#: Longest context of the models, in characters.
ORDER = 4
#: Size of the alphabet that the shortest context falls back on.
ALPHABET = 256
#: One URL in so many is held out to set the threshold.
HELD_OUT = 5
#: Marks the start and end of a URL; no URL holds them.
START, END = "\x02", "\x03"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Allow or block a host, its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty without ``://``."""
    pattern = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    host = F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    return F.translate(host, UPPER, LOWER), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def decide(rules: list[Rule], host: Column, path: Column, give) -> Column:
    """``give(rule)`` of the longest rule that fits; null if none does."""
    answer = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        answer = F.when(rule.fits(host, path), F.lit(give(rule))).otherwise(answer)
    return answer


def _grams(url: Column) -> Column:
    """Every character of a URL with its longest context, as strings of ORDER + 1 characters."""
    padded = F.concat(F.lit(START * ORDER), url, F.lit(END))
    return F.transform(F.sequence(F.lit(1), F.length(url) + 1), lambda i: F.substr(padded, i, F.lit(ORDER + 1)))


def _suffixes(gram: Column) -> Column:
    """A gram cut to contexts of ORDER, ..., 1, 0 characters."""
    return F.array(*[F.substr(gram, F.lit(ORDER + 1 - k), F.lit(k + 1)) for k in range(ORDER, -1, -1)])


def character_model(labelled: DataFrame, grams: DataFrame) -> DataFrame:
    """(gram, score): log-probability of each gram's last character, accepted minus rejected model.

    labelled: (url, verdict), training URLs.  grams: (gram), those to score.

    With N the count of a context and T the number of different characters
    after it, the probability of c is (count(c) + T * shorter) / (N + T),
    where ``shorter`` is the probability in the context one character shorter:
    an unseen context hands its whole weight on, so contexts grow only as far
    as the data carry them.
    """
    sides = ("allow", "block")
    full = labelled.select("verdict", F.explode(_grams(F.col("url"))).alias("gram")).groupBy("verdict", "gram").count()
    seen = (
        full.select("verdict", "count", F.explode(_suffixes(F.col("gram"))).alias("part"))
        .groupBy("part")
        .agg(*[F.sum(F.when(F.col("verdict") == s, F.col("count")).otherwise(0)).alias(f"n_{s}") for s in sides])
    )
    seen = staged(seen, "url-grams")
    context = F.expr("substr(part, 1, length(part) - 1)")
    contexts = seen.groupBy(context.alias("context"), F.length("part").alias("of")).agg(
        *[F.sum(f"n_{s}").alias(f"all_{s}") for s in sides],
        *[F.sum((F.col(f"n_{s}") > 0).cast("long")).alias(f"kinds_{s}") for s in sides],
    )
    steps = (
        grams.select("gram", F.explode(_suffixes(F.col("gram"))).alias("part"))
        .withColumn("context", context)
        .withColumn("of", F.length("part"))
        .join(seen, "part", "left")
        .join(contexts, ["context", "of"], "left")
        .groupBy("gram")
        .agg(
            F.array_sort(
                F.collect_list(
                    F.struct("of", *[F.coalesce(f"{n}_{s}", F.lit(0)).alias(f"{n}_{s}") for s in sides for n in ("n", "all", "kinds")])
                )
            ).alias("steps")
        )
    )

    def log_p(side: str) -> Column:
        def longer(p: Column, step: Column) -> Column:
            n, kinds = step[f"all_{side}"], step[f"kinds_{side}"]
            return F.when(n == 0, p).otherwise((step[f"n_{side}"] + kinds * p) / (n + kinds))

        return F.log(F.aggregate("steps", F.lit(1.0 / ALPHABET), longer))

    return steps.select("gram", (log_p("allow") - log_p("block")).alias("score"))


def _threshold(held_out: DataFrame) -> DataFrame:
    """One row (threshold): the score that best parts accepted from rejected held-out URLs.

    held_out: (verdict, score).  Maximises the mean of both classes' recall
    over score bins a hundredth wide, and lies half way to the bin below; 0 if
    a class is missing.
    """
    bins = held_out.groupBy(F.round("score", 2).alias("bin")).agg(
        F.count_if(F.col("verdict") == "allow").alias("allow"), F.count_if(F.col("verdict") == "block").alias("block")
    )
    upto, every = Window.orderBy("bin"), Window.partitionBy()
    recall = (
        1 - F.try_divide(F.sum("allow").over(upto) - F.col("allow"), F.sum("allow").over(every))
        + F.try_divide(F.sum("block").over(upto) - F.col("block"), F.sum("block").over(every))
    )
    cut = (F.col("bin") + F.coalesce(F.lag("bin").over(upto), F.col("bin"))) / 2
    return bins.select(cut.alias("cut"), recall.alias("recall")).agg(
        F.coalesce(F.max_by("cut", "recall"), F.lit(0.0)).alias("threshold")
    )


def judge(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``url_score`` and ``verdict`` to every page.

    ``rule`` names the longest rule that fits; without one it is null and the
    models decide: ``allow`` at or above the threshold, else ``block``.  A URL
    that is null or has no ``://`` is judged as an empty one.  Without URLs to
    learn from on either side, scores are 0 and the verdict is ``allow``.
    """
    host, path = split_url(F.col("url"))
    pages = (
        pages.drop("host", "path", "rule", "url_score", "verdict")
        .withColumns({"host": host, "path": path})
        .withColumn("rule", decide(rules, F.col("host"), F.col("path"), lambda r: r.name))
        .withColumn("_ruled", decide(rules, F.col("host"), F.col("path"), lambda r: r.verdict))
        .withColumn("_url", F.concat("host", "path"))
    )
    urls = staged(
        pages.select(F.col("_url").alias("url"), F.col("_ruled").alias("verdict"))
        .distinct()
        .withColumn("part", F.when(F.col("verdict").isNull(), "judge")
                    .when(F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) == 0, "hold out").otherwise("learn")),
        "urls",
    )
    used = urls.where(F.col("part") != "learn").select("url", "verdict", F.explode(_grams(F.col("url"))).alias("gram"))
    model = staged(character_model(urls.where(F.col("part") == "learn"), used.select("gram").distinct()), "url-model")
    scores = staged(
        used.join(model, "gram").groupBy("url", "verdict").agg(F.avg("score").alias("url_score")), "url-scores"
    )
    limit = _threshold(scores.where(F.col("verdict").isNotNull()).select("verdict", F.col("url_score").alias("score")))
    threshold = limit.first()["threshold"]
    judged = scores.where(F.col("verdict").isNull()).select(F.col("url").alias("_of"), "url_score")
    return (
        pages.join(judged, F.col("_url") == F.col("_of"), "left")
        .withColumn(
            "verdict", F.coalesce("_ruled", F.when(F.coalesce("url_score", F.lit(0.0)) >= threshold, "allow").otherwise("block"))
        )
        .drop("_ruled", "_url", "_of")
    )
