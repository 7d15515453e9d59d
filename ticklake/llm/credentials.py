"""Find credentials in texts, and link those that come in several parts.

Some parts are plain on their own: assignments to a name like ``password``,
access identifiers with a known prefix, and long hexadecimal strings.  Others
are weak evidence: a 40-character string may be a secret key or a checksum,
and a service address is harmless by itself.  Weak parts are reported only if
the parts that complete them stand close by.

Spans are found with regular expressions on the JVM.  ``split`` gives the
text between matches, so the lengths of gaps and matches add up to positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.llm.staging import staged

#: The kinds of span in the order in which they are listed; the first three are plain, the others weak.
KINDS = ["assign", "access", "hex", "secret", "endpoint"]

PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "secret": r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/])",
    "endpoint": r"https?://[A-Za-z0-9.-]+|(?<![A-Za-z0-9.-])[a-z0-9-]+(?:\.[a-z0-9-]+)*\.amazonaws\.com",
}

#: Shortest value of an assignment that counts.
MIN_ASSIGNED = 6

#: Parts of one credential start within so many characters of its access identifier.
SCOPE = 400

#: Matches whose spans are gathered together.
PARTS_PER_BLOCK = 256

SPAN = "array<struct<start:bigint,kind:int,end:bigint>>"


def spans(text: Column, kind: str) -> Column:
    """Matches of one kind, leftmost first and not overlapping, as an array of (start, kind, end)."""
    pattern, number = PATTERNS[kind], F.lit(KINDS.index(kind))
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(1 if kind == "assign" else 0))
    parts = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap)).alias("gap"),
        F.transform(matches, lambda match: F.length(match)).alias("match"),
        F.transform(values, lambda value: F.length(value)).alias("value"),
    )
    least = MIN_ASSIGNED if kind == "assign" else 0
    none = F.array().cast(SPAN)

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + F.coalesce(part["match"], F.lit(0))
        span = F.struct(start.alias("start"), number.alias("kind"), end.alias("end"))
        return F.struct(
            end.alias("at"),
            F.when(part["value"] >= least, F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"),
        )

    def begin(at: Column) -> Column:
        return F.struct(at.alias("at"), none.alias("found"))

    def walk(all_parts: Column) -> Column:
        """Spans of all parts, gathered in blocks: adding to one long array would copy it for every span."""
        firsts = F.sequence(F.lit(1), F.size(all_parts), F.lit(PARTS_PER_BLOCK))
        blocks = F.aggregate(
            firsts,
            F.array(begin(F.lit(0).cast("long"))),
            lambda done, first: F.concat(
                done, F.array(F.aggregate(F.slice(all_parts, first, PARTS_PER_BLOCK), begin(F.element_at(done, -1)["at"]), add))
            ),
        )
        return F.flatten(F.transform(blocks, lambda block: block["found"]))

    # Within a one-element array, the parts are worked out once and not for every block.
    return F.when(text.rlike(pattern), F.transform(F.array(parts), walk)[0]).otherwise(none)


def linked(weak: DataFrame, identifiers: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Weak spans whose complementary parts start within ``scope`` characters of one access identifier.

    Both tables: (doc, start, kind, end).  A secret needs an identifier near
    it; an endpoint needs an identifier that also has a secret.  The interval
    join works on cells of ``scope`` characters: a span can only match
    identifiers of its own cell and its two neighbours.
    """
    cell = F.floor(F.col("start") / scope)
    near = identifiers.select(
        "doc",
        F.col("start").alias("id_start"),
        F.explode(F.array(cell - 1, cell, cell + 1)).alias("cell"),
    )
    pairs = weak.withColumn("cell", cell).join(near, ["doc", "cell"]).where(
        F.abs(F.col("start") - F.col("id_start")) <= scope
    )
    complete = (
        pairs.where(F.col("kind") == KINDS.index("secret")).select("doc", "id_start").distinct().withColumn("has_secret", F.lit(True))
    )
    return (
        pairs.join(complete, ["doc", "id_start"], "left")
        .where((F.col("kind") == KINDS.index("secret")) | F.col("has_secret"))
        .select("doc", "start", "kind", "end")
        .distinct()
    )


def scan(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """(doc_id, plain, found): the plain spans, and all spans reported, of every row of docs.

    Spans are (start, kind, end) in code points, end exclusive, ordered by
    start and kind; ``kind`` counts in ``KINDS``.  A null text has none.  Rows
    without an id, or with a repeated one, are scanned like any other.  A weak
    span that overlaps a plain one completes a credential like any other, but is
    already reported and not listed again.
    """
    text = F.coalesce("text", F.lit(""))
    plain = F.array_sort(F.concat(*[spans(text, kind) for kind in KINDS[:3]]))
    # Weak parts can only be linked in texts that hold an access identifier.
    weak = F.when(text.rlike(PATTERNS["access"]), F.concat(*[spans(text, kind) for kind in KINDS[3:]])).otherwise(
        F.array().cast(SPAN)
    )
    parts = staged(
        docs.select("doc_id", F.xxhash64("doc_id", "text").alias("doc"), plain.alias("plain"), weak.alias("weak")),
        "credential-parts",
    )

    def apart(kinds: list[str]):
        """Whether a span overlaps no plain one of these kinds."""
        numbers = [KINDS.index(kind) for kind in kinds]
        return lambda w: ~F.exists("plain", lambda p: p["kind"].isin(numbers) & (p["start"] < w["end"]) & (w["start"] < p["end"]))

    # An identifier of 40 characters looks like a secret, but does not complete itself.
    parts = parts.withColumn("weak", F.filter("weak", apart(["access"])))
    links = linked(
        parts.select("doc", F.inline("weak")).distinct(),
        parts.select("doc", F.inline("plain")).where(F.col("kind") == KINDS.index("access")).distinct(),
        scope,
    )
    extra = links.groupBy("doc").agg(F.collect_list(F.struct("start", "kind", "end")).alias("extra"))
    return parts.join(extra, "doc", "left").select(
        "doc_id",
        "plain",
        F.array_sort(F.concat("plain", F.filter(F.coalesce("extra", F.array().cast(SPAN)), apart(KINDS[:3])))).alias("found"),
    )


def as_text(found: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(
        F.transform(found, lambda s: F.concat_ws(":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
