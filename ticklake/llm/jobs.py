"""One job per operator over stored tables: (spark, tables_dir) -> result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake import session
from ticklake.llm import (
    boilerplate,
    byte_pairs,
    credentials,
    decontaminate,
    mixing,
    negatives,
    quality,
    repeats,
    sharding,
    simhash,
    staging,
    token_files,
    urls,
    vectors,
    whitening,
)

#: Id appended to every tokenized document.
END_OF_TEXT = 2
TOKENIZER = "byte_bpe_50k.json"
RANKS = "byte_bpe_multi_50k.tiktoken"
COMPONENTS = 4
LABELS = 10
SHARDS = 8

URL_RULES = [
    urls.Rule("allow", "com", "/"),
    urls.Rule("block", "example.com", "/en/"),
    urls.Rule("allow", "www.example.com", "/en/"),
    urls.Rule("block", "net", "/es/"),
    urls.Rule("block", "net", "/fr/"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return staging.prepare(spark).read.parquet(f"{tables_dir}/{name}.parquet")


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes, with sources weighing 1, 2, 3, repeating.

    doc_id, size, source_size, target (words of the document, its source, and
    the source's budget) and taken (words, repeats counted).
    """
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    mixed = mixing.mix(docs, staging.word_count(F.col("text")), mixing.cycling_weights(docs))
    return mixed.select(
        "doc_id",
        F.col("mix_size").alias("size"),
        F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"),
        (F.col("mix_size") * F.col("mix_copies")).alias("taken"),
    )


def tokenize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokenize all documents into a store, and list what the store holds.

    doc_id, start (ids before the document), n_tokens (with the end id) and
    ids_crc32 (checksum of the ids as read back).
    """
    docs = _table(spark, tables_dir, "documents")
    path = session.fresh_work_dir(spark, "token-store")
    token_files.write_tokens(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), END_OF_TEXT)
    return token_files.read_tokens(spark, path).select(
        "doc_id",
        "start",
        F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents into shards of equal row counts, in random order.

    doc_id, size (bytes of the text plus 1), text_crc32, law (``rows``: counts
    differ by one at most), shard, slot and grown_shard (null under this law).
    """
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32")
    )
    return sharding.shard(rows, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def remove_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that ten or more sources share: doc_id, source, text, lines_removed."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return boilerplate.remove_boilerplate(docs)


def group_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint (hex) of every document and the smallest doc_id of its near-duplicate group."""
    groups = simhash.near_duplicates(_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict for every page by its URL: page_id, host, path, rule, verdict and the model's score."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    return urls.judge(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "url_score")


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document earlier ones repeat: doc_id, n_words, n_removed, and a hash of the words kept."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def find_credentials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts by plain kind, a hash of the plain spans, and all spans reported."""
    found = credentials.scan(_table(spark, tables_dir, "documents"))

    def count(kind: str) -> F.Column:
        number = credentials.KINDS.index(kind)
        return F.size(F.filter("plain", lambda s: s["kind"] == number)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(kind) for kind in credentials.KINDS[:3]],
        F.sha2(credentials.as_text(F.col("plain")), 256).alias("base_sha256"),
        credentials.as_text(F.col("found")).alias("spans"),
    )


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in documents: doc_id, item_id, start, end, edits."""
    return decontaminate.leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document, whether it fails the fixed limits, and whether it is kept."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return quality.judge(docs, _table(spark, tables_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def encode_byte_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents with byte-level BPE and decode them again.

    doc_id, n_tokens, and hashes of the ids (little-endian unsigned 32-bit
    integers) and of the decoded bytes.
    """
    docs = _table(spark, tables_dir, "documents")
    codec = byte_pairs.Codec(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    return docs.select("doc_id", codec.encode("text").alias("ids")).select(
        "doc_id",
        F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def mine_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten hardest negatives of each anchor and positive among all embeddings.

    Every hundredth vec_id is an anchor.  One label in seven is replaced by the
    next one, so that labels disagree with the vectors here and there, as in
    noisy training data.  Rows with nulls or infinite entries, or of another
    length than most vectors, take no part.
    """
    rows = _table(spark, tables_dir, "embeddings").where(vectors.finite(F.col("embedding")))
    rows = rows.where(F.size("embedding") == vectors.usual_length(rows, "embedding"))
    label = F.col("label").cast("long")
    noisy = F.when(F.col("vec_id") % 7 == 0, (label + 1) % LABELS).otherwise(label)
    rows = rows.select(F.col("vec_id").alias("id"), noisy.alias("label"), vectors.integers(F.col("embedding")).alias("x"))
    return negatives.mine(rows, F.col("id") % 100 == 0)


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding along the four main directions: one row for each vector and component.

    vec_id, component (1 has the greatest variance), n (distinct vectors),
    deviation, whitened, explained (share of all variance) and identity_error.
    Vectors that are null, hold null or infinite entries, or have another
    length than most, give no rows.
    """
    rows = _table(spark, tables_dir, "embeddings").where(vectors.finite(F.col("embedding")))
    rows = rows.where(F.size("embedding") == vectors.usual_length(rows, "embedding"))
    rows = rows.select("vec_id", vectors.integers(F.col("embedding")).alias("x"))
    model, error = whitening.fit(rows.select("x"), COMPONENTS)
    explained = F.array(*[F.lit(float(v / model.total)) for v in model.values]).cast("array<double>")
    return (
        rows.select("vec_id", whitening.whitener(model)("x").alias("own"))
        .select("vec_id", "own.deviation", F.posexplode("own.whitened").alias("i", "whitened"))
        .select(
            "vec_id",
            (F.col("i") + 1).alias("component"),
            F.lit(model.n).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(explained, F.col("i")).alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )
