"""Broker records: decoding JSON values with the fixed message schemas.

Values are decoded with ``from_json`` in permissive mode: a member that is
absent, null or of the wrong kind gives null for that field, and a value
that is not one JSON object gives a row of nulls -- never an error.  A JSON
number read into a string field keeps its text as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ticklake import schemas
from ticklake.functions import enclosed, one_json_object, utc_date, with_computed

MESSAGE_SCHEMAS = {
    schemas.TOPIC_TRADES: schemas.TRADE_MESSAGE,
    schemas.TOPIC_KLINES: schemas.KLINE_MESSAGE,
    schemas.TOPIC_QUOTES: schemas.QUOTE_MESSAGE,
}


def value_text(col: str = "value") -> Column:
    """The record value (UTF-8 bytes) as text."""
    return F.col(col).cast("string")


def of_topic(records: DataFrame, topic: str) -> DataFrame:
    """Records of one topic."""
    return records.filter(F.col("topic") == F.lit(topic))


#: The next number outside quotes, and what stands before it.
BARE_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def plain_object(text_fields: list[str]) -> str:
    """Pattern of a flat JSON object without escapes, whose ``text_fields`` hold text or plain whole numbers.

    Such a value is valid, and the parser gives its fields as written.  Lengths
    are bounded, so that no limit of a parser is met.
    """
    space, text = r"[ \t\r\n]*+", r'"[^"\\\x00-\x1F]{0,1000}+"'
    names = '"(?:' + "|".join(text_fields) + ')"'
    number = r"-?(?:0|[1-9][0-9]{0,17}+)(?:\.[0-9]{1,17}+)?+(?:[eE][+-]?[0-9]{1,2}+)?+"
    member = (f"(?:{names}{space}:{space}(?:{text}|[1-9][0-9]{{0,17}}+)"
              f"|(?!{names}){text}{space}:{space}(?:{text}|{number}|true|false|null)){space}")
    return rf"\A\{{{space}{member}(?:,{space}{member}){{0,100}}+\}}\z"


def decode_messages(records: DataFrame, topic: str, keep: tuple[str | Column, ...] = ()) -> DataFrame:
    """Decoded fields of ``topic``'s records, after the ``keep`` columns.

    Each value is parsed in a step of its own, so that fields share the work.
    The parser rewrites some numbers (2.50 becomes 2.5) but leaves quoted text
    alone, so where a text field holds such a number, it is quoted and read again.
    Plain values, which most are, need none of these checks.
    """
    text, schema = value_text(), MESSAGE_SCHEMAS[topic]
    text_schema = StructType([f for f in schema.fields if f.dataType == StringType()])
    plain = F.coalesce(F.col("_text").rlike(plain_object(text_schema.fieldNames())), F.lit(False))
    parsed = with_computed(of_topic(records, topic).select(*keep, text.alias("_text")), {
        "_plain": plain,
        "_valid": F.when(plain, True).otherwise(one_json_object(F.col("_text"))),
        "_members": F.when(~plain, enclosed(F.col("_text"))),
        "_fields": F.from_json("_text", schema, {"mode": "PERMISSIVE"}),
    })
    quoted = F.regexp_replace("_text", F.lit(BARE_NUMBER), F.lit('$1"$2"'))
    texts = F.from_json(quoted, text_schema, {"mode": "PERMISSIVE"})

    def field(name: str, is_text: bool) -> Column:
        value = F.col(f"_fields.{name}")
        if not is_text:
            return F.when(F.col("_valid"), value).alias(name)
        kind = F.schema_of_variant(F.try_variant_get("_members", f"$.v[0].{name}", "variant"))
        whole = kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT")
        number = whole | kind.isin("DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
        checked = F.when((kind == "STRING") | whole & (value != "0"), value).when(number, texts[name])
        return F.when(F.col("_plain"), value).when(F.col("_valid"), checked).alias(name)

    fields = [field(f.name, f.dataType == StringType()) for f in schema.fields]
    return parsed.select(*parsed.columns[: len(keep)], *fields)


def decode_records(records: DataFrame) -> DataFrame:
    """Trade records: partition, offset and the six decoded trade fields."""
    return decode_messages(records, schemas.TOPIC_TRADES, ("partition", "offset"))


def decode_with_record_time(records: DataFrame) -> DataFrame:
    """Quote records decoded, with the broker timestamp as ``event_time``."""
    return decode_messages(records, schemas.TOPIC_QUOTES, ("partition", "offset", "timestamp")).withColumnRenamed(
        "timestamp", "event_time"
    ).select(
        "partition", "offset", "symbol", "update_id", "bid_price", "bid_qty", "ask_price", "ask_qty", "event_time"
    )


def decode_failure_counts(records: DataFrame) -> DataFrame:
    """Per (topic, UTC day of broker time): records, undecodable values, incomplete messages."""
    keep = ("topic", utc_date("timestamp").alias("day"), one_json_object(value_text()).alias("is_object"))
    per_topic = []
    for topic, schema in MESSAGE_SCHEMAS.items():
        fields = decode_messages(records, topic, keep)
        any_null = F.lit(False)
        for field in schema.fields:
            any_null = any_null | F.col(field.name).isNull()
        per_topic.append(fields.select("topic", "day", "is_object", any_null.alias("has_null")))
    rows = per_topic[0]
    for more in per_topic[1:]:
        rows = rows.unionByName(more)
    return rows.groupBy("topic", "day").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(~F.col("is_object"), 1)).alias("undecodable"),
        F.count(F.when(F.col("is_object") & F.col("has_null"), 1)).alias("incomplete"),
    )


def duplicate_delivery_report(records: DataFrame) -> DataFrame:
    """Per topic: records, distinct value byte strings, and repeats.

    Distinct values are counted by a two-level aggregate (per (topic,
    value), then per topic), which combines map-side at both levels.
    """
    per_value = records.groupBy("topic", "value").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("topic").agg(
        F.sum("n").alias("records"), F.count(F.lit(1)).alias("distinct_values")
    ).select("topic", "records", "distinct_values", (F.col("records") - F.col("distinct_values")).alias("repeated"))


# Encoding stored rows as broker records.

FEED_TOPICS = {
    "trade": schemas.TOPIC_TRADES,
    "kline": schemas.TOPIC_KLINES,
    "bookTicker": schemas.TOPIC_QUOTES,
}


def encode_records(rows: DataFrame, feed: str, columns: list[str] | None = None) -> DataFrame:
    """Broker records (topic, key, value) for stored rows of one feed.

    ``key`` is the symbol as UTF-8 (empty when null) and ``value`` a JSON
    object with one member per column, nulls written as JSON null.  Rows
    of a feed with no topic are skipped (an empty result).
    """
    topic = FEED_TOPICS.get(feed)
    cols = columns or rows.columns
    if topic is None:
        return rows.sparkSession.createDataFrame([], schemas.TOPIC_RECORDS).select("topic", "key", "value")
    value = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
    return rows.select(
        F.lit(topic).alias("topic"),
        F.coalesce(F.col("symbol"), F.lit("")).cast("binary").alias("key"),
        value.cast("binary").alias("value"),
    )


# Reference statements (DuckDB).

DECODE_RECORDS_SQL = """
SELECT partition, "offset",
       CASE WHEN json_type(j, '$.event_time') IN ('VARCHAR') THEN j->>'$.event_time'
            WHEN json_type(j, '$.event_time') IN ('BIGINT','UBIGINT','DOUBLE') THEN j->>'$.event_time' END AS event_time,
       CASE WHEN json_type(j, '$.symbol') IN ('VARCHAR') THEN j->>'$.symbol'
            WHEN json_type(j, '$.symbol') IN ('BIGINT','UBIGINT','DOUBLE') THEN j->>'$.symbol' END AS symbol,
       CASE WHEN json_type(j, '$.side') IN ('VARCHAR') THEN j->>'$.side'
            WHEN json_type(j, '$.side') IN ('BIGINT','UBIGINT','DOUBLE') THEN j->>'$.side' END AS side,
       CASE WHEN json_type(j, '$.price') IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST(j->>'$.price' AS DOUBLE) END AS price,
       CASE WHEN json_type(j, '$.quantity') IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST(j->>'$.quantity' AS DOUBLE) END AS quantity,
       CASE WHEN json_type(j, '$.trade_id') IN ('VARCHAR') THEN j->>'$.trade_id'
            WHEN json_type(j, '$.trade_id') IN ('BIGINT','UBIGINT','DOUBLE') THEN j->>'$.trade_id' END AS trade_id
FROM (SELECT partition, "offset",
             CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                  THEN CAST(decode(value) AS JSON) END AS j
      FROM topic_records WHERE topic = 'feed.trades')
"""

DUPLICATE_DELIVERY_REPORT_SQL = """
SELECT topic, count(*) AS records, count(DISTINCT value) AS distinct_values,
       count(*) - count(DISTINCT value) AS repeated
FROM topic_records GROUP BY topic
"""


def _field_sql(name: str, kind: str) -> str:
    t = f"json_type(j, '$.{name}')"
    v = f"j->>'$.{name}'"
    if kind == "string":
        return f"CASE WHEN {t} IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN {v} END AS {name}"
    if kind == "double":
        return f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST({v} AS DOUBLE) END AS {name}"
    if kind == "int":
        return f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({v} AS INTEGER) END AS {name}"
    return f"CASE WHEN {t} = 'BOOLEAN' THEN CAST({v} AS BOOLEAN) END AS {name}"


def decoded_topic_sql(topic: str, fields: list[tuple[str, str]], keep: str = 'partition, "offset"') -> str:
    """DuckDB statement decoding one topic's values by the from_json field rules."""
    cols = ",\n       ".join(_field_sql(n, k) for n, k in fields)
    return f"""
SELECT {keep},
       {cols}
FROM (SELECT *, CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                     THEN CAST(decode(value) AS JSON) END AS j
      FROM topic_records WHERE topic = '{topic}')
"""


KLINE_FIELDS = [("event_time", "string"), ("symbol", "string"), ("interval", "string"), ("open_time", "string"),
                ("close_time", "string"), ("open", "double"), ("close", "double"), ("high", "double"),
                ("low", "double"), ("volume", "double"), ("trade_count", "int"), ("is_closed", "boolean")]
QUOTE_FIELDS = [("symbol", "string"), ("update_id", "string"), ("bid_price", "double"), ("bid_qty", "double"),
                ("ask_price", "double"), ("ask_qty", "double")]

DECODE_WITH_RECORD_TIME_SQL = (
    "SELECT partition, \"offset\", symbol, update_id, bid_price, bid_qty, ask_price, ask_qty, event_time FROM ("
    + decoded_topic_sql("feed.bookticker", QUOTE_FIELDS,
                        "partition, \"offset\", CAST(timezone('UTC', timestamp) AS TIMESTAMP) AS event_time")
    + ")"
)
