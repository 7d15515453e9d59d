"""Plain values are decoded by a shorter way, with the results of the full checks.  All values are made up for the test."""

from __future__ import annotations

import pytest

from ticklake import schemas
from ticklake.operators import decode

SYMBOLS = [b'"A"', b'""', b'"\xc3\xa9 1.50"', b'"\xff"', b'"a\\nb"', b'"a\tb"', b'"\\u0041"', b"0", b"-0", b"12", b"-12", b"012", b"1.50", b"12e3", b"123456789012345678",
           b"1234567890123456789012", b"true", b"null", b"NaN", b"{}", b'["A"]', b"", b"'A'", b'"' + b"x" * 2000 + b'"']
PRICES = [b"1", b"1.50", b"-0.0", b"5e-05", b"1E+400", b"01", b"1.", b".5", b"+1", b'"1.5"', b'"NaN"', b'"-INF"', b"NaN", b"false", b"null", b"9" * 400, b"[1]"]
FRAMES = [b'{"symbol": %b, "price": %b}', b' {"symbol":%b,"price":%b}', b'{"symbol" :\n%b , "price": %b }\n', b'{"symbol": %b, "price": %b} x', b'{"symbol": %b, "price": %b}{}',
          b'{"symbol": %b "price": %b}', b'{"symbol": %b, "price": %b,}', b'{"side": "BUY", "symbol": "B", "symbol": %b, "price": 2, "price": %b, "other": 1.0}', b'[{"symbol": %b, "price": %b}]',
          b'{"symbol": %b, "Symbol": 1.5, "symbols": true, "price": %b}']
VALUES = [f % (s, p) for f in FRAMES for s in SYMBOLS for p in PRICES] + [b"{}", b"", b"null", b"{", None]


@pytest.mark.parametrize("topic", decode.MESSAGE_SCHEMAS)
def test_plain_values_decode_as_checked_ones(spark, monkeypatch, topic):
    rows = [(i, topic, v) for i, v in enumerate(VALUES)]
    records = spark.createDataFrame(rows, schemas.columns("i INT, topic STRING, value BINARY")).repartition(4)

    def decoded():
        return {r["i"]: repr(r) for r in decode.decode_messages(records, topic, ("i",)).collect()}

    pattern = decode.plain_object(decode.MESSAGE_SCHEMAS[topic].fieldNames())
    assert records.filter(decode.value_text().rlike(pattern)).count() > 50
    got = decoded()
    monkeypatch.setattr(decode, "plain_object", lambda fields: "(?!)")
    checked = decoded()
    assert len(got) == len(VALUES) and {VALUES[i]: (got[i], checked[i]) for i in got if got[i] != checked[i]} == {}
