"""The field inventory of made-up payloads."""

from pyspark.sql import functions as F

from roomwatch.operators.inventory import field_inventory


def test_fields_and_types(spark):
    payloads = [b'{"id": 1, "t": 41.0, "e": 1e3, "q": "41", "\\u0069d2": null, "big": 123456789012345678901234567890}',
                b' {"id": true, "id ": {"id": 1}, "list": [1, "x"], "\\ud800": 1}', b'{"id": -0}\n', b"{}", b"[1]", b"null", b"", None,
                b'{"id": NaN}', b'{"id": 1} x', b'{"id": "\xff"}', b"[" * 100000, b"{'id': 1}"]
    rows = [("a", 0, i, i, value) for i, value in enumerate(payloads)]
    rows += [rows[0], ("b", 0, 0, 50, payloads[0])]
    table = spark.createDataFrame(rows, "topic string, partition int, offset long, at long, value binary")
    got = field_inventory(table.withColumn("timestamp", F.timestamp_seconds("at"))).withColumns(
        {c: F.unix_seconds(c) for c in ("first_seen", "last_seen")}).collect()
    first = {("id", "integer"), ("t", "decimal"), ("e", "decimal"), ("q", "string"), ("id2", "null"), ("big", "integer")}
    expected = {("b", *field, 1, 50, 50, field[0] == "id") for field in first}
    expected |= {("a", *field, 1, 0, 0, False) for field in first if field[0] != "id"} | {("a", "id", "integer", 2, 0, 2, True)}
    expected |= {("a", *field, 1, 1, 1, field[0] == "id") for field in [("id", "boolean"), ("id ", "object"), ("list", "array"), ("?", "integer")]}
    assert set(map(tuple, got)) == expected and len(got) == len(expected)
