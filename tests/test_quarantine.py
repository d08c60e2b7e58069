"""Feed files with broken records, made up for the tests."""

from __future__ import annotations

import os

from adweave.sources.quarantine import take_in_feeds

SCHEMA = "id string, n int, price double, at timestamp"
CSV = """id,n,price,at
a,1,0.5,2025-03-03T08:00:00.000001
a,1,0.5,2025-03-03T08:00:00.000001
" b ",,NaN,
c,x,0.5,2025-03-03T08:00:00
d,1,n/a,unknown
e,1,0.5
f,1,0.5,2025-03-03T08:00:00,more
"""
JSON = """[{"id": "a", "n": 1, "price": 0.5, "at": "2025-03-03T08:00:00"},
{"id": "b", "n": "one"},
{"other": 1}]"""


def test_good_records_are_typed_and_broken_ones_kept_as_delivered(spark, scratch_dir):
    schema = spark.createDataFrame([], SCHEMA).schema
    feeds = {}
    for name, kind, text in (("lines", "csv", CSV), ("objects", "json", JSON), ("none", "csv", "id,n,price,at\n")):
        os.mkdir(f"{scratch_dir}/{name}")
        with open(f"{scratch_dir}/{name}/part.{kind}", "w") as out:
            out.write(text)
        feeds[name] = (f"{scratch_dir}/{name}", kind, schema)
    assert take_in_feeds(spark, feeds, f"{scratch_dir}/out") == [
        ("lines", "accepted", 3), ("lines", "bad_value", 2), ("lines", "wrong_shape", 2), ("objects", "accepted", 2), ("objects", "bad_value", 1)
    ]
    good = spark.read.parquet(f"{scratch_dir}/out/lines")
    assert good.schema == schema
    assert sorted((r.id, r.n, str(r.price), r.at and r.at.microsecond) for r in good.collect()) == [(" b ", None, "nan", None)] + [("a", 1, "0.5", 1)] * 2
    assert spark.read.parquet(f"{scratch_dir}/out/none").count() == 0
    kept = {(r["values"]["id"], r.outcome): r for r in spark.read.parquet(f"{scratch_dir}/out/quarantine").collect()}
    assert kept["d", "bad_value"]["values"] == {"id": "d", "n": "1", "price": "n/a", "at": "unknown"}
    assert kept["f", "wrong_shape"].line == "f,1,0.5,2025-03-03T08:00:00,more" and kept["e", "wrong_shape"].line == "e,1,0.5"
    assert kept["b", "bad_value"].feed == "objects" and len(kept) == 5
