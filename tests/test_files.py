"""CSV folders give back what was written."""

import os

from tarnflow.sinks.files import append_csv, read_csv

VALUES = ["a\r\nb", "a\rb", "\0", "", None, "x\ny", "\r\n", 'q"q,', "\\", "\\r", "\\\\0", " pad "]


def test_csv_round_trip(spark, scratch):
    df = spark.createDataFrame(list(enumerate(VALUES)), "k int, text string")
    path = os.path.join(scratch, "csv")
    append_csv(df, path)
    assert {r.k: r.text for r in read_csv(spark, path, df.schema).collect()} == dict(enumerate(VALUES))
