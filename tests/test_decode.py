import math
import os

import pytest
from pyspark.sql import functions as F

from tarnflow.functions import records as R
from tests.rowwise_decode import FIELDS, decode

CASES = [
    # Made-up payloads covering the decoding rules.
    b'{"osm_id":1,"latitude":52.9547832}',
    b'{"osm_id":1,"tunnel":NaN}',
    b'{"osm_id":1,"latitude":NaN}',
    b'{"osm_id":1,"layer":-1}',
    b'{"osm_id":1,"layer":-1.0}',
    b'{"osm_id":1.0,"layer":"a"}',
    b'{"osm_id":1.5,"layer":"a"}',
    b'{"osm_id":"7","layer":"a"}',
    b'{"osm_id":2147483648,"layer":"a"}',
    b'{"osm_id":-2147483648,"layer":"a"}',
    b'{"osm_id":1,"latitude":"1.5"}',
    b'{"OSM_ID":1,"layer":"a","lit":"no"}',
    b'{"osm_id":1,"osm_id":2}',
    b'{"osm_id":1,"layer":"a"',
    b'[{"osm_id":1}]',
    b"{}",
    b"",
    None,
    b'{"osm_id": 5, "location": "Caf\\u00e9, \\"north\\"", "surface": "  Gravel "}',
    b'{"osm_id": 6, "location": "Cafe\xcc\x81"}',
    b'\xff\xfe{"osm_id": 1}',
    b'{"osm_id": 7, "layer": 2.0, "bridge": 3.25, "longitude": 0, "latitude": -0.0}',
    b'{"osm_id":3} trailing',
    b'{"osm_id":4}{"osm_id":5}',
    b'{"osm_id":18}]',
    b'{"osm_id":19},{"osm_id":20}',
    b"{'osm_id':6}",
    b'{"osm_id":11,"latitude":Infinity}',
    b'{"osm_id":12,"layer":1.50,"bridge":1e-3,"tunnel":0.10}',
    b'{"osm_id":13,"lit":{"layer":2.50},"layer":1.50}',
    b'{"osm_id":4,"layer":{"a":1,"a":2}}',
    b'{"osm_id":14,"layer":1.5,"layer":1.50}',
    b'{"lit":{"layer":1.50},"osm_id":15,"layer":1.5}',
    b'{"osm_id":16,"layer":-0,"bridge":-Infinity,"lit":5.10}',
    b'{"osm_id":17,"location":"a\\\\\\": 7, \\\\","layer":0.50,"lit":[1.0,{"lit":2}],"surface":"1.50"}',
    b'{"osm_id":01,"layer":1.5}',
    b'null',
    b'"text"',
]


def _equal(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


def _check(spark, payloads, normalize):
    rows = [(i, bytearray(p) if p is not None else None) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "i int, value binary")
    got = {r["i"]: r.asDict() for r in R.decode_messages(df, normalize=normalize, keep=("i",)).collect()}
    assert len(got) == len(payloads)
    for i, p in enumerate(payloads):
        want = decode(p, normalize)
        for f in FIELDS:
            assert _equal(got[i][f], want[f]), (p, f, got[i][f], want[f])


@pytest.mark.parametrize("normalize", [False, True])
def test_literal_cases(spark, normalize):
    _check(spark, CASES, normalize)


def test_numbers_beyond_a_double_keep_their_spelling(spark):
    _check(spark, [b'{"osm_id":1,"tunnel":1.5e400,"layer":-2E-400}'], normalize=False)


def test_long_strings_with_many_escapes(spark):
    text = '\\" 1 \\\\' * 50_000
    _check(spark, [f'{{"osm_id":1,"location":"{text}","layer":1.50}}'.encode()], normalize=False)


@pytest.mark.parametrize("normalize", [False, True])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_row_by_row_decoder(spark, data_dir, folder, normalize):
    path = os.path.join(data_dir, folder, "footpath_messages.parquet")
    values = [r.value for r in spark.read.parquet(path).select("value").collect()]
    _check(spark, [bytes(v) if v is not None else None for v in values], normalize)
