import pytest

from tarnflow.operators.columns import drop_columns, flatten_struct, union_by_name


def test_union_by_name_aligns_and_widens(spark):
    a = spark.createDataFrame([(1, "x", 2)], "osm_id int, surface string, layer int")
    b = spark.createDataFrame([(2.5, "y", "0;1", "yes")], "osm_id double, surface string, layer string, lit string")
    c = spark.createDataFrame([(1, "x", 2)], "osm_id int, surface string, layer int")
    u = union_by_name([a, b, c])
    assert [(f.name, f.dataType.simpleString()) for f in u.schema.fields] == [
        ("osm_id", "double"), ("surface", "string"), ("layer", "string"), ("lit", "string")]
    rows = sorted(map(tuple, u.collect()), key=repr)
    assert rows == sorted([(1.0, "x", "2", None), (2.5, "y", "0;1", "yes"), (1.0, "x", "2", None)], key=repr)


def test_union_by_name_rejects_case_clash_and_empty(spark):
    a = spark.createDataFrame([(1,)], "osm_id int")
    b = spark.createDataFrame([(1,)], "OSM_ID int")
    with pytest.raises(ValueError):
        union_by_name([a, b])
    with pytest.raises(ValueError):
        union_by_name([])


def test_strict_drop_and_flatten(spark):
    df = spark.createDataFrame([(1, "n")], "osm_id int, `Unnamed: 10` string")
    assert drop_columns(df, ["Unnamed: 10"]).columns == ["osm_id"]
    with pytest.raises(KeyError):
        drop_columns(df, ["Unnamed: 4"])
    assert drop_columns(df, ["Unnamed: 4"], strict=False).columns == ["osm_id", "Unnamed: 10"]
    nested = spark.createDataFrame([((1, "way"), "x")], "data struct<osm_id: int, osm_type: string>, other string")
    assert flatten_struct(nested, "data").columns == ["osm_id", "osm_type"]
