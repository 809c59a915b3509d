"""Offset and timestamp checks on small made-up partitions."""

import datetime as dt

import pytest

from tarnflow.operators import topic_stats as S

T0 = dt.datetime(2026, 5, 4)


def _msgs(spark, rows):
    return spark.createDataFrame(
        [("t", p, o, T0 + dt.timedelta(seconds=s)) for p, o, s in rows],
        "topic string, partition int, offset bigint, timestamp timestamp",
    )


def test_gaps(spark):
    m = _msgs(spark, [(0, 3, 0), (0, 4, 1), (0, 7, 2), (0, 20, 3), (1, 0, 0), (1, 1, 1)])
    got = sorted(tuple(r) for r in S.offset_gaps(m).collect())
    assert got == [("t", 0, 4, 7, 2), ("t", 0, 7, 20, 12)]


@pytest.mark.parametrize("chunk", [1, 2, 1 << 20])
def test_late_messages_any_chunk_size(spark, chunk):
    m = _msgs(spark, [(0, 0, 10), (0, 1, 5), (0, 2, 30), (0, 3, 20), (0, 4, 31), (0, 5, 30), (1, 0, 1)])
    got = {r.offset: r.lateness_seconds for r in S.late_messages(m, chunk=chunk).collect()}
    assert got == {1: 5.0, 3: 10.0, 5: 1.0}


def test_loss_before_resume_stops_unless_tolerated(spark):
    m = _msgs(spark, [(0, 50, 0), (0, 51, 1), (1, 0, 0)])
    commits = spark.createDataFrame(
        [(0, "t", 0, 0, 40, T0, T0), (0, "t", 1, 0, 1, T0, T0)],
        "batch_id bigint, topic string, partition int, start_offset bigint, end_offset bigint, planned_at timestamp, committed_at timestamp",
    )
    check = S.data_loss_check(m, commits)
    assert {r.partition: r.lost for r in check.collect()} == {0: 10, 1: 0}
    with pytest.raises(RuntimeError):
        S.assert_no_data_loss(check)
    S.assert_no_data_loss(check, tolerate=True)
