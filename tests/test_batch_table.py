"""Tables that grow by batches: compaction changes files, never rows."""

import pytest

from churnlake.sources import batchtable


def test_compaction_keeps_rows_and_partitions(spark, scratch, monkeypatch):
    rows = [(1, None), (1, None), (2, float("nan")), (3, 0.5), (None, 1.0)]
    table = spark.createDataFrame(rows, "bucket int, x double")
    store = batchtable.BatchTable(f"{scratch}/store", table.schema, ("bucket",))
    for _ in range(4):
        store.append(table)
    reader = store.read(spark)
    before, after = store.compact(spark)
    assert before >= 16 and after == 4 and reader.count() == 20  # earlier readers keep their files
    store.append(table)
    assert sorted(map(str, store.read(spark).collect())) == sorted(map(str, table.collect() * 5))
    with monkeypatch.context() as patch, pytest.raises(batchtable.CompactionFailed):
        marks = iter("ab")  # as if the rewritten rows differed
        patch.setattr(batchtable, "_fingerprint", lambda rows: next(marks))
        store.compact(spark)
    assert store.read(spark).count() == 25 and store.compact(spark)[1] == 4
