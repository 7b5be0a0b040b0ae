"""Merging into the bucketed table. All rows are made up."""

import glob
import os

from equirank.sources import keyed_table
from equirank.sources.keyed_table import KeyedTable

SCHEMA = "name string, item long, score long, at long"


def make(tmp_path, spark):
    table = KeyedTable(f"{tmp_path}/table", SCHEMA, ("name", "item"), ("at",), ("item",), buckets=8)
    return table, lambda rows: table.merge(spark.createDataFrame(rows, SCHEMA))


def rows(table, spark):
    return sorted(map(tuple, table.read(spark).collect()))


def files(tmp_path):
    return {path: os.stat(path).st_mtime_ns for path in glob.glob(f"{tmp_path}/table/**/*.parquet", recursive=True)}


def test_latest_row_of_each_key_stays(spark, tmp_path):
    table, merge = make(tmp_path, spark)
    assert rows(table, spark) == []
    first = [("a", 1, 5, 10), ("a", 2, 4, 10), ("b", 1, 3, 10), ("b", 1, 1, 9)]
    assert merge(first) and rows(table, spark) == [("a", 1, 5, 10), ("a", 2, 4, 10), ("b", 1, 3, 10)]
    merge([("a", 1, 2, 11), ("a", 2, 9, 8), ("c", 3, 1, 1)])
    assert rows(table, spark) == [("a", 1, 2, 11), ("a", 2, 4, 10), ("b", 1, 3, 10), ("c", 3, 1, 1)]


def test_only_changed_buckets_are_written(spark, tmp_path):
    table, merge = make(tmp_path, spark)
    merge([("a", item, 1, 1) for item in range(40)])
    before, versions = files(tmp_path), table.versions(spark)
    assert len(versions) == 8
    assert merge([("a", item, 7, 1) for item in range(40)]) == [] and files(tmp_path) == before
    changed = merge([("a", 5, 2, 2), ("a", 6, 3, 0)])
    assert len(changed) == 1 and before.items() <= files(tmp_path).items()
    assert {bucket for bucket, version in table.versions(spark).items() if version != versions[bucket]} == set(changed)
    assert len(rows(table, spark)) == 40 and ("a", 5, 2, 2) in rows(table, spark)


def test_a_merge_without_its_record_has_no_effect(spark, tmp_path):
    table, merge = make(tmp_path, spark)
    merge([("a", 1, 1, 1)])
    # What a merge leaves behind that failed before its record was written.
    spark.createDataFrame([("a", 1, 9, 9)], SCHEMA).write.parquet(f"{tmp_path}/table/data/version=2/bucket=0")
    assert rows(table, spark) == [("a", 1, 1, 1)]
    merge([("a", 1, 2, 2)])
    assert rows(table, spark) == [("a", 1, 2, 2)]


def test_a_merge_writes_its_newer_rows_only(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "MOST_PIECES", 3)
    table, merge = make(tmp_path, spark)
    merge([(name, 1, 0, 5) for name in "abcdefgh"])
    for at in (6, 7):
        assert len(merge([("a", 1, at, at), ("b", 1, 9, 4)])) == 1
        assert spark.read.parquet(f"{tmp_path}/table/data/version={at - 4}").count() == 1
    assert [len(versions) for versions in table.pieces(spark).values()] == [3]
    # The fourth piece is one too many: the bucket is written anew as one.
    merge([("a", 1, 8, 8)])
    assert [len(versions) for versions in table.pieces(spark).values()] == [1]
    assert rows(table, spark) == [("a", 1, 8, 8)] + [(name, 1, 0, 5) for name in "bcdefgh"]
    merge([("h", 1, 2, 6)])
    assert rows(table, spark)[-1] == ("h", 1, 2, 6) and len(rows(table, spark)) == 8
