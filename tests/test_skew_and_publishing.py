"""Joins with very frequent keys, and reports that are replaced as a whole."""

import pytest
from pyspark.sql import functions as F

from equirank.operators.scoring import extreme_ratings
from equirank.operators.skew import join_lookup


@pytest.mark.parametrize("hot_keys", [0, 1, 3, 100])
def test_lookup_finds_every_row_once(spark, hot_keys):
    rows = spark.range(200).selectExpr("id", "if(id % 2 = 0, 0, if(id = 7, null, id % 9)) as key")
    lookup = rows.where("key is not null and key != 5").groupBy("key").agg(F.max("id").alias("last"), F.count("*").alias("n"))
    want = sorted(map(tuple, rows.join(lookup.drop("n"), "key").collect()))
    found = join_lookup(rows, lookup, "key", "n", hot_keys)
    assert found.columns == ["key", "id", "last"] and sorted(map(tuple, found.collect())) == want


def test_extremes_of_a_popular_candidate(spark):
    clean = spark.range(5000).selectExpr("concat('r', id) as rater_email", "if(id % 10 = 0, id, 1L) as candidate_number", "id % 5 + 1 as score")
    popular = extreme_ratings(clean).where("candidate_number = 1")
    assert popular.agg(F.count_if("is_lowest"), F.count_if("is_highest")).first() == (500, 1000)
