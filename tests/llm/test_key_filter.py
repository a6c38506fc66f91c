"""The filter lets every key pass, and few other values."""

from pyspark.sql import functions as F

from tripforge.llm.key_filter import may_hold


def test_every_key_passes_and_few_others(spark):
    values = spark.range(40_000).select("id", F.xxhash64("id").alias("hash"))
    test = may_hold(values.where("id < 20000"), "hash")
    passed = {row.id for row in values.where(test("hash")).select("id").collect()}
    assert set(range(20_000)) <= passed and len(passed) < 20_100
    assert values.where(may_hold(values.limit(0), "hash")("hash")).count() == 0
