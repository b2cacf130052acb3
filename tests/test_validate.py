"""Key and reference checks on small tables made up for the tests."""

from arenastat.plans import validate
from arenastat.plans.lake import Lake


def test_null_and_duplicate_keys_come_from_one_reading(spark):
    checks = spark.createDataFrame([("a", 2, 0), ("b", 0, 3), ("c", 1, 1), ("d", 0, 0)],
                                   "model string, null_rows long, dup_keys long")
    apart = validate.validate_null_keys(None, checks).unionByName(validate.validate_duplicate_keys(None, checks))
    together = validate.key_issues(checks)
    assert together.schema.simpleString() == apart.schema.simpleString()
    assert sorted(together.collect()) == sorted(apart.collect()) and together.count() == 4


def test_orphans_count_rows_not_references(spark):
    child = spark.createDataFrame([("a", 1)] * 3 + [("b", 1)] * 2 + [("c", None)], "s string, k long")
    parent = spark.createDataFrame([("b", 1), ("b", 1), (None, 1)], "s string, k long")
    assert validate._orphans(child, ("s", "k"), parent, ("s", "k")).first().n == 3
    assert validate._orphans(parent, ("s", "k"), child, ("s", "k")).first().n == 0


def test_display_catalog_does_not_read_documents_again(spark, small):
    lake = Lake(spark, small)
    lake.identity_union  # written by an earlier step of the rebuild
    assert not [f for f in lake.gold_display_catalog.inputFiles() if "-documents-" in f]


def test_catalogs_do_not_read_match_bodies(spark, small):
    lake = Lake(spark, small)
    read = lake.gold_latest_catalog.inputFiles() + lake.payload_bodies.inputFiles()
    assert not [f for f in read if f"{small}/payloads.parquet" in f]
    assert lake.record_payloads.count() == lake.table("payloads").where(
        "dataset IS NULL OR dataset NOT IN ('match-v5.match', 'match-v5.timeline')").count()
