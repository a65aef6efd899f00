"""Session helpers: the shared checkpoint folder, scratch paths and feed tuning."""

from __future__ import annotations

from weft.session import FEED_OPEN_COST, checkpoint_root, feed_session, scratch_path


def test_scratch_paths_are_fresh_and_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_feeds_get_settings_of_their_own(spark):
    listing, open_cost = "spark.sql.sources.parallelPartitionDiscovery.threshold", "spark.sql.files.openCostInBytes"
    before = (spark.conf.get(listing), spark.conf.get(open_cost))
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "123")
    try:
        own = feed_session(spark, 5000, {"spark.sql.shuffle.partitions": "3"})
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert own.conf.get(listing) == "5000" and int(own.conf.get(open_cost)) == FEED_OPEN_COST
    assert own.conf.get("spark.sql.shuffle.partitions") == "3" and own.conf.get("spark.sql.files.maxRecordsPerFile") == "123"
    assert own.conf.get("spark.sql.session.timeZone") == spark.conf.get("spark.sql.session.timeZone")
    assert feed_session(own, 100).conf.get(listing) == "5000"
    assert (spark.conf.get(listing), spark.conf.get(open_cost)) == before
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
