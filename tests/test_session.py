"""Session helpers."""

from gamepulse.session import release_shuffles

KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def test_release_shuffles_restores_the_setting(spark):
    before = spark.conf.get(KEY, None)
    with release_shuffles(spark):
        assert spark.conf.get(KEY) == "true"
        frame = spark.range(100).repartition(3, "id")
        assert frame.checkpoint().count() == 100
        assert frame.count() == frame.count() == 100
    assert spark.conf.get(KEY, None) == before
