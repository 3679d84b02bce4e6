import pytest
from lakeloom.session import ROWS_PER_PART, small_shuffle_parts


def test_shuffle_parts_grow_in_number_with_the_rows(spark):
    """A part never gets more rows, and the session's own settings come back."""
    setting = "spark.sql.shuffle.partitions"
    usual = int(spark.conf.get(setting))
    with small_shuffle_parts(spark, 5 * usual * ROWS_PER_PART):
        assert int(spark.conf.get(setting)) == 5 * usual
    with small_shuffle_parts(spark, 1):
        assert int(spark.conf.get(setting)) == usual
    assert int(spark.conf.get(setting)) == usual
