import pytest

from tickloom.session import scoped_settings


def test_scoped_settings_restores_set_and_unset_configs_on_error(spark):
    set_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with pytest.raises(KeyError), scoped_settings(
        spark, {set_key: "3", unset_key: "5"}
    ):
        assert (spark.conf.get(set_key), spark.conf.get(unset_key)) == ("3", "5")
        raise KeyError
    assert (spark.conf.get(set_key), spark.conf.get(unset_key, None)) == ("8", None)
