"""Sessions built by the library carry the settings its jobs are written for."""

from tessera.session import build_session


def test_build_session_settings(spark):
    session = build_session(app_name="settings-check", shuffle_partitions=8)
    conf = session.conf
    assert conf.get("spark.sql.adaptive.enabled") == "true"
    assert conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    assert conf.get("spark.sql.session.timeZone") == "UTC"
    assert conf.get("spark.sql.shuffle.partitions") == "8"
    assert conf.get("spark.sql.streaming.stateStore.providerClass").endswith("RocksDBStateStoreProvider")
