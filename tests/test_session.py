"""Session helpers: recommended settings and the checkpoint folder."""

from mise import session


def test_recommended_settings_apply(spark):
    before = {k: spark.conf.get(k, None) for k in session.recommended_conf()}
    try:
        session.apply(spark, shuffle_partitions=64)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "64"
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_checkpoint_folder_is_known(spark):
    folder = session.ensure_checkpoint_dir(spark)
    assert folder
    assert spark.sparkContext.getCheckpointDir()
