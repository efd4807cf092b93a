"""Session helpers: the shared checkpoint folder and the recommended settings."""

from __future__ import annotations

from lodgeflow.session import RECOMMENDED_CONF, build_session, checkpoint_root


def test_checkpoint_root_comes_from_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None)
    root = checkpoint_root(spark)
    if configured:
        assert root == configured.rstrip("/")
    else:
        assert root.endswith("/_checkpoints")


def test_build_session_applies_recommended_settings(spark):
    session = build_session()
    assert session.conf.get("spark.sql.adaptive.enabled") == RECOMMENDED_CONF["spark.sql.adaptive.enabled"]
    assert session.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    assert session.conf.get("spark.sql.session.timeZone") == "UTC"
