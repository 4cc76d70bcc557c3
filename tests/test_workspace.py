"""Job folders live under the session's shared checkpoint folder."""

from __future__ import annotations

import pytest

from firstlight.workspace import fresh_folder, shared_root


def test_fresh_folders_are_new_and_under_the_checkpoint_folder(spark):
    root = shared_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert configured.rstrip("/").endswith(root.rsplit("/", 1)[-1])
    a, b = fresh_folder(spark, "job"), fresh_folder(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_a_missing_checkpoint_folder_is_an_error_that_names_the_setting():
    class Session:
        """Stands in for a session without the setting."""

        class conf:
            get = staticmethod(lambda key, default=None: default)

        class sparkContext:
            getCheckpointDir = staticmethod(lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(Session)
