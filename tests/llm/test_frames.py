from __future__ import annotations

from contextlib import ExitStack

from ledgerloom.llm import frames
from ledgerloom.workspace import get_shared_dir


def test_intermediate_tables_share_one_directory_per_application(spark):
    work_dir = f"{get_shared_dir(spark)}/work-{spark.sparkContext.applicationId}/"
    for name in ("first", "second"):
        df = frames.stored(spark.range(3), name)
        assert df.count() == 3
        assert all(work_dir.removeprefix("file:") in path for path in df.inputFiles())


def test_overlapping_shuffle_cleanup_contexts_restore_session_conf(spark):
    session = spark.newSession()
    conf_key = frames._SHUFFLE_CLEANUP_CONF
    session.conf.set(conf_key, "false")
    with ExitStack() as stack:
        with frames._shuffle_cleanup_enabled(session):
            stack.enter_context(frames._shuffle_cleanup_enabled(session))
        assert session.conf.get(conf_key) == "true"
    assert session.conf.get(conf_key) == "false"
