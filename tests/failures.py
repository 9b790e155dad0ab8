"""Fault injection for simulating a job crash at a chosen point."""

from contextlib import contextmanager

import pytest

from cartwright.sources import files


@contextmanager
def stopped_before_publishing(path_part: str):
    """Inject a failure just before publishing a file whose path contains ``path_part``.

    The job's data is already written at that point. The enclosed block must raise the error.
    """
    publish_text = files.publish_text

    def publish_or_fail(spark, path, text):
        if path_part in path:
            raise RuntimeError("stopped by the test")
        publish_text(spark, path, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "publish_text", publish_or_fail)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
