"""Fault injection helpers that make a job fail at a chosen point."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.storage import files

INJECTED_FAILURE_MESSAGE = "stopped by the test"


def stops_before_publishing(path_part: str) -> AbstractContextManager:
    """Inject and expect a failure after the data is written, just before the commit to a matching path."""
    return _inject_publish_failure(path_part, published=False)


def stops_after_publishing(path_part: str) -> AbstractContextManager:
    """Inject and expect a failure immediately after a commit to a matching path."""
    return _inject_publish_failure(path_part, published=True)


@contextmanager
def _inject_publish_failure(path_part: str, published: bool) -> Iterator[None]:
    original_publish = files.publish_text

    def publish_with_failure(spark, path: str, text: str) -> None:
        if published or path_part not in path:
            original_publish(spark, path, text)
        if path_part in path:
            raise OSError(INJECTED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(files, "publish_text", publish_with_failure)
        yield


def failing_when_read(rows: DataFrame) -> DataFrame:
    """Return `rows` with a filter that fails any task that evaluates it."""
    return rows.where(
        F.assert_true(F.spark_partition_id() < 0, INJECTED_FAILURE_MESSAGE).isNull()
    )
