"""Commit markers that make batch appends idempotent across retries, using constant storage."""

import uuid

from pyspark.sql import SparkSession

from candlehouse.storage import Files


class BatchCommitMarker:
    """Tracks the append of batch ID ``batch`` with a start marker and a commit marker in ``folder``.

    Only a job's latest batch is ever retried, so all batches reuse the same two files. A crash while writing either
    is safe: no rows are appended until the start marker is complete, and without the commit marker a retry checks
    for rows that were already written.
    """

    def __init__(self, spark: SparkSession, folder: str, batch: int):
        self.batch = batch
        self._files = Files(spark, folder)
        self._begun = f"{folder}/begun"
        self._landed = f"{folder}/landed"
        start_marker = self._files.get(self._begun) or {"batch": -1}
        self.tag: str | None = (
            start_marker["tag"] if start_marker["batch"] == batch else None
        )
        self.landed = start_marker["batch"] > batch or self._files.get(
            self._landed
        ) == {"batch": batch}

    def begin(self) -> str:
        """Write the start marker if needed and return the batch's file name tag, which is stable across retries."""
        if self.tag is None:
            self.tag = f"batch-{uuid.uuid4().hex}"
            self._files.put(self._begun, {"batch": self.batch, "tag": self.tag})
        return self.tag

    def finish(self) -> None:
        self._files.put(self._landed, {"batch": self.batch})
        self.landed = True
