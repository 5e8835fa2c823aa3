"""Track which rows of an append-only table a consumer has processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.sources.tables import Table


class ChangeCursor:
    """A consumer's offset in a table. The `position` table is written with the last consumed source batch number."""

    def __init__(self, source: Table, position: Table):
        self.source = source
        self.position = position

    def pending(self) -> DataFrame:
        """Return the rows appended since the last consumed batch, without advancing the cursor."""
        return self.source.read(after=self.position.last_batch())

    def consume(self, handler: Callable[[DataFrame], object]) -> bool:
        """Pass the pending rows to `handler`, and advance the cursor once it returns.

        Returns False without calling `handler` if no rows are pending. After a failure, the rows are redelivered.
        """
        end_batch = self.source.last_batch()
        pending = self.source.read(after=self.position.last_batch(), through=end_batch)
        if pending.isEmpty():
            return False
        handler(pending)
        self.position.replace(
            self.source.spark.sql(f"select {end_batch}L as consumed_through"), end_batch
        )
        return True
