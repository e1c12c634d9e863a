"""Running Python over texts in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

SLICE_BYTES = 4 << 20


def slices(batches: Iterator[pa.RecordBatch], max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows of about ``max_bytes`` each.

    A row larger than that comes alone. Memory inside a task then follows the
    longest text, not how many rows Spark puts in a batch.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        step = max(1, min(batch.num_rows, batch.num_rows * max_bytes // max(1, batch.nbytes)))
        for start in range(0, batch.num_rows, step):
            part = batch.slice(start, step)
            if part.nbytes <= 2 * max_bytes:
                yield part
            else:
                yield from (part.slice(row, 1) for row in range(part.num_rows))


class Memo(dict):
    """A dictionary that forgets everything when it holds ``most`` entries."""

    def __init__(self, most: int = 500_000):
        super().__init__()
        self.most = most

    def trim(self) -> None:
        if len(self) > self.most:
            self.clear()
