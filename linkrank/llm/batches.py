"""Arrow batches of texts in parts of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def blocks(batch: pa.RecordBatch, chars: int) -> Iterator[tuple[pa.Array, list[str | None]]]:
    """The first column and the texts of the second one, in slices of about ``chars`` characters.

    A longer text is a slice of its own.
    """
    sizes = np.cumsum(pc.fill_null(pc.utf8_length(batch.column(1)), 0).to_numpy())
    start = 0
    while start < len(sizes):
        before = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, before + chars, side="right")))
        yield batch.column(0)[start:stop], batch.column(1)[start:stop].to_pylist()
        start = stop
