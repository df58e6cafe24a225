"""Arrow columns of texts, cut into pieces that bound a worker's memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 4_000_000


def row_ranges(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose ``sizes`` add up to about ``most``, one row at least."""
    totals = np.cumsum(sizes)
    at = 0
    while at < len(sizes):
        end = int(np.searchsorted(totals, (totals[at - 1] if at else 0) + most, side="right"))
        end = max(end, at + 1)
        yield at, end
        at = end


def pieces(texts: pa.Array, most: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows of a text column that hold about ``most`` bytes each."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    return row_ranges(sizes, most)
