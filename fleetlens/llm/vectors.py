"""Vector columns as matrices, for the operators on embeddings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def matrices(column: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and values (as doubles) of the usable vectors, one pair of arrays for each length found.

    Vectors that are NULL or empty, or hold a NULL or non-finite component, are left out.
    """
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        flat = pc.list_flatten(column.take(pa.array(rows))).cast(pa.float64())
        values = flat.to_numpy(zero_copy_only=False).reshape(-1, length)
        good = np.isfinite(values).all(1)
        yield rows[good], values[good]
