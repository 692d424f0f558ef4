"""Integer vectors from embeddings, and exact products of them."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(rows: DataFrame, vector: str = "embedding", scale: int = 256,
                  keep: Sequence[str] = ()) -> DataFrame:
    """vec_id, the columns of ``keep``, and v: every component x as floor(scale * x).

    Vectors that are null, empty, or hold a null or non-finite component are
    left out, and so are rows without an id. Vectors of different lengths
    cannot be compared, so they raise an error.
    """
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    found = (rows.where(F.col("vec_id").isNotNull() & (F.size(vector) > 0) & good)
             .select(F.col("vec_id").cast("long"), *keep,
                     F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("v")))
    shortest, longest = found.agg(F.min(F.size("v")), F.max(F.size("v"))).first()
    if shortest != longest:
        raise ValueError(f"vectors have from {shortest} to {longest} components")
    return found


def inner_products(stock: np.ndarray, seekers: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two integer matrices, one column per seeker."""
    if not stock.size or not seekers.size:
        return np.zeros((len(stock), len(seekers)), dtype=np.int64)
    # Sums of moderate integers are exact as doubles, and much faster.
    reach = float(np.abs(stock).max()) * float(np.abs(seekers).max()) * stock.shape[1]
    kind = np.float64 if reach < 2**53 else np.int64
    return (stock.astype(kind) @ seekers.astype(kind).T).astype(np.int64)
