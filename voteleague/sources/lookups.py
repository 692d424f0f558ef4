"""Building and maintaining the metadata lookup tables.

Lookups are fetched per distinct key from remote services by a caller-given
function, spread over tasks, with retries; failures become rows with an
error instead of failing the job. Fetched batches merge into the stored
table by key, the new row winning.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FETCH_ATTEMPTS = 5
FETCH_DELAY_SECONDS = 2.0


def _with_retries(fetch: Callable[[object], dict | None], key: object, attempts: int,
                  delay: float) -> tuple[dict | None, str | None]:
    error = None
    for attempt in range(attempts):
        try:
            return fetch(key), None
        except Exception as exc:  # a remote failure of any kind is retried
            error = f"{type(exc).__name__}: {exc}"
            if attempt + 1 < attempts and delay > 0:
                time.sleep(delay)
    return None, error


def fetch_lookup(keys: DataFrame, key: str | Sequence[str],
                 fetch: Callable[[object], dict | None], schema: T.StructType,
                 attempts: int = FETCH_ATTEMPTS, delay: float = FETCH_DELAY_SECONDS,
                 partitions: int | None = None) -> DataFrame:
    """One row per distinct key without NULLs: the fields ``fetch`` returned, plus ``error``.

    ``key`` names one column, or several for a compound key; ``fetch`` gets
    the value, or a tuple of values. It returns a dict of the schema's other
    fields, or None when the service knows no such key; an exception is
    retried up to ``attempts`` times, ``delay`` seconds apart, and a key that
    keeps failing gets NULL fields and the last error. Spark may run a task
    twice, so ``fetch`` must be safe to repeat; write the result out before
    using it. ``partitions`` bounds how many calls run at once.
    """
    names = [key] if isinstance(key, str) else list(key)
    distinct = keys.select(*names).dropna().distinct()
    if partitions:
        distinct = distinct.repartition(partitions, *names)
    fields = [f for f in schema.fields if f.name not in names]
    key_fields = [schema[n] if n in schema.fieldNames() else T.StructField(n, T.StringType())
                  for n in names]
    out_schema = T.StructType(key_fields + fields + [T.StructField("error", T.StringType())])
    columns = [f.name for f in out_schema.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for values in zip(*[batch[n] for n in names]):
                arg = values[0] if len(values) == 1 else tuple(values)
                got, error = _with_retries(fetch, arg, attempts, delay)
                row = dict(zip(names, values))
                row["error"] = error
                for f in fields:
                    row[f.name] = None if got is None else got.get(f.name)
                rows.append(row)
            yield pd.DataFrame(rows, columns=columns)

    return distinct.mapInPandas(run, out_schema)


def successful(fetched: DataFrame) -> DataFrame:
    """The fetched rows that carry metadata, without the error column."""
    return fetched.where(F.col("error").isNull()).drop("error")


def upsert_by_key(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Merge ``batch`` into ``stored`` by ``key``: batch rows win, other stored rows stay.

    A batch holding one key twice keeps its greatest row, so applying the
    same batch again gives the same table.
    """
    columns = stored.columns
    ordered = F.struct(*[F.to_json(F.struct(c)) for c in columns if c != key])
    one_per_key = (batch.select(*columns).groupBy(key)
                   .agg(F.max_by(F.struct(*[c for c in columns if c != key]), ordered).alias("_r"))
                   .select(key, "_r.*"))
    kept = stored.join(one_per_key.select(key), [key], "left_anti")
    return kept.unionByName(one_per_key)
