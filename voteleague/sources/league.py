"""The league bundle: the four export tables and the three lookups.

Tables are read lazily, with a fixed schema bound by column name, from
``<root>/<table>.parquet`` (a file, or a folder partitioned by ``season``).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voteleague.sources.schemas import ALL_TABLES, ENRICHED_SUBMISSIONS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               seasons: Iterable[int] | Column | None = None) -> DataFrame:
    """Read one stored table, keeping only the chosen seasons.

    ``seasons`` is a collection of season numbers or a boolean Column over
    ``season``; either reaches the scan as a partition or row-group filter.
    Submissions stored with their enrichment come with it.
    """
    schema = ALL_TABLES[name]
    if name == "submissions" and _is_enriched(spark, root):
        schema = ENRICHED_SUBMISSIONS
    df = spark.read.schema(schema).parquet(table_path(root, name))
    df = df.select(*schema.fieldNames())
    if seasons is not None and "season" in schema.fieldNames():
        df = df.where(season_filter(seasons))
    return df


def _is_enriched(spark: SparkSession, root: str) -> bool:
    stored = spark.read.parquet(table_path(root, "submissions")).columns
    return set(ENRICHED_SUBMISSIONS.fieldNames()) <= set(stored)


def season_filter(seasons: Iterable[int] | Column) -> Column:
    if isinstance(seasons, Column):
        return seasons
    chosen = sorted({int(s) for s in seasons})
    if not chosen:
        return F.lit(False)
    return F.col("season").isin(chosen)


class League:
    """Lazy access to the tables of one or many seasons.

    Build it from a stored root with :meth:`read`, or from DataFrames with
    :meth:`of`. Missing lookup tables raise on access.
    """

    def __init__(self, frames: dict[str, DataFrame]):
        self._frames = dict(frames)

    @classmethod
    def read(cls, spark: SparkSession, root: str,
             seasons: Iterable[int] | Column | None = None) -> "League":
        return _StoredLeague(spark, root, seasons)

    @classmethod
    def of(cls, **frames: DataFrame) -> "League":
        return cls(frames)

    def with_enriched(self, path: str) -> "League":
        """This league with the stored enriched submissions at ``path``.

        Genre and tag reports then read the stored columns instead of joining
        the lookups again.
        """
        spark = self.submissions.sparkSession
        stored = spark.read.schema(ENRICHED_SUBMISSIONS).parquet(path)
        return self.replace(submissions=stored.select(*ENRICHED_SUBMISSIONS.fieldNames()))

    def of_seasons(self, seasons: Iterable[int] | Column) -> "League":
        """This league restricted to some seasons; the lookups stay whole."""
        return League({name: df.where(season_filter(seasons)) if "season" in df.columns else df
                       for name, df in ((n, self.table(n)) for n in self.names())})

    def table(self, name: str) -> DataFrame:
        try:
            return self._frames[name]
        except KeyError:
            raise KeyError(f"league has no table {name!r}") from None

    def replace(self, **frames: DataFrame) -> "League":
        merged = {name: self.table(name) for name in self.names()}
        merged.update(frames)
        return League(merged)

    def names(self) -> list[str]:
        return list(self._frames)

    @property
    def competitors(self) -> DataFrame:
        return self.table("competitors")

    @property
    def rounds(self) -> DataFrame:
        return self.table("rounds")

    @property
    def submissions(self) -> DataFrame:
        return self.table("submissions")

    @property
    def votes(self) -> DataFrame:
        return self.table("votes")

    @property
    def tracks(self) -> DataFrame:
        return self.table("tracks")

    @property
    def artists(self) -> DataFrame:
        return self.table("artists")

    @property
    def tags(self) -> DataFrame:
        return self.table("tags")


class _StoredLeague(League):
    """A league whose tables are read from a root folder on first use."""

    def __init__(self, spark: SparkSession, root: str,
                 seasons: Iterable[int] | Column | None):
        super().__init__({})
        self._spark = spark
        self._root = root
        self._seasons = seasons

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in ALL_TABLES:
                raise KeyError(f"league has no table {name!r}")
            self._frames[name] = read_table(self._spark, self._root, name, self._seasons)
        return self._frames[name]

    def names(self) -> list[str]:
        return list(ALL_TABLES)
