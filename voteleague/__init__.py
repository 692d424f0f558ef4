"""Analytics for song-voting leagues on Spark.

Competitors submit tracks to themed rounds and award each other points. This
package loads league exports into season-partitioned Parquet, enriches
submissions with genre and length metadata, and computes leaderboards, song,
artist and genre rankings, voting matrices, round outcomes, playlist-position
trends and comment word tables as lazy DataFrames over any number of seasons.

Every report keeps ``season`` in its grouping keys, so one job serves all
leagues at once and seasons never mix.
"""

from voteleague.session import build_session, work_dir
from voteleague.sources.league import League

__all__ = ["League", "build_session", "work_dir"]
