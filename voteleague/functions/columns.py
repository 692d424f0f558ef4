"""Column expressions used across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of ASCII letters and digits; every other character,
# accented letters, apostrophes, emoji and white space included, separates words.
WORD_PATTERN = r"[A-Za-z0-9]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def song_label(artists: Column | str = "artists", title: Column | str = "title",
               sep: str = " - ") -> Column:
    """``artists + sep + title`` with a NULL part read as empty text."""
    return F.concat(F.coalesce(_col(artists), F.lit("")), F.lit(sep),
                    F.coalesce(_col(title), F.lit("")))


def genre_list(artist_genres: Column | str = "artist_genres",
               track_tags: Column | str = "track_tags") -> Column:
    """Artist genres followed by track tags, duplicates kept; NULL if either is NULL."""
    return F.concat(_col(artist_genres), _col(track_tags))


def rounded_seconds(duration_ms: Column | str = "duration_ms") -> Column:
    """Milliseconds to whole seconds, rounding half up."""
    ms = _col(duration_ms).cast("bigint")
    return F.floor((ms + F.lit(500)) / F.lit(1000)).cast("int")


def utc_day(ts: Column | str = "created") -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def word_tokens(text: Column | str) -> Column:
    """The words of a text as an array, in order of occurrence."""
    return F.regexp_extract_all(_col(text), F.lit(WORD_PATTERN), 0)
