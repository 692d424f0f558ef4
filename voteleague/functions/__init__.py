"""Column expressions shared by the reports; all run inside the JVM."""

from voteleague.functions.columns import (
    genre_list,
    rounded_seconds,
    song_label,
    utc_day,
    word_tokens,
)

__all__ = ["genre_list", "rounded_seconds", "song_label", "utc_day", "word_tokens"]
