"""League reports: each takes a :class:`~voteleague.League` and returns a lazy DataFrame.

``season`` is part of every grouping key, window partition and output, so one
call covers every league in the input and seasons never mix.
"""
