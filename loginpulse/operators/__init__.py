"""DataFrame operators: each takes and returns a DataFrame.

The same function serves batch replays and streaming jobs wherever Spark
allows it; reading and writing stay in :mod:`loginpulse.sources` and
:mod:`loginpulse.streaming`.
"""
