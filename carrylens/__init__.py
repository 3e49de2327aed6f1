"""Funding-rate analytics for perpetual futures, implemented as Spark jobs.

Terminology used throughout the package:

venue
    An exchange, identified by the ``exchange`` column.
series
    One symbol on one venue. String comparisons are always exact.
tick
    One poll of one venue. Its rows share a timestamp; ticks are not aligned across venues.
epoch
    One funding period of 1, 2, 4 or 8 hours.
APY
    The per-epoch rate annualized without compounding; 0.5 means 50%.
leg
    One side of a pair. The short leg collects the higher funding, the long leg pays the lower.
"""

__version__ = "0.1.0"
