"""Airport weather analytics on Spark.

Turns an archive of fixed-width surface weather reports into analysis-ready airport
weather tables: station selection, decoding and cleaning, hourly means, daily extremes
in local time, audits of the archive, spatial and time-series derivations, and
streaming maintenance of the same tables. Every job is a composition of DataFrame
operations; nothing is collected to the driver.
"""

__all__ = ["schemas"]
