"""stagecraft: load staged telephony feeds into keyed stores and lint Python workflow sources.

Everything runs as Spark DataFrame jobs:

* ``sources``   read staged JSON Lines files, feed tables, store tables and source files.
* ``functions`` column expressions: canonical JSON records, merge keys, JSON field paths,
  Python parsing.
* ``operators`` DataFrame-to-DataFrame steps: deduplication, merges, conflict guards, profiles,
  lint verdicts, distributed ranking.
* ``plans``     whole jobs: the full-stage feed load, the daily entry point, the lint report.
* ``streaming`` the day-by-day incremental load over a stream of staged files.
"""

import sys

from pyspark import cloudpickle

from stagecraft.feeds import FEEDS, Feed, feed

# Python functions that run on executors (pandas UDFs, mapInPandas) are shipped with the job by
# value, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["FEEDS", "Feed", "feed"]
