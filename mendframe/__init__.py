"""mendframe: clean, reconcile and profile messy multi-source tables on Spark.

Subpackages:

* ``functions`` - Column -> Column parsers and casts (money, dates, durations, JSON values).
* ``operators`` - DataFrame -> DataFrame steps (record key filters, dedupe, profiles, joins).
* ``sources`` - fixed-schema readers and table writers.
* ``plans`` - the film-data refresh and its profiling jobs, built from the above.
* ``streaming`` - Structured Streaming jobs over arriving rating files.
"""

__version__ = "0.1.0"
