"""Regional innovation analytics on Spark.

The package turns landed registry hits (patents, trademarks) and publication
listings into resolved records, fractional counts per region and class, and
revealed-comparative-advantage and complexity indices.  Every step is a
``DataFrame -> DataFrame`` function; slices (dimension, year) and region levels
are columns, so one plan covers any number of slices.

Sub-packages:

* ``sources``   reading landed tables, dictionaries, stage files and reports
* ``functions`` column expressions (address rules, class parsing, scoring)
* ``operators`` relational steps (records, filters, resolution, encoding,
  totals, specialization, complexity)
* ``plans``     composed jobs from landed data to reports
* ``streaming`` incremental versions of the jobs on Structured Streaming
"""

LEVELS = ("city", "province", "island", "dev_econ", "dev_main")
"""Region levels, finest first. Every count and index is computed at each."""
