"""reelcount: movie-catalog analytics on Spark.

Landed catalog CSV lines become a typed movie table, and the table feeds
reports: occurrences per genre, records per release year and frequent title
words, plus breakdowns, data-quality checks, estimates, simple models and
streaming versions of the reports. Every job is a Spark DataFrame plan built
from built-in expressions, so it runs unchanged on a laptop or a cluster.

Layout:

* ``functions``: Column expressions (line parsing, years, genres, words).
* ``operators``: DataFrame -> DataFrame steps built from those expressions.
* ``sources``: reading tables and text lines, writing reports atomically.
* ``plans``: named jobs that read tables from a folder and return a result.
* ``streaming``: Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
