"""matchflow: football league analytics as composable Spark DataFrame jobs.

Crawled match rows, squad lists, prediction writes and fetched web pages go
in; typed tables, point-in-time features, model evaluations, title odds and
result queries come out.  Every operator takes and returns DataFrames and
handles any number of leagues and seasons in one plan.
"""

__version__ = "0.1.0"
