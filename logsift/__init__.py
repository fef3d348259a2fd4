"""logsift: log, document and event analytics as Spark DataFrame jobs.

The package is organised by what a job does:

* ``sources``   - declared table schemas, file formats, daily tables and sinks.
* ``functions`` - column expressions (text analysis, time slicing, JSON checks).
* ``operators`` - DataFrame-to-DataFrame operators (audit, facets, search,
  keyed aggregation, joins, document maintenance, layout, sampling, charts, UDFs).
* ``streaming`` - Structured Streaming jobs over topics and growing tables.
* ``plans``     - ready-made jobs that read tables from a folder and return a result.
"""

__version__ = "0.1.0"
