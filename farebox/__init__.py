"""farebox: load and analyse taxi trip records with Spark.

Subpackages:

* ``functions``: column functions (missing values, parsing, money, calendar keys);
* ``sources``: readers for CSV, gzipped CSV, Parquet, URLs, inline rows and tables;
* ``sinks``: table, Parquet, partition and JDBC writers;
* ``operators``: relational building blocks and delivery/quality operators;
* ``plans``: load jobs and analytical questions, with dataset entry points;
* ``streaming``: incremental loads and running aggregates over trip streams.
"""

__version__ = "0.1.0"
