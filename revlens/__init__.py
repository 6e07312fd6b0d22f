"""revlens: review analytics on Spark.

Cleans landed app-store reviews, scores their sentiment with a word lexicon and a
supplied classifier, assigns per-bank themes, loads a warehouse table and reports
on ratings, trends, satisfaction drivers and pain points.

Sub-packages:

* ``functions`` - column expressions (text tests, labels, exact rounding, lookups).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks.
* ``sources``   - declared-schema readers and writers (Parquet, CSV, JDBC, warehouse).
* ``plans``     - runnable jobs over a folder of input tables.
* ``streaming`` - Structured Streaming and batch-incremental variants of cleaning.
"""

__version__ = "0.1.0"
