"""marquee: Spark-native analytics for a film and television catalogue and its live ratings feed.

The package is organised in layers:

* ``sources``   - typed readers and writers (Parquet tables, TSV dumps, text, the feed stream);
* ``functions`` - column expressions shared by many queries (list splitting, feed-line parsing, ...);
* ``operators`` - reusable DataFrame operators (top-k per group, co-credit pairs, graph iterations, sketches);
* ``plans``     - the batch analyses, each a pure function from DataFrames to a DataFrame;
* ``streaming`` - Structured Streaming jobs over the ratings feed;
* ``jobs``      - entry points taking ``(spark, base_dir)`` that load the tables and run one analysis.
"""

__version__ = "0.1.0"
