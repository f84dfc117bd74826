"""chatlytics: chat and channel archive analytics on Apache Spark.

The package is organised by role:

* ``sources``   - readers and writers for exports, landed API records, CSV,
  forward files, plain-text lists and JDBC tables;
* ``functions`` - column expressions (rich-text flattening, normalisation,
  stopword removal, author aliasing);
* ``operators`` - DataFrame-to-DataFrame building blocks (threads, activity,
  authors, terms, history, reactions, forward network, registry);
* ``plans``     - runnable queries and jobs over a folder of tables;
* ``streaming`` - Structured Streaming ingest of landed records.
"""

__all__ = ["session", "tables"]
