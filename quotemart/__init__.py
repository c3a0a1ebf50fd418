"""A data warehouse for daily equity prices, built on Apache Spark.

``sources`` reads landed files, ``operators`` and ``functions`` transform DataFrames and columns,
``jobs`` and ``streaming`` write results through ``storage``, and ``plans`` exposes each of them as
a named query over a directory of tables.
"""
