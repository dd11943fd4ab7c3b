"""retentio: e-commerce retention and ad-spend analytics on Spark.

Every job is a lazy ``DataFrame -> DataFrame`` function; nothing runs until
the caller writes or collects the result.
"""

__version__ = "0.1.0"
