"""Ready-made jobs. Each ``*_job``-style function with signature
``(spark, base, ...)`` reads the named tables under folder ``base``; the
functions they call take DataFrames, so the same logic runs on any source."""
