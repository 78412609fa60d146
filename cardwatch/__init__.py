"""cardwatch: card-payment fraud detection and model monitoring on Spark.

The package is a set of ``DataFrame -> DataFrame`` operators (``operators``),
column expressions (``functions``), readers (``sources``), Structured
Streaming jobs (``streaming``) and whole jobs that read named tables
(``plans``).  Everything runs as Spark jobs; only bounded aggregates such as
a handful of range boundaries ever reach the Spark driver.
"""

__version__ = "0.1.0"
