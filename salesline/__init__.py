"""salesline: PySpark jobs that flatten, clean, enrich and load a distributor's sales data.

Subpackages: ``functions`` (column helpers), ``operators`` (DataFrame to
DataFrame steps), ``sources`` (reading and writing tables and workbooks),
``plans`` (jobs over a folder of input tables) and ``streaming`` (the same
loads as Structured Streaming jobs).
"""

__version__ = "0.1.0"
