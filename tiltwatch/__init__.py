"""Churn and tilt features from online-game event logs, built as Spark jobs.

Subpackages: ``functions`` (column expressions and the event vocabulary),
``sources`` (readers and writers), ``operators`` (DataFrame operators),
``plans`` (named jobs over a table folder) and ``streaming`` (Structured
Streaming jobs).
"""

__version__ = "0.1.0"
