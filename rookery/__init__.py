"""Player and game analytics on Apache Spark.

Data flows through the packages in this order: ``ingest`` (raw JSON to processed tables),
``star`` (dimensions and facts), ``marts``, ``quality`` (data quality gate) and ``dashboard``.
``plans`` chains these stages into restartable jobs, and ``streaming`` updates results between runs.
"""

__version__ = "0.1.0"
