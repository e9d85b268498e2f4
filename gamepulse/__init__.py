"""gamepulse: mobile-game telemetry analytics on Spark.

Every report is a plain function from DataFrames to a DataFrame, so Catalyst
sees one declarative plan per report and chooses the physical strategy.
"""

__version__ = "0.1.0"
