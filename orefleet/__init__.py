"""orefleet: Spark analytics for telemetry of a fleet of heavy mining machines.

Operators are functions from DataFrames to DataFrames (``orefleet.operators``); sources and sinks
read and write Parquet tables (``orefleet.sources``); jobs and named reports over a folder of
tables live in ``orefleet.plans``; continuous versions run on Structured Streaming
(``orefleet.streaming``).
"""

__version__ = "0.1.0"
