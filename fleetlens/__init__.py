"""fleetlens: Spark-native telemetry analytics for fleets of machines.

Operators are plain ``DataFrame -> DataFrame`` functions; ``fleetlens.plans``
composes them into the wind-turbine jobs (staging, facts, history, metrics,
quality checks, incremental loads) and ``fleetlens.streaming`` runs the same
pipeline on Structured Streaming.
"""

__version__ = "0.1.0"
