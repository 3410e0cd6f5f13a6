"""stratus: weather-station analytics on Spark.

The library turns landed station files, live-condition responses, airport
reports and buoy text into typed observation tables, keeps hourly and daily
rollups current in batch or with Structured Streaming, and answers serving,
quality, registry and sales queries.  Every operator takes and returns
DataFrames and works across any number of stations at once.
"""

__version__ = "0.1.0"
