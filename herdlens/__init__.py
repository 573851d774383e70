"""herdlens: farm sensor telemetry analytics on Spark.

Plain functions from DataFrames to DataFrames: staging, rollups, health and
behaviour scores, weather stress, machine-learning features, geofencing, live
stream operators, data quality, lineage and batch model scoring. Importing the
package starts no Spark session.
"""

__version__ = "0.1.0"
