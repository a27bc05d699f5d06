"""pitwall: a Spark-native lakehouse for motor-racing results.

Dated file drops of eight datasets are loaded into typed Parquet tables,
kept current with repeatable upserts and partition reloads, and turned into
race results, season standings, all-time rankings, lap analytics and
point-in-time reads of row history -- all with the DataFrame API and Spark SQL.
"""

__version__ = "0.1.0"
