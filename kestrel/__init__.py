"""kestrel: securities and customer analytics as Spark DataFrame jobs.

Every operator is a function from DataFrames to a DataFrame, planned lazily by
Spark SQL. Dates, keys and thresholds are arguments. Jobs that read a folder of
Parquet tables take that folder as an argument and name no location of their own.
"""

__version__ = "0.1.0"
