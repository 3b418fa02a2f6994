"""Jobs over a data folder: each function takes ``(spark, data_dir, ...)`` and returns a DataFrame.

The data folder holds one Parquet table per stage of the order flow
(``order_staging.parquet``, ``sellers.parquet`` ...).  Jobs that write sinks or
state do so under the session's shared checkpoint folder unless given a
folder of their own.
"""
