"""Query plans over a folder of topic tables: each takes (spark, tables_dir) and returns a DataFrame.

The tables folder holds ``sensor_records``, ``gateway_records``,
``text_records`` (topic records) and ``consumer_offsets`` (commit history),
one Parquet table each.
"""
