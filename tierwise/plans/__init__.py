"""End-to-end jobs. Each takes ``(spark, data_dir)``, reads the warehouse tables
under ``data_dir`` with their declared schemas, and returns a DataFrame.

Jobs that materialise results write them under the warehouse (catalog tables)
or under the session's checkpoint folder, and return what they wrote.
"""
