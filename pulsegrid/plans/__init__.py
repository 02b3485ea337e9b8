"""End-to-end jobs over a data folder holding the landed and stored tables.

Every job takes ``(spark, data_dir)``: ``data_dir`` holds ``responses``,
``members`` and the stored feed tables as Parquet. Jobs that write put their
tables in a fresh folder under the session's checkpoint directory.
"""
