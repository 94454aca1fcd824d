"""End-to-end analyses of the catalog.

Every public job here has the signature ``job(spark, data_dir) -> DataFrame``:
it reads the tables it needs from ``data_dir`` (Parquet, one file or folder per
table), composes operators from ``tailcat.operators`` and ``tailcat.functions``,
and returns the result lazily. Jobs whose purpose includes persisting a table
write it under the session's shared folder (see ``tailcat.session``) and return
what they wrote.
"""
