"""End-to-end jobs and the named queries over an archive folder.

Each query function takes ``(spark, tables_dir)``, reads the archive tables
found there, and returns a DataFrame. Jobs that write put their output in a
fresh folder under the session's shared checkpoint folder.
"""
