"""End-to-end jobs over a dataset folder.

Each job takes ``(spark, folder)``, reads the Parquet tables it needs from
``folder`` (see ``bidlens.tables``), composes operators and returns a
DataFrame.  Jobs that write (reports, caches, the profile store) write into
a fresh folder under the session's ``spark.checkpoint.dir`` and return what
they read back.
"""
