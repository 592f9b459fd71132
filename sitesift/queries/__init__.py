"""Job entry points that take ``(spark, data_dir)`` and return a result DataFrame.

``data_dir`` contains the input tables as ``<table>.parquet``. Jobs that publish write to a new
store in the session's shared scratch space and read their result back from it. To persist the
output elsewhere, use ``sitesift.plans`` or the command line.
"""
