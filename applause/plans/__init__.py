"""Named queries over a folder of the service's tables.

Every query is a function of ``(spark, root)``, where ``root`` holds
``reaction_topic``, ``submissions``, ``connection_log``, ``send_attempts``
and ``clusters`` as parquet, and returns a DataFrame.
"""
