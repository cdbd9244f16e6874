"""DataFrame -> DataFrame building blocks over long tables keyed by symbol or contract.

No operator collects rows to the driver or forces a broadcast: joins against the
watch list and other small tables are planned by Spark, which broadcasts a side
only when its size estimate is under ``spark.sql.autoBroadcastJoinThreshold``
(and, with adaptive execution, re-checks with the measured size at run time).
"""
