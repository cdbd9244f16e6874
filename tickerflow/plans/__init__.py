"""End-to-end jobs. Each public job takes ``(spark, data_dir)``, reads the input
tables of ``data_dir`` and returns its result as a DataFrame; jobs that publish
also write their targets first. Where a result can be stated in SQL, the module
keeps that statement beside the job as a constant, used to test it.
"""
