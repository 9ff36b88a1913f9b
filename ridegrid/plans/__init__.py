"""End-to-end jobs and reports.

Each module holds pure transformations over DataFrames plus ``run_<name>``
functions that take ``(spark, data_dir)``, read the landed tables of that
folder and return the result DataFrame.
"""
