"""The analyses: one function per result table.

Every job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame.  Jobs that keep a result write it to the
shared folder first and return the table read back.
"""
