"""Standard runs of each job over a folder of tables, with their SQL statements.

Each function takes ``(spark, folder)``, opens the tables under ``folder`` and
returns the job's DataFrame with its standard parameters.  Where the result can
be stated in plain SQL, a ``*_SQL`` constant beside the job states it over
views named like the tables; the tests compare both.
"""
