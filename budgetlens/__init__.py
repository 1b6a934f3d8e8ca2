"""budgetlens: advertising performance analytics and budget planning on Spark.

Every public operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, joins, aggregations and windows, so Catalyst plans it and the work is
partitioned across the cluster.  ``budgetlens.plans.jobs`` binds the operators to
landed tables read from a folder.
"""

DEFAULT_ROAS_TARGET = 3.0
