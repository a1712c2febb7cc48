"""ledgerloom: a Spark-native dimensional warehouse for retail-banking data.

Raw extracts (branches, products, customers, accounts, transactions, loan
applications) are cleaned into a star schema with a type-2 customer history,
orphan transactions are quarantined, quality checks are logged, and the
business KPIs run on top.  Every operator is a ``DataFrame -> DataFrame``
function built from Spark SQL expressions, so Catalyst plans it and the work
is spread over the cluster.
"""

__version__ = "0.1.0"
