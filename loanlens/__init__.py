"""loanlens: consumer-credit portfolio analytics on Apache Spark.

From three landing tables (borrowers, loans and a monthly loan-performance
panel) and four parameter tables, loanlens builds a dimensional warehouse
with versioned borrower history and a loan-state event log, then computes
roll rates, vintage curves, prepayment speeds, IFRS 9 expected credit loss
with macro scenarios, a loss backtest, governed metrics, dashboard reports
and data-quality checks.

Every operator is a plain function from DataFrames to a DataFrame, so the
whole build is one logical plan that Catalyst optimises and that scales out
with the cluster.  Subpackages:

``functions``  column expressions and vocabularies shared by the operators
``sources``    landing schemas, readers, writers and the load-history table
``operators``  staging, warehouse, risk, ECL, backtest, servicing, metrics,
               reports, quality checks and credit invariants
``plans``      jobs that read a landing folder and run the operators
"""

__version__ = "0.1.0"
