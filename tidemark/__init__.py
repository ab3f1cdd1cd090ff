"""tidemark: data-quality, migration and transaction analytics on Spark DataFrames.

The library takes raw banking extracts (customers, accounts, transactions) through
profile -> quarantine -> clean -> partition -> integrate -> warehouse load ->
validate -> report, with reconciliation between stages and seeded defect
injection for testing the rules. Every step is a DataFrame function built from
Spark's own operators, so Catalyst plans a whole job and the work spreads over
the cluster.

Layout:
    functions/  column expressions: blank tests, number and date parsing, money sums
    sources/    readers and writers: raw extracts, layers, staging folders, sinks
    operators/  DataFrame -> DataFrame steps: rules, joins, profiles, reports
    plans/      runnable jobs over a folder of tables, one per reported result
    streaming/  Structured Streaming versions of the intake jobs

``python -m tidemark <job> <folder>`` runs one job from the command line.
"""

__version__ = "0.1.0"
