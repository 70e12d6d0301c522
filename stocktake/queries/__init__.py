"""Ready-made queries. Each is a function of a session and a folder with the landed tables.

Queries that run a whole job write its outputs to a fresh scratch folder; to keep them, call the
job in `stocktake.plans` or use the command line. Where plain SQL can state a query's result, a
`.sql` file of the same name lies beside it, and the tests compare the two.
"""
