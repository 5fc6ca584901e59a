"""ledgerflow: Spark jobs for bank transfers that carry money-laundering labels.

The package lands raw transfer, account and labelled-attempt files, cleans and
deduplicates them into a silver layer, builds a star schema (one fact and its
dimensions), keeps reporting marts up to date through repeatable daily loads
and backfills, and checks data quality at every layer.  Every step is a
DataFrame function, so Catalyst plans the work and the cluster runs it.
"""

__version__ = "0.1.0"
