"""Marketplace settlement analytics on Spark.

Reconciles marketplace statements with the seller's ledger, audits shipping
fees, loads sales reports with keyed upserts, and turns product page captures
into clean tables of offers, specifications and reviews. Every job is a
DataFrame program that runs in the executors.
"""

__version__ = "0.1.0"
