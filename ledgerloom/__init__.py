"""ledgerloom: index EVM chain deliveries into lake tables with Spark.

Raw deliveries (a block, its receipts and its call traces, as a node returned
them) land in an append-only table.  Everything else is derived from it with
DataFrame operations: validation, decoding, chain ordering with reorg
handling, the four fact tables (blocks, transactions, logs,
inner_transactions), the checkpoint history and sync-status reports.
"""

__version__ = "0.1.0"
