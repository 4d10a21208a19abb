"""Explicit schemas of the landing tables and of the tables this package writes.

Inputs are read with these schemas rather than inferred, so that a landing
file with a missing or extra field is reconciled by name and never changes
the types the operators see.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

TRANSACTION = "STRUCT<hash: STRING, input: STRING, nonce: STRING, value: STRING>"
BLOCK = (
    "STRUCT<number: STRING, hash: STRING, parentHash: STRING, timestamp: STRING, "
    "gasUsed: STRING, gasLimit: STRING, transactionsRoot: STRING, stateRoot: STRING, "
    "receiptsRoot: STRING, size: STRING, transactions: ARRAY<" + TRANSACTION + ">>"
)
LOG = (
    "STRUCT<logIndex: STRING, transactionHash: STRING, address: STRING, "
    "topics: ARRAY<STRING>, data: STRING>"
)
RECEIPT = (
    "STRUCT<transactionHash: STRING, transactionIndex: STRING, `from`: STRING, `to`: STRING, "
    "effectiveGasPrice: STRING, gasUsed: STRING, contractAddress: STRING, type: STRING, "
    "status: STRING, root: STRING, logs: ARRAY<" + LOG + ">>"
)
FRAME = (
    "STRUCT<type: STRING, traceAddress: ARRAY<INT>, error: STRING, "
    "action: STRUCT<callType: STRING, `from`: STRING, `to`: STRING, input: STRING, value: STRING>>"
)
TRACE = "STRUCT<transactionHash: STRING, trace: ARRAY<" + FRAME + ">>"

BUNDLES = (
    "chain_id BIGINT, seq BIGINT, number BIGINT, received_at TIMESTAMP_NTZ, "
    "block_error STRING, receipts_error STRING, traces_error STRING, "
    f"block {BLOCK}, receipts ARRAY<{RECEIPT}>, traces ARRAY<{TRACE}>"
)
HEADS = (
    "chain_id BIGINT, seq BIGINT, number BIGINT, hash STRING, parent_hash STRING, "
    "received_at TIMESTAMP_NTZ"
)
CHECKPOINTS = (
    "chain_id BIGINT, block_number BIGINT, block_hash STRING, last_updated_at TIMESTAMP_NTZ, "
    "commit_seq BIGINT"
)
PROGRESS = (
    "chain_id BIGINT, ts TIMESTAMP_NTZ, last_fetched BIGINT, last_saved BIGINT, head BIGINT"
)
TIMINGS = "chain_id BIGINT, ts TIMESTAMP_NTZ, stage STRING, seconds DOUBLE"
CHAINS = (
    "chain_id BIGINT, name STRING, ws_url STRING, max_blocks_per_second INT, "
    "batch_save_size INT, op_stack BOOLEAN, added_at TIMESTAMP_NTZ"
)

LANDING = {
    "bundles": BUNDLES,
    "heads": HEADS,
    "checkpoints": CHECKPOINTS,
    "progress": PROGRESS,
    "timings": TIMINGS,
    "chains": CHAINS,
}

# The four fact tables; ``chain_id`` and ``bucket`` are their partition columns.
BLOCKS_TABLE = (
    "number BIGINT, hash BINARY, timestamp TIMESTAMP_NTZ, parent_hash BINARY, gas_used BIGINT, "
    "gas_limit BIGINT, transactions_root BINARY, state_root BINARY, receipts_root BINARY, size BIGINT"
)
TRANSACTIONS_TABLE = (
    "block_number BIGINT, index BIGINT, hash BINARY, from_address BINARY, to_address BINARY, "
    "effective_gas_price DECIMAL(20,0), gas_used BIGINT, contract_address BINARY, type SMALLINT, "
    "status BOOLEAN, input BINARY, nonce BIGINT, value STRING"
)
LOGS_TABLE = (
    "block_number BIGINT, index BIGINT, transaction_hash BINARY, address BINARY, topic0 BINARY, "
    "topic1 BINARY, topic2 BINARY, topic3 BINARY, data BINARY"
)
INNER_TRANSACTIONS_TABLE = (
    "block_number BIGINT, parent_transaction_hash BINARY, from_address BINARY, to_address BINARY, "
    "input BINARY, value STRING, error BINARY, trace_index STRING"
)
FACT_TABLES = {
    "blocks": BLOCKS_TABLE,
    "transactions": TRANSACTIONS_TABLE,
    "logs": LOGS_TABLE,
    "inner_transactions": INNER_TRANSACTIONS_TABLE,
}
# Column holding the block height in each fact table.
HEIGHT_COLUMN = {
    "blocks": "number",
    "transactions": "block_number",
    "logs": "block_number",
    "inner_transactions": "block_number",
}

CHANGES = (
    "chain_id BIGINT, change_seq BIGINT, kind STRING, seq BIGINT, number BIGINT, hash STRING, "
    "parent_hash STRING"
)


def struct(ddl: str) -> StructType:
    """A DDL column list as a StructType."""
    return StructType.fromDDL(ddl)
