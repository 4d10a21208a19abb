"""Balance changes and flows of value over indexed blocks, as jobs of ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import balances, extract
from ledgerloom.plans.indexed_reports import chain_index


def _moves(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    bundles = chain_index(spark, root).kept_payload()
    transactions = extract.extract_transactions(bundles)
    return balances.value_moves(transactions, bundles), transactions


def native_balance_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per chain and address: native value received and sent, fees paid and the net change."""
    return balances.native_balance_changes(*_moves(spark, root))


def token_balance_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per chain, token and holder: transfers and the net change of the holder's balance."""
    return balances.token_balance_changes(extract.extract_logs(chain_index(spark, root).kept_payload()))


def trace_funds(spark: SparkSession, root: str) -> DataFrame:
    """Every address that value from each chain's largest sender can have reached."""
    moves = _moves(spark, root)[0].checkpoint()
    return balances.trace_funds(moves, balances.largest_senders(moves))
