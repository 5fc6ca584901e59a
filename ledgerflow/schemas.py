"""Fixed schemas of the raw inputs and the column order of every output table."""

from __future__ import annotations

from pyspark.sql import types as T

# The 11 text columns of one transfer line, in file order (received amount
# comes before paid amount).
TRANSFER_FIELDS = [
    "timestamp", "from_bank", "from_account", "to_bank", "to_account",
    "amount_received", "receiving_currency", "amount_paid", "payment_currency",
    "payment_format", "is_laundering",
]

RAW_TRANSFERS = T.StructType(
    [T.StructField(c, T.StringType()) for c in TRANSFER_FIELDS]
    + [T.StructField("landed_at", T.TimestampNTZType())]
)

ACCOUNT_FIELDS = ["bank_name", "bank_id", "account_number", "entity_id", "entity_name"]
RAW_ACCOUNTS = T.StructType([T.StructField(c, T.StringType()) for c in ACCOUNT_FIELDS])

# Header names of the account CSV as the bank exports it.
ACCOUNT_CSV_HEADER = ["Bank Name", "Bank ID", "Account Number", "Entity ID", "Entity Name"]

RAW_ATTEMPT_LINES = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

CURRENCY_LIST = T.StructType([T.StructField("currency", T.StringType())])
PAYMENT_FORMAT_LIST = T.StructType([
    T.StructField("payment_format", T.StringType()),
    T.StructField("description", T.StringType()),
])

# Parsed attempt transfers: attempt number, type, metadata, then the 11 fields.
PARSED_ATTEMPT_FIELDS = ["pattern_group_id", "pattern_type", "pattern_metadata"] + TRANSFER_FIELDS
RAW_PATTERNS = T.StructType(
    [T.StructField("pattern_group_id", T.LongType()),
     T.StructField("pattern_type", T.StringType()),
     T.StructField("pattern_metadata", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in TRANSFER_FIELDS]
)

SILVER_TRANSACTION_COLUMNS = [
    "transaction_sk", "transaction_timestamp", "from_account_sk", "from_bank",
    "from_account", "to_account_sk", "to_bank", "to_account", "amount_received",
    "receiving_currency", "amount_paid", "payment_currency", "payment_format",
    "is_cross_currency", "is_cross_border", "is_laundering",
]

SILVER_ACCOUNT_COLUMNS = [
    "bank_account_surrogate_key", "account_number", "bank_id", "bank_name",
    "entity_id", "entity_name",
]

SILVER_PATTERN_COLUMNS = [
    "pattern_group_id", "pattern_type", "pattern_metadata", "transaction_sk",
    "timestamp", "from_bank_account_sk", "from_bank", "from_account",
    "to_bank_account_sk", "to_bank", "to_account", "amount_received",
    "receiving_currency", "amount_paid", "payment_currency", "payment_format",
    "is_laundering",
]

FACT_COLUMNS = [
    "transaction_sk", "transaction_timestamp", "from_account_sk", "from_account",
    "from_bank", "to_account_sk", "to_account", "to_bank", "amount_received",
    "receiving_currency", "amount_paid", "payment_currency", "payment_format",
    "is_cross_currency", "is_cross_border", "is_laundering", "pattern_group_id",
    "from_entity_id", "to_entity_id",
]

DIM_PATTERN_COLUMNS = [
    "pattern_group_id", "pattern_type", "pattern_metadata", "chain_length",
    "pattern_start_ts", "pattern_end_ts", "pattern_duration_days",
]

HOURLY_COLUMNS = [
    "transaction_date", "hour", "currency", "payment_format",
    "total_transactions", "laundering_count", "total_transferred",
]

ACTIVITY_COLUMNS = [
    "bank_account_sk", "transaction_date", "transactions_sent",
    "transactions_received", "unique_counterparties_sent_to",
    "unique_counterparties_received_from", "unique_banks_sent_to",
    "unique_banks_received_from", "cross_currency_txn_count",
    "cross_border_txn_count", "laundering_txn_count", "is_flagged_account_day",
    "distinct_payment_formats", "distinct_patterns_count",
]

CURRENCY_SUMMARY_COLUMNS = [
    "bank_account_sk", "transaction_date", "currency", "amount_transferred",
    "amount_received", "net_flow",
]
