"""Column expressions used across the jobs: keys, parsing, text and money."""

from ledgerflow.functions.keys import account_key, transaction_key
from ledgerflow.functions.money import exact_sum, round_cents
from ledgerflow.functions.parsing import (
    event_date,
    strict_amount,
    strict_bank_id,
    strict_event_time,
    strict_label,
)
from ledgerflow.functions.text import strip_ws

__all__ = [
    "account_key", "transaction_key", "exact_sum", "round_cents", "event_date",
    "strict_amount", "strict_bank_id", "strict_event_time", "strict_label", "strip_ws",
]
