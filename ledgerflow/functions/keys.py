"""Surrogate keys: lowercase hex MD5 of parts joined by '-'.

A NULL part makes the whole key NULL (``concat`` semantics), so a row with a
missing account or time never receives a key that could collide with another.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _joined_md5(*parts: Column) -> Column:
    pieces: list[Column] = []
    for i, part in enumerate(parts):
        if i:
            pieces.append(F.lit("-"))
        pieces.append(part)
    return F.md5(F.concat(*pieces))


def account_key(account: Column, bank: Column) -> Column:
    """Key of a bank account: MD5 of ``account-bank``.

    Pass the bank as text.  Transfers pass the integer bank id written
    without padding; the account list passes its raw bank text.
    """
    return _joined_md5(account, bank.cast("string"))


def transaction_key(from_account: Column, to_account: Column, time_text: Column) -> Column:
    """Key of a transfer: MD5 of ``from_account-to_account-time`` over the raw time text."""
    return _joined_md5(from_account, to_account, time_text)


# Longer than a packed MD5, so other text can't be taken for one.
_PADDING = 17


def packed(key: Column) -> Column:
    """``key`` as bytes, for rows that are shuffled: an MD5 takes half its space, other text is
    kept whole.  Equal keys stay equal, in no particular order; :func:`unpacked` gives them back."""
    return F.when(key.rlike(r"\A[0-9a-f]{32}\z"), F.unhex(key)).otherwise(
        F.concat(key.cast("binary"), F.lit(bytes(_PADDING))))


def unpacked(key: Column) -> Column:
    """The text of a :func:`packed` key."""
    return F.when(F.length(key) == 16, F.lower(F.hex(key))).otherwise(
        F.substring(key, F.lit(1), F.length(key) - _PADDING).cast("string"))
