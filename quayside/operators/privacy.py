"""Replace personal data by tokens that can be counted and joined but not read."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.customers import phone_e164

PERSONAL_COLUMNS = ["customer_name", "email", "phone", "address"]
_BLOCK = 64


def keyed_digest(secret: str, text: Column) -> Column:
    """HMAC-SHA-256 of a text under a secret, in hexadecimal."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK else key).ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytearray(byte ^ pad for byte in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(text, "UTF-8")), 256))), 256)


def pseudonymised(orders: DataFrame, secret: str) -> DataFrame:
    """All rows with tokens in the personal columns; null stays null.

    Values that differ only in case or outer white space get the same token, as
    do layouts of one phone number.  A token depends on the column, too.
    """
    tokens = {}
    for name in PERSONAL_COLUMNS:
        plain = F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))
        value = F.coalesce(phone_e164(F.trim(name)), plain) if name == "phone" else plain
        tokens[name] = keyed_digest(secret, F.concat(F.lit(f"{name}:"), value))
    return orders.withColumns(tokens)
