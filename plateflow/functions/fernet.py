"""Fernet tokens (the open token format: version byte, time, IV, AES-128-CBC ciphertext,
HMAC-SHA256) built from Spark's native expressions.

Encryption and verification run as JVM expressions inside whole-stage code generation:
``aes_encrypt``/``aes_decrypt`` in CBC mode, and HMAC as two nested ``sha2`` calls over
the padded key (RFC 2104). The only Python steps are small pandas UDFs: one hands over the
key blocks, once per query, and one gives each row to encrypt fresh random IVs from
``os.urandom``. Keeping the key inside a UDF keeps it out of query plans and logs: plans
show only the UDF's name.

Tokens are URL-safe base64 with padding and no line breaks, readable by any Fernet
implementation; tokens from any Fernet implementation decrypt here.
"""

from __future__ import annotations

import base64
import os
import time

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

_BLOCK = 64  # SHA-256 block size in bytes
_VERSION = b"\x80"


class InvalidToken(ValueError):
    """A token failed verification (wrong key, altered or truncated)."""


def generate_key() -> str:
    """A new random 32-byte key as URL-safe base64."""
    return base64.urlsafe_b64encode(os.urandom(32)).decode("ascii")


def _split_key(key: str | bytes) -> tuple[bytes, bytes]:
    raw = base64.urlsafe_b64decode(key)
    if len(raw) != 32:
        raise ValueError("a Fernet key is 32 bytes of URL-safe base64")
    return raw[:16], raw[16:]


def _hmac_pads(signing_key: bytes) -> bytes:
    padded = signing_key.ljust(_BLOCK, b"\x00")
    return bytes(b ^ 0x36 for b in padded) + bytes(b ^ 0x5C for b in padded)


def _key_blocks(df: DataFrame, key: str | bytes) -> Column:
    """``ipad(64) opad(64) aes_key(16)`` as a subquery of one row, so Python runs once and not along the rows of ``df``."""
    signing, encryption = _split_key(key)
    blocks = _hmac_pads(signing) + encryption
    material = F.pandas_udf(lambda one: pd.Series([blocks] * len(one), dtype=object), BinaryType())
    return df.sparkSession.range(0, 1, 1, 1).select(material("id")).scalar()


def _ivs_udf(size: int, iv_source=os.urandom):
    """A nondeterministic pandas UDF giving each row ``size`` random bytes."""
    def ivs(anchor: pd.Series) -> pd.Series:
        drawn = iv_source(size * len(anchor))
        return pd.Series([drawn[size * i:size * (i + 1)] for i in range(len(anchor))], dtype=object)

    return F.pandas_udf(ivs, BinaryType()).asNondeterministic()


def _hmac_sha256(ipad: Column, opad: Column, message: Column) -> Column:
    inner = F.unhex(F.sha2(F.concat(ipad, message), 256))
    return F.unhex(F.sha2(F.concat(opad, inner), 256))


def _time_bytes(seconds: int) -> Column:
    return F.unhex(F.lpad(F.hex(F.lit(int(seconds))), 16, "0"))


def encrypt_column(df: DataFrame, column: str, key: str | bytes,
                   now: int | None = None, iv_source=os.urandom) -> DataFrame:
    """Replace string ``column`` with Fernet tokens of its UTF-8 bytes; null stays null.

    Every value gets its own random IV, so equal values give different tokens. ``now``
    (seconds since the epoch) defaults to the current time; ``iv_source`` exists for
    known-answer tests.
    """
    return encrypt_columns(df, [column], key, now, iv_source)


INVALID_TOKEN_MESSAGE = "invalid Fernet token"


def decrypt_column(df: DataFrame, column: str, key: str | bytes) -> DataFrame:
    """Verify and decrypt Fernet tokens in ``column`` back to text; null stays null.

    The version byte, length and HMAC are checked before anything is decrypted. Any token
    that fails (wrong key, altered byte, truncation, not base64) fails the whole job with
    the same error message. Token age is not checked.
    """
    tmp = f"__fernet_{column}"
    with_material = df.withColumn(tmp, _key_blocks(df, key))
    m = F.col(tmp)
    ipad, opad, aes_key = F.substring(m, 1, 64), F.substring(m, 65, 64), F.substring(m, 129, 16)
    decoded = F.try_to_binary(F.translate(F.col(column), "-_", "+/"), F.lit("base64"))
    with_raw = with_material.withColumn(f"{tmp}_raw", decoded)
    raw = F.col(f"{tmp}_raw")
    n = F.length(raw)
    body = F.substring(raw, F.lit(1), n - 32)
    mac = F.substring(raw, n - 31, F.lit(32))
    well_formed = (raw.isNotNull() & (n >= 73) & ((n - 57) % 16 == 0)
                   & (F.substring(raw, 1, 1) == F.lit(_VERSION)))
    verified = well_formed & (mac == _hmac_sha256(ipad, opad, body))
    sealed = F.substring(raw, F.lit(10), n - 41)
    plain = F.decode(F.aes_decrypt(sealed, aes_key, F.lit("CBC"), F.lit("PKCS")), "UTF-8")
    value = (F.when(F.col(column).isNull(), F.lit(None).cast("string"))
             .when(verified, plain)
             .otherwise(F.raise_error(F.lit(INVALID_TOKEN_MESSAGE))))
    return with_raw.withColumn(column, value).drop(tmp, f"{tmp}_raw")


def encrypt_columns(df: DataFrame, columns: list[str], key: str | bytes,
                    now: int | None = None, iv_source=os.urandom) -> DataFrame:
    """:func:`encrypt_column` for several columns; all are checked to be strings before any work.

    One Python call draws the IVs of all columns, so a task needs one Python worker however many there are.
    """
    bad = [f"{c!r} is {df.schema[c].dataType.simpleString()}" for c in columns
           if not isinstance(df.schema[c].dataType, StringType)]
    if bad:
        raise TypeError(f"only string columns can be encrypted, but column {', '.join(bad)}")
    stamp = int(time.time()) if now is None else int(now)
    keys, ivs = "__fernet_keys", "__fernet_ivs"
    ipad, opad, aes_key = F.substring(keys, 1, 64), F.substring(keys, 65, 64), F.substring(keys, 129, 16)
    # the UDF needs only the row count, so it gets a constant instead of the plaintext
    with_material = df.withColumns({keys: _key_blocks(df, key), ivs: _ivs_udf(16 * len(columns), iv_source)(F.lit(True))})

    def sealed(i: int, column: str) -> Column:  # IV followed by the ciphertext
        return F.aes_encrypt(F.encode(F.col(column), "UTF-8"), aes_key, F.lit("CBC"), F.lit("PKCS"),
                             F.substring(ivs, 16 * i + 1, 16))

    def token(body: Column) -> Column:
        return F.translate(F.base64(F.concat(body, _hmac_sha256(ipad, opad, body))), "+/\r\n", "-_")

    # the bodies are their own projection so that the cipher runs once per value
    bodies = {f"__fernet_{i}": F.concat(F.lit(_VERSION), _time_bytes(stamp), sealed(i, c)) for i, c in enumerate(columns)}
    return (with_material.withColumns(bodies)
            .withColumns({c: token(F.col(f"__fernet_{i}")) for i, c in enumerate(columns)}).drop(keys, ivs, *bodies))


def decrypt_columns(df: DataFrame, columns: list[str], key: str | bytes) -> DataFrame:
    for c in columns:
        df = decrypt_column(df, c, key)
    return df


def with_match_value(df: DataFrame, column: str, name: str, key: str | bytes) -> DataFrame:
    """``df`` and ``name``, a value that is equal exactly for equal texts in ``column``: their HMAC under ``key``.

    Unlike tokens, these values can be joined on. They tell which rows have the same text to whoever
    reads them, but nobody without the key can test a guess. Null and empty texts have none.
    """
    material, text = f"__match_{name}", F.col(column)
    pads = df.withColumn(material, _key_blocks(df, key))
    mac = _hmac_sha256(F.substring(material, 1, 64), F.substring(material, 65, 64), F.encode(text, "UTF-8"))
    return pads.withColumn(name, F.when(text != "", F.base64(mac))).drop(material)
