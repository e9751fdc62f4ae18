"""Fernet token verification and decryption as Spark column expressions.

A Fernet token is URL-safe base64 (with padding) of: version byte 0x80, 8 bytes of
time, a 16-byte IV, AES-128-CBC ciphertext with PKCS7 padding, and an HMAC-SHA256
tag over everything before it. The 32-byte key's first half signs and its second
half encrypts. The time is not checked.

Everything runs in the JVM: ``unbase64``, ``sha2`` (HMAC is built from two nested
hashes with the RFC 2104 inner and outer keys) and ``try_aes_decrypt``.

Keys never appear in a query plan: they travel as data in a one-row-per-key
*keyring* DataFrame that is broadcast-joined to the tokens. The keyring holds the
derived HMAC pads and the encryption key, one row per named key, so its size is
bounded by the number of keys.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_HEX = "80"
HEADER_BYTES = 1 + 8 + 16
TAG_BYTES = 32
BLOCK_BYTES = 16
HMAC_BLOCK_BYTES = 64
# URL-safe base64 with canonical '=' padding.
URLSAFE_B64 = r"^(?:[A-Za-z0-9_-]{4})*(?:[A-Za-z0-9_-]{2}==|[A-Za-z0-9_-]{3}=)?\z"

KEYRING_SCHEMA = "key_name string, inner_pad binary, outer_pad binary, encryption_key binary"

REASONS = ("null_token", "malformed", "bad_version", "bad_signature", "bad_padding", "valid")


def keyring(spark: SparkSession, keys: Mapping[str, str]) -> DataFrame:
    """A keyring DataFrame from ``{name: url-safe base64 key}``.

    The caller supplies keys (from its secret store); this module names none.
    """
    rows = []
    for name, encoded in keys.items():
        raw = base64.urlsafe_b64decode(encoded)
        if len(raw) != 32:
            raise ValueError(f"Fernet key {name!r} must decode to 32 bytes")
        signing = raw[:16].ljust(HMAC_BLOCK_BYTES, b"\x00")
        rows.append(
            (
                name,
                bytes(b ^ 0x36 for b in signing),
                bytes(b ^ 0x5C for b in signing),
                raw[16:],
            )
        )
    return spark.createDataFrame(rows, KEYRING_SCHEMA)


def _with_key(tokens: DataFrame, ring: DataFrame, key_name: str) -> DataFrame:
    """``tokens`` with the named key's columns."""
    key = ring.where(F.col("key_name") == key_name)
    if key.isEmpty():
        raise ValueError(f"the keyring has no key named {key_name!r}")
    return tokens.withColumn("_key_name", F.lit(key_name)).join(
        F.broadcast(key.withColumnRenamed("key_name", "_key_name")), "_key_name", "inner"
    )


def _mac(signed: Column) -> Column:
    """HMAC-SHA256 of ``signed`` with the row's key, in lower-case hex."""
    inner = F.unhex(F.sha2(F.concat(F.col("inner_pad"), signed), 256))
    return F.sha2(F.concat(F.col("outer_pad"), inner), 256)


def _opened(tokens: DataFrame, token_col: str, ring: DataFrame, key_name: str) -> DataFrame:
    """``tokens`` with ``reason`` and ``_plain``, the bytes of a valid token."""
    joined = _with_key(tokens, ring, key_name)
    token = F.col(token_col)
    well_formed = token.rlike(URLSAFE_B64)
    raw = F.when(well_formed, F.unbase64(F.translate(token, "-_", "+/")))
    staged = joined.withColumn("_raw", raw).withColumn("_size", F.length("_raw"))
    size = F.col("_size")
    sized = (size >= HEADER_BYTES + BLOCK_BYTES + TAG_BYTES) & (
        F.pmod(size - F.lit(HEADER_BYTES + TAG_BYTES), F.lit(BLOCK_BYTES)) == 0
    )
    malformed = ~F.coalesce(well_formed & sized, F.lit(False))
    version_ok = F.hex(F.substring("_raw", 1, 1)) == F.lit(VERSION_HEX)
    signed = F.expr(f"substring(_raw, 1, _size - {TAG_BYTES})")
    tag = F.expr(f"substring(_raw, _size - {TAG_BYTES - 1}, {TAG_BYTES})")
    signature_ok = _mac(signed) == F.lower(F.hex(tag))
    body = F.expr(f"substring(_raw, 10, _size - {1 + 8 + TAG_BYTES})")
    decrypted = F.try_aes_decrypt(body, F.col("encryption_key"), F.lit("CBC"), F.lit("PKCS"))
    checked = staged.withColumn(
        "_plain",
        F.when(~malformed & version_ok & signature_ok, decrypted),
    )
    reason = (
        F.when(token.isNull(), "null_token")
        .when(malformed, "malformed")
        .when(~version_ok, "bad_version")
        .when(~signature_ok, "bad_signature")
        .when(F.col("_plain").isNull(), "bad_padding")
        .otherwise("valid")
    )
    return checked.withColumn("reason", reason).drop(
        "_key_name", "inner_pad", "outer_pad", "encryption_key", "_raw", "_size"
    )


def verify(tokens: DataFrame, token_col: str, ring: DataFrame, key_name: str) -> DataFrame:
    """Add ``reason`` (first failure or ``valid``) and ``plaintext`` (UTF-8 text of a
    valid token, else null) to ``tokens``. The keyring must hold ``key_name``."""
    opened = _opened(tokens, token_col, ring, key_name)
    return opened.withColumn("plaintext", F.when(F.col("reason") == "valid", F.col("_plain").cast("string"))).drop("_plain")


def rekey(tokens: DataFrame, token_col: str, ring: DataFrame, old: str, new: str) -> DataFrame:
    """``tokens`` with each token that is valid under key ``old`` replaced by one under key ``new``, and ``rekeyed``.

    A new token holds the same bytes, the current time and an IV of its own. Other tokens stay as they are, so a
    second run changes none. The IVs are drawn anew whenever the result is computed: write it once.
    """
    opened = _with_key(_opened(tokens, token_col, ring, old), ring, new)
    time = F.unhex(F.lpad(F.hex(F.unix_timestamp()), 16, "0"))
    # CBC mode puts a random IV before the encrypted bytes, as the token wants it
    body = F.concat(F.unhex(F.lit(VERSION_HEX)), time, F.aes_encrypt("_plain", "encryption_key", F.lit("CBC"), F.lit("PKCS")))
    # a lambda's argument is computed once, so the signature is that of the bytes beside it
    signed = F.get(F.transform(F.array(body), lambda part: F.base64(F.concat(part, F.unhex(_mac(part))))), 0)
    valid = F.col("reason") == "valid"
    token = F.when(valid, F.translate(signed, "+/\r\n", "-_")).otherwise(F.col(token_col))
    return opened.withColumn(token_col, token).withColumn("rekeyed", valid).select(*tokens.columns, "rekeyed")


def decrypt_column(tokens: DataFrame, token_col: str, ring: DataFrame, key_name: str) -> DataFrame:
    """``tokens`` with ``plaintext`` and ``is_valid`` for column ``token_col``."""
    checked = verify(tokens, token_col, ring, key_name)
    return checked.withColumn("is_valid", F.col("reason") == "valid").drop("reason")


def token_health(tokens: DataFrame, token_col: str, ring: DataFrame, key_name: str) -> DataFrame:
    """Token count per first failure reason (``valid`` for good tokens)."""
    return (
        verify(tokens, token_col, ring, key_name)
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("tokens"))
    )
