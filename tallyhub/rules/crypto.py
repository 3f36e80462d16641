"""Column encryption with AES-128 (GCM mode) using Spark's built-in functions.

The key is supplied by the caller at run time and never written with the
data.  GCM ciphertext carries a random nonce, so the same value encrypts
differently each time; check results by decrypting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEY_BYTES = 16


def _key(spark: SparkSession, key: bytes | str) -> Column:
    """The key as a one-row table, so that plans and event logs do not show it."""
    raw = key.encode("utf-8") if isinstance(key, str) else bytes(key)
    if len(raw) != KEY_BYTES:
        raise ValueError(f"AES-128 needs a {KEY_BYTES}-byte key, got {len(raw)} bytes")
    return spark.createDataFrame([(bytearray(raw),)], "key binary").scalar()


def encrypt_column(df: DataFrame, col: str, key: bytes | str, out_col: str) -> DataFrame:
    """Replace text column ``col`` by ``out_col``, the encryption of its UTF-8
    bytes exactly as stored.  NULL stays NULL."""
    enc = F.aes_encrypt(F.encode(F.col(col), "UTF-8"), _key(df.sparkSession, key), F.lit("GCM"))
    cols = [enc.alias(out_col) if c == col else F.col(c) for c in df.columns]
    return df.select(*cols)


def decrypt_column(df: DataFrame, col: str, key: bytes | str, out_col: str) -> DataFrame:
    """Add ``out_col``, the text decrypted from binary column ``col``."""
    dec = F.aes_decrypt(F.col(col), _key(df.sparkSession, key), F.lit("GCM"))
    return df.withColumn(out_col, F.decode(dec, "UTF-8"))


def encrypt_passports(passengers: DataFrame, key: bytes | str) -> DataFrame:
    """Passenger ids with their passport numbers encrypted (``passport_enc``)."""
    return encrypt_column(
        passengers.select("passenger_id", "passport_no"), "passport_no", key, "passport_enc"
    )
