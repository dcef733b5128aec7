"""Authenticated e-mail tokens in the Fernet format, built from Spark built-ins.

A token is the URL-safe base64 (padded) of::

    0x80 | 8-byte big-endian Unix seconds | 16-byte random IV
         | AES-128-CBC ciphertext (PKCS#7) | HMAC-SHA256 of everything before

The 32-byte key is split into a signing half (first 16 bytes) and an
encryption half (last 16).  ``aes_encrypt`` in CBC mode already returns the
random IV followed by the ciphertext.  HMAC (RFC 2104) is two nested SHA-256
digests over the key XOR-ed with the inner and outer pads; the padded keys are
computed once, on the one-row key table, and reach each row as a scalar
subquery: the data is neither joined nor shuffled, and the key is never a
literal in a query plan or log.

The token body holds a random IV, so it must be computed exactly once per row
even though both the token and its MAC use it.  Binding it as the element of a
one-element array and finishing the token inside ``transform`` guarantees a
single evaluation whatever the optimizer does with common subexpressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN_VERSION_HEX = "80"
HMAC_BLOCK = 64
IPAD_BYTE = 0x36
OPAD_BYTE = 0x5C


def _b64url_decode(text: Column) -> Column:
    return F.try_to_binary(F.translate(text, "-_", "+/"), F.lit("base64"))


def _b64url_encode(raw: Column) -> Column:
    # base64 may wrap long output with CRLF; Fernet tokens are one line.
    return F.translate(F.base64(raw), "+/\r\n", "-_")


def _xor_pad(key16: Column, pad_byte: int) -> Column:
    """``key16`` zero-extended to the HMAC block and XOR-ed with ``pad_byte``."""
    word = int.from_bytes(bytes([pad_byte] * 4), "big")
    chunks = []
    for i in range(4):
        part = F.conv(F.hex(F.substring(key16, 4 * i + 1, 4)), 16, 10).cast("long")
        chunks.append(F.lpad(F.hex(part.bitwiseXOR(F.lit(word))), 8, "0"))
    tail = F.unhex(F.lit(f"{pad_byte:02X}" * (HMAC_BLOCK - 16)))
    return F.concat(F.unhex(F.concat(*chunks)), tail)


@dataclass(frozen=True)
class CipherKey:
    """Key material as three binary columns of the row being processed."""

    prefix: str = "__key_"

    @property
    def ipad(self) -> Column:
        return F.col(self.prefix + "ipad")

    @property
    def opad(self) -> Column:
        return F.col(self.prefix + "opad")

    @property
    def enc(self) -> Column:
        return F.col(self.prefix + "enc")

    @property
    def key_id(self) -> Column:
        return F.col(self.prefix + "key_id")


_KEY_PARTS = ["ipad", "opad", "enc", "key_id"]
KEY_COLUMNS = ["__key_" + part for part in _KEY_PARTS]


def key_material(keys: DataFrame) -> DataFrame:
    """The padded signing keys and the encryption key, per key row."""
    raw = _b64url_decode(F.col("key_b64"))
    sign = F.substring(raw, 1, 16)
    return keys.select(
        "key_id",
        _xor_pad(sign, IPAD_BYTE).alias("ipad"),
        _xor_pad(sign, OPAD_BYTE).alias("opad"),
        F.substring(raw, 17, 16).alias("enc"),
    )


def with_cipher_key(df: DataFrame, keys: DataFrame, key_id: int | None = None) -> tuple[DataFrame, CipherKey]:
    """``df`` with the chosen key (by id, else the one not retired) attached.

    The material arrives as one scalar subquery, run once per query: the
    data is not joined or shuffled.  More than one matching key is an error,
    and no matching key raises one instead of producing NULL tokens.  Drop the
    columns with ``drop_cipher_key`` before output.
    """
    chosen = keys.filter(F.col("key_id") == F.lit(key_id)) if key_id is not None else keys.filter(
        F.col("retired_at").isNull())
    material = key_material(chosen).select(F.struct(*_KEY_PARTS).alias("k"))
    missing = F.raise_error(F.lit("no cipher key matches")).cast(material.schema["k"].dataType)
    key = CipherKey()
    bound = df.withColumn("__key", F.coalesce(material.select("k").scalar(), missing))
    return bound.withColumns({name: F.col(f"__key.{part}") for name, part in
                              zip(KEY_COLUMNS, _KEY_PARTS)}).drop("__key"), key


def drop_cipher_key(df: DataFrame) -> DataFrame:
    return df.drop(*KEY_COLUMNS)


def _hmac(key: CipherKey | Column, message: Column) -> Column:
    inner = F.unhex(F.sha2(F.concat(key.ipad, message), 256))
    return F.unhex(F.sha2(F.concat(key.opad, inner), 256))


def keyed_digest(text: Column, key: CipherKey) -> Column:
    """32 hex digits that stand for ``text`` and can't be computed without the key; NULL for NULL."""
    return F.lower(F.hex(F.substring(_hmac(key, text.cast("binary")), 1, 16)))


def fernet_token(plaintext: Column, key: CipherKey, issued_at: Column | None = None) -> Column:
    """Token of ``plaintext`` (UTF-8) under ``key``; NULL for NULL."""
    seconds = issued_at if issued_at is not None else F.unix_seconds(F.current_timestamp())
    timestamp = F.unhex(F.lpad(F.hex(seconds.cast("long")), 16, "0"))
    ciphered = F.aes_encrypt(plaintext.cast("binary"), key.enc, F.lit("CBC"), F.lit("PKCS"))
    body = F.concat(F.unhex(F.lit(TOKEN_VERSION_HEX)), timestamp, ciphered)
    signed = F.transform(F.array(body), lambda b: F.concat(b, _hmac(key, b)))
    return F.when(plaintext.isNotNull(), _b64url_encode(F.get(signed, 0)))


def token_mac_ok(token: Column, key: CipherKey) -> Column:
    """Whether the token is well formed and its HMAC matches under ``key``."""
    raw = _b64url_decode(token)
    n = F.octet_length(raw)
    body = raw.substr(F.lit(1), n - 32)
    mac = raw.substr(n - 31, F.lit(32))
    ok = (n >= 57) & (F.hex(F.substring(raw, 1, 1)) == F.lit(TOKEN_VERSION_HEX)) & (_hmac(key, body) == mac)
    return F.coalesce(ok, F.lit(False))


def with_verifying_key(df: DataFrame, token: Column, keys: DataFrame, name: str) -> DataFrame:
    """``df`` with the key that ``token`` verifies under, a struct ``name`` that is NULL if there is none.

    All keys (a small table that does not grow) reach each row as one scalar subquery.  The token is
    decoded once, and each key costs two digests of it.  It must be padded URL-safe base64.
    """
    ring = key_material(keys).select(F.sort_array(F.collect_list(F.struct("key_id", "ipad", "opad", "enc"))).alias("ring"))
    shaped = token.rlike(r"\A[A-Za-z0-9_-]+={0,2}\z") & (F.length(token) % 4 == 0)
    raw = F.when(shaped, _b64url_decode(token))
    n = F.octet_length(raw)
    genuine = (n >= 57) & (F.hex(F.substring(raw, 1, 1)) == F.lit(TOKEN_VERSION_HEX))
    parts = F.when(genuine, F.struct(raw.substr(F.lit(1), n - 32).alias("body"), raw.substr(n - 31, F.lit(32)).alias("mac")))
    found = F.transform(F.array(parts), lambda t: F.get(F.filter("__ring", lambda key: _hmac(key, t["body"]) == t["mac"]), 0))
    return df.withColumn("__ring", ring.select("ring").scalar()).withColumn(name, F.get(found, 0)).drop("__ring")


def decrypted(token: Column, enc: Column) -> Column:
    """The text of a token by its encryption key, without a look at its MAC."""
    raw = _b64url_decode(token)
    n = F.octet_length(raw)
    return F.try_aes_decrypt(raw.substr(F.lit(10), n - 32 - 9), enc, F.lit("CBC"), F.lit("PKCS")).cast("string")


def token_plaintext(token: Column, key: CipherKey) -> Column:
    """The decrypted text of a token whose MAC verifies; NULL otherwise."""
    return F.when(token_mac_ok(token, key), decrypted(token, key.enc))
