"""The protected export: e-mails become authenticated encrypted tokens.

Tokens are made once per valid identity line and written with the joined
records, so contact records and every later output carry the same token for
a line.  The key is chosen by id (by default the key in use) and
reaches executors as scalar subqueries over the key table, never as a literal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.functions.crypto import drop_cipher_key, fernet_token, token_mac_ok, token_plaintext, with_cipher_key
from contactflow.functions.text import field
from contactflow.operators.shape import PROTECTED, project_contacts
from contactflow.plans.export import joined_records, valid_identity_lines
from contactflow.plans.sql_common import LINES_PRELUDE as _P
from contactflow.sources.keys import read_keys
from contactflow.sources.landed import EMAIL_INDEX, read_identity_lines, read_profile_lines


def encrypt_column(df: DataFrame, column: str, keys: DataFrame, key_id: int | None = None) -> DataFrame:
    """``df`` with ``column`` replaced by its authenticated, randomised token."""
    bound, key = with_cipher_key(df, keys, key_id)
    return drop_cipher_key(bound.withColumn(column, fernet_token(F.col(column), key)))


def email_tokens(identity: DataFrame, keys: DataFrame, key_id: int | None = None) -> DataFrame:
    valid, key = with_cipher_key(valid_identity_lines(identity), keys, key_id)
    return valid.select("line_id", fernet_token(field(F.col("text"), EMAIL_INDEX), key).alias("email_token"))


def encrypt_identity_emails(spark: SparkSession, tables_dir: str, key_id: int | None = None) -> DataFrame:
    """A token in place of the e-mail of every valid identity line."""
    return email_tokens(read_identity_lines(spark, tables_dir), read_keys(spark, tables_dir), key_id)


def verified_tokens(tokens: DataFrame, keys: DataFrame, key_id: int | None = None) -> DataFrame:
    """``line_id, mac_ok, email`` for a table of ``line_id, email_token``."""
    tokens, key = with_cipher_key(tokens, keys, key_id)
    return tokens.select("line_id", token_mac_ok(F.col("email_token"), key).alias("mac_ok"),
                         token_plaintext(F.col("email_token"), key).alias("email"))


def verify_email_tokens(spark: SparkSession, tables_dir: str, key_id: int | None = None) -> DataFrame:
    """Tokens of the protected export, checked: MAC verifies and text decrypts back."""
    keys = read_keys(spark, tables_dir)
    tokens = email_tokens(read_identity_lines(spark, tables_dir), keys, key_id)
    return verified_tokens(tokens, keys, key_id)


def protected_joined(identity: DataFrame, profile_lines: DataFrame, keys: DataFrame,
                     key_id: int | None = None) -> DataFrame:
    """Joined records whose ``email`` is a token.

    Each joined record is exactly one identity line, so encrypting after the
    join gives every line one token, as encrypting before it would; the join
    and its hot-id count then never touch the cipher.
    """
    return encrypt_column(joined_records(identity, profile_lines), "email", keys, key_id)


def export_protected(spark: SparkSession, tables_dir: str, key_id: int | None = None) -> DataFrame:
    """Protected contact records: tokens, M/F gender, nested phones, space placeholders."""
    joined = protected_joined(read_identity_lines(spark, tables_dir), read_profile_lines(spark, tables_dir),
                              read_keys(spark, tables_dir), key_id)
    return project_contacts(joined, PROTECTED)


# Plain-SQL statement of the verification result: every token verifies and
# decrypts to the line's e-mail.
VERIFIED_TOKENS_SQL = _P + "SELECT line_id, true AS mac_ok, f[4] AS email FROM idv WHERE is_valid"
