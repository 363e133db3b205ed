"""Create copies of the log and its summary for analysts, with pseudonymised addresses and usernames."""

from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cachetally.functions.status import UNKNOWN
from cachetally.jobs.conversion import copy_log, copy_summary
from cachetally.schema import ADDRESS_COLUMN, USER_COLUMN
from cachetally.sources.warehouse import Table

# SHA-256 block size and the HMAC inner and outer pads from RFC 2104.
_BLOCK_BYTES = 64
_INNER_PAD, _OUTER_PAD = 0x36, 0x5C

_PSEUDONYM_DIGITS = 32


def pseudonymise_history(
    log: DataFrame,
    summary: DataFrame,
    secret: str | bytes,
    log_target: Table,
    summary_target: Table,
) -> None:
    """Write pseudonymised copies of the log and summary.

    The log's origin columns are dropped because they allow re-identification. The targets must be
    new tables, or copies from an earlier run, which are overwritten.
    """
    for copy_fn, source_df, target in (
        (copy_log, log, log_target),
        (copy_summary, summary, summary_target),
    ):
        pseudonymised_df = pseudonymised(source_df, secret)
        if target.exists() and target.notes.get("pseudonymised"):
            with target.lease():
                target.drop_days(target.days())
        copy_fn(pseudonymised_df, target, pseudonymised=True)


def pseudonymised(df: DataFrame, secret: str | bytes) -> DataFrame:
    """Replace addresses and usernames with keyed hashes, and strip user info from domains.

    Pseudonyms are deterministic for a given secret across tables and runs. Null, empty and unknown
    values are unchanged. The secret is exposed in the query plan, so protect Spark's event log too.
    """
    if not secret:
        raise ValueError("without a secret, anybody could recompute the pseudonyms")
    key = secret.encode() if isinstance(secret, str) else secret

    def pseudonymise_column(value: Column) -> Column:
        digest = F.left(
            _hmac_sha256(key, value.cast("binary")), F.lit(_PSEUDONYM_DIGITS)
        )
        return F.when(value.isin(UNKNOWN, ""), value).otherwise(digest)

    hashed_columns = {
        name: pseudonymise_column(F.col(name)) for name in (ADDRESS_COLUMN, USER_COLUMN)
    }
    return df.withColumns(
        {**hashed_columns, "request_url": F.substring_index("request_url", "@", -1)}
    )


def _hmac_sha256(key: bytes, message: Column) -> Column:
    padded_key = (sha256(key).digest() if len(key) > _BLOCK_BYTES else key).ljust(
        _BLOCK_BYTES, b"\0"
    )

    def hash_with_pad(pad: int, content: Column) -> Column:
        return F.sha2(
            F.concat(F.lit(bytes(byte ^ pad for byte in padded_key)), content), 256
        )

    return hash_with_pad(_OUTER_PAD, F.unhex(hash_with_pad(_INNER_PAD, message)))
