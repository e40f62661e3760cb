"""Replace IDs with keyed pseudonyms, shift dates and cap ages."""

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, conv, least, lit, sha2, substring, unhex

from wardspan.functions.times import DAY
from wardspan.session import temporary_settings
from wardspan.sources.scratch import materialize
from wardspan.stays.chaining import CHAIN_KEY

MAX_AGE = 90
MAX_SHIFT_DAYS = 365
PSEUDONYM_SOURCE_COLUMNS = {
    "person": "person_id",
    "site": "src_name",
    "stay": CHAIN_KEY,
}
DATE_SHIFT_COLUMNS = ("chain_start", "chain_end", "first_measurement")

# The SHA-256 block size, and the pad bytes that HMAC (RFC 2104) XORs with its key.
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def make_hmac_sha256(key: str | None) -> Callable[[Column], Column]:
    """Return a function that computes the hex HMAC-SHA-256 of a string column using ``key``.

    Raises:
        ValueError: if the key is missing or empty.
    """
    if not key:
        raise ValueError("Pseudonyms need a secret key")
    key_bytes = key.encode()
    if len(key_bytes) > _BLOCK_BYTES:
        key_bytes = hashlib.sha256(key_bytes).digest()
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in key_bytes.ljust(_BLOCK_BYTES, b"\0")))
        for pad in (_INNER_PAD, _OUTER_PAD)
    )

    def digest(text: Column) -> Column:
        inner_hash = unhex(sha2(concat(inner_key, text.cast("binary")), 256))
        return sha2(concat(outer_key, inner_hash), 256)

    return digest


def deidentify(cohort: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """Return a materialized copy of the cohort with pseudonyms, shifted dates and capped ages.

    Rows are reordered so that their order leaks neither IDs nor dates. All of a patient's
    timestamps shift back by the same number of whole days, preserving the intervals between them.
    """

    def pseudonymize(prefix: str, column: str) -> Column:
        return digest(concat(lit(f"{prefix}:"), col(column).cast("string")))

    patient_hash = conv(
        substring(pseudonymize("shift", "person_id"), 1, 8), 16, 10
    ).cast("long")
    shift = lit(DAY) * (patient_hash % MAX_SHIFT_DAYS + 1)
    masked_cols = {name: col(name) - shift for name in DATE_SHIFT_COLUMNS}
    masked_cols["age"] = least("age", lit(MAX_AGE))
    deidentified = cohort.withColumns(masked_cols).select(
        *(
            pseudonymize(prefix, name).alias(f"{prefix}_pseudonym")
            for prefix, name in PSEUDONYM_SOURCE_COLUMNS.items()
        ),
        *(
            name
            for name in cohort.columns
            if name not in ("chain_id", *PSEUDONYM_SOURCE_COLUMNS.values())
        ),
    )
    # The padded key is a literal in the query plan, so redact it to keep it out of Spark's logs.
    redaction_conf = {
        "spark.sql.redaction.string.regex": f"0x[0-9A-F]{{{2 * _BLOCK_BYTES}}}"
    }
    with temporary_settings(cohort.sparkSession, redaction_conf):
        sort_key = "stay_pseudonym"
        return materialize(
            deidentified.repartition(sort_key).sortWithinPartitions(sort_key)
        )
