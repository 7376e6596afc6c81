"""Bookings dataset for external researchers, with pseudonymized ids and generalized quasi-identifiers."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, sha2, unhex, when

from custody_ledger.functions.clock import DAY, SECOND
from custody_ledger.functions.sql import named_exprs
from custody_ledger.history.state import get_earliest_rows
from custody_ledger.operators.skew import salted_join
from custody_ledger.reports.stays import (
    DIMENSIONS,
    get_booking_dimensions,
    custody_stays,
)
from custody_ledger.schemas import BOND, CHARGES, INMATE, MONEY_TYPE, POLL, Table
from custody_ledger.sources.store import Store
from custody_ledger.sources.tables import TableSource

MIN_GROUP_SIZE = 5

RELEASE = Table(
    "release",
    {
        **dict.fromkeys(("pseudonym", *DIMENSIONS, "statute"), "string"),
        "bond_amount": MONEY_TYPE,
        "bond_status": "string",
        "days_held": "int",
        "departed": "boolean",
    },
)
RELEASE_KEYS = Table("release_keys", {"pseudonym": "string", "inmate_id": "string"})


def pseudonym(secret: bytes) -> Column:
    """Return the hex-encoded HMAC-SHA256 of ``inmate_id``. Spark's query plans and event logs expose the secret."""
    if len(secret) < 16:
        raise ValueError(
            "booking ids are easy to enumerate, so the secret needs at least 16 bytes"
        )
    key = (secret if len(secret) <= 64 else hashlib.sha256(secret).digest()).ljust(
        64, b"\0"
    )
    # XOR the key with ipad and opad, as defined in RFC 2104.
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C)
    )
    inner_digest = unhex(sha2(concat(inner_key, col("inmate_id").cast("binary")), 256))
    return sha2(concat(outer_key, inner_digest), 256).alias("pseudonym")


def write_release(
    source: TableSource,
    release_store: Store,
    key_store: Store,
    secret: bytes,
    min_group_size: int = MIN_GROUP_SIZE,
) -> None:
    """Overwrite the release (one row per booking) and, in a separate store, the private pseudonym-to-id mapping.

    Month, race, sex and age band are all set to null when fewer than ``min_group_size`` bookings share them.
    Rows are sorted by pseudonym within each partition, so the output does not leak the original booking order.
    """
    if f"{key_store.root}/".startswith(f"{release_store.root}/"):
        raise ValueError("the key table must be kept apart from the release")
    bookings = get_booking_dimensions(source.read(INMATE)).select(
        "*", pseudonym(secret)
    )
    with_counts = salted_join(
        bookings, bookings.groupBy(*DIMENSIONS).count(), DIMENSIONS
    )
    release_df = with_counts.withColumns(
        {name: when(col("count") >= min_group_size, col(name)) for name in DIMENSIONS}
    )
    stay_cols = named_exprs(
        days_held=f"min_seconds div {DAY // SECOND}", departed="ended IS NOT NULL"
    )
    for attributes_df in (
        get_earliest_rows(source.read(CHARGES)).select("inmate_id", "statute"),
        get_earliest_rows(source.read(BOND)).select(
            "inmate_id", *named_exprs(bond_amount="amount", bond_status="status")
        ),
        custody_stays(source.read(POLL)).select("inmate_id", *stay_cols),
    ):
        release_df = release_df.join(attributes_df, "inmate_id", "left")
    # Commit the key table first so that a release never exists without it.
    key_store.commit(replace={RELEASE_KEYS: bookings})
    release_store.commit(
        replace={
            RELEASE: release_df.repartition("pseudonym").sortWithinPartitions(
                "pseudonym"
            )
        }
    )
