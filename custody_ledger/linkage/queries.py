"""Named record linkage queries over the bookings in a data directory or store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custody_ledger.history.entries import read_history_entries
from custody_ledger.linkage import aliases, people, probabilistic
from custody_ledger.schemas import INMATE, POLL
from custody_ledger.sources.tables import open_tables, read_tables


def repeat_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify repeat bookings by exact match on name and date of birth.

    One row per booking after a person's first, with its sequence number, the first and previous booking
    ids, and the days since the previous one ended. Case and extra whitespace are ignored.
    """
    return people.repeat_bookings(*read_tables(spark, data_dir, INMATE, POLL))


def person_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every booking to a person using fuzzy name matching.

    Bookings with the same date of birth are linked transitively if their names are within edit distance 2.
    One row per booking, with the person's lowest booking id and booking count.
    """
    return people.person_clusters(*read_tables(spark, data_dir, INMATE))


def id_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the alias ids of bookings that the site serves under more than one id.

    One row per id that is the source or target of a redirect, with its group's lowest id and size and
    its latest redirect target.
    """
    tables = open_tables(spark, data_dir)
    return aliases.id_alias_groups(tables.read(POLL), read_history_entries(tables))


def probabilistic_person_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every booking to a person using probabilistic linkage, tolerating name and date-of-birth errors.

    One row per booking, with the person's lowest booking id and booking count, and the booking's highest
    match probability with another identity.
    """
    return probabilistic.probabilistic_person_linkage(
        *read_tables(spark, data_dir, INMATE)
    )
