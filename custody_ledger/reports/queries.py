"""Named report queries over the tables in a data directory or store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custody_ledger.history.entries import read_history_entries
from custody_ledger.reports import bonds, charges, courts, coverage, housing, stays
from custody_ledger.schemas import (
    BOND,
    CHARGES,
    COURT,
    HOUSING,
    INMATE,
    PAGE_CELLS,
    POLL,
)
from custody_ledger.sources.tables import open_tables, read_tables


def custody_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long each booking was held.

    One row per booking in the poll log. The departure falls between ``last_present`` and the first absence,
    ``ended``, which gives lower and upper bounds on the length of stay; an open stay has no end.
    """
    return stays.custody_stays(*read_tables(spark, data_dir, POLL))


def daily_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily custody population.

    One row per local day in the poll log's date range, including days without checks: counts of checks, first
    sightings and first absences, the population and its seven-day moving average.
    """
    return stays.daily_population(*read_tables(spark, data_dir, POLL))


def stay_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare length of stay by first bond class: an amount, no bond or missing.

    One row per class and length of stay in days, with the Kaplan-Meier estimate of the share still held. Open
    stays are right-censored at their latest check.
    """
    return stays.stay_survival_curve(*read_tables(spark, data_dir, POLL, BOND))


def booking_demographics_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bookings by month, race, sex and ten-year age band.

    One row per combination and per subtotal, with total and active booking counts. Rolled-up dimensions
    have the value ``all``.
    """
    return stays.booking_demographics_cube(*read_tables(spark, data_dir, INMATE, POLL))


def bond_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each booking's bond history.

    One row per booking: its first and last amount, and how often the bond was reduced, increased, granted
    after a denial or revoked.
    """
    return bonds.bond_trajectories(*read_tables(spark, data_dir, BOND))


def bond_by_statute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize initial bonds by each booking's first statute.

    One row per statute: its booking count, the number initially held without bond, and the sum and exact
    quartiles of the first bond amounts.
    """
    return bonds.bond_by_statute(*read_tables(spark, data_dir, CHARGES, BOND))


def bond_disparity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare bond denials and first amounts across race and sex groups, controlling for charges.

    One row per group: observed denials, the denials expected from its statutes, and the geometric mean of its
    amounts relative to each statute's, with a 95% confidence interval. Only the first statute is controlled for.
    """
    return bonds.bond_disparity(*read_tables(spark, data_dir, INMATE, CHARGES, BOND))


def held_on_low_bond(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people still in custody on a bond of 5,000 or less.

    One row for each of the ten longest-held bookings per current statute, with its rank, days held and
    the total group size.
    """
    return bonds.held_on_low_bond(*read_tables(spark, data_dir, POLL, BOND, CHARGES))


def all_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the full list of charges; the history table stores only the first.

    One row per booking and statute: when it was first and last listed, its latest description, the maximum
    number of counts on one page and whether it was ever the lead charge.
    """
    return charges.all_charges(*read_tables(spark, data_dir, PAGE_CELLS))


def charge_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize amendments to lead charges.

    One row per pair of old and new statute: the number of amendments and bookings, and how often the bond
    amount decreased or increased in the same check.
    """
    return charges.charge_amendments(*read_tables(spark, data_dir, CHARGES, BOND))


def charge_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statutes that tend to be charged together.

    One row per pair that occurs in two or more bookings, with each statute's own count and the lift: 1 indicates
    independence and higher values a positive association.
    """
    return charges.charge_cooccurrence(*read_tables(spark, data_dir, PAGE_CELLS))


def court_continuances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure court delays for each booking.

    One row per booking: its hearing dates, the longest gap between consecutive ones, and how often the next
    hearing moved to a later date, an earlier date or another location.
    """
    return courts.court_continuances(*read_tables(spark, data_dir, COURT))


def upcoming_docket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each courtroom's caseload.

    One row per upcoming date and courtroom, counting each active booking once, at its next hearing, with
    the number held without bond and the total bond amount.
    """
    return courts.upcoming_docket(*read_tables(spark, data_dir, POLL, COURT, BOND))


def departures_after_court(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare courtrooms by how often people leave custody right after a hearing.

    One row per courtroom: the hearings that fell within a stay and are at least three days old, and the
    share followed by a departure within three days.
    """
    return courts.departures_after_court(*read_tables(spark, data_dir, POLL, COURT))


def daily_unit_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily occupancy of each housing unit.

    One row per local day and occupied unit: the end-of-day booking count, the number of occupied locations
    and the highest headcount in any one location.
    """
    return housing.daily_unit_occupancy(*read_tables(spark, data_dir, POLL, HOUSING))


def housing_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize moves between housing units.

    One row per origin and destination unit: move and booking counts, the share of the origin's outbound moves
    and the exact median hours spent before moving.
    """
    return housing.housing_transitions(*read_tables(spark, data_dir, HOUSING, POLL))


def cellmate_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of bookings that shared a cell.

    One row per cell and pair of bookings housed in it at the same time, with the start of the first overlap,
    the end of the last and the total seconds. Common areas are excluded.
    """
    return housing.cellmate_overlaps(*read_tables(spark, data_dir, HOUSING, POLL))


def contact_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace possible exposure from the infirmary through up to three shared cells, forward in time only.

    One row per booking reached, including the sources, with the minimum hop count and the earliest time at
    which it could have been exposed.
    """
    return housing.contact_reach(*read_tables(spark, data_dir, HOUSING, POLL))


def false_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bookings dropped from re-check sweeps by a single incorrect "absent" response.

    One row per booking seen again after its first absence: both poll ids, counts of later sightings and
    reappearances, and whether it was present at its latest check.
    """
    return coverage.false_departures(*read_tables(spark, data_dir, POLL))


def overdue_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active bookings that the re-check sweeps are missing.

    One row per booking that has gone more than 72 hours without a check, now or in the past, with its current
    idle time and its longest gap.
    """
    return coverage.overdue_checks(*read_tables(spark, data_dir, POLL))


def discovery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how quickly intake discovers new bookings.

    One row per booking date: counts of bookings registered the same day, the next day or later, and of those
    already absent at their second check.
    """
    return coverage.discovery_lag(*read_tables(spark, data_dir, INMATE, POLL))


def approx_bookings_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct bookings per day, week and month from mergeable sketches.

    One row per local day with a sighting: its exact check count, and estimates for the trailing 1, 7 and
    30 days, typically accurate to within 1%.
    """
    return coverage.approx_bookings_seen(*read_tables(spark, data_dir, POLL))


def approx_revisit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the time between consecutive checks of a booking.

    One row per local day: the number of gaps that ended that day, the exact maximum, and the approximate
    median, 90th and 99th percentiles.
    """
    return coverage.approx_revisit_quantiles(*read_tables(spark, data_dir, POLL))


def approx_most_requested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids that receive a disproportionate share of requests.

    One row per local day and id with roughly 1.5% or more of that day's checks. Ids with at least 2% are always
    included, and ids below 1% never are.
    """
    return coverage.approx_most_requested(*read_tables(spark, data_dir, POLL))


def recheck_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether re-checks of new bookings without bond detect the most changes.

    One row per booking age in days and first bond type: the number of re-checks, and how many detected an
    absence, a bond change or any change.
    """
    tables = open_tables(spark, data_dir)
    return coverage.recheck_yield(tables.read(POLL), read_history_entries(tables))
