"""Test record linkage of bookings to people. All names and birth dates are synthetic."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations
from random import Random
from string import ascii_uppercase

from custody_ledger.linkage.people import person_clusters
from custody_ledger.linkage.probabilistic import probabilistic_person_linkage
from custody_ledger.operators.similarity import fuzzy_self_join
from custody_ledger.schemas import INMATE
from tests.support import create_df, to_sorted_tuples

BIRTH_DATE = date(1990, 1, 2)


def get_same_person_pairs(person_by_booking: dict) -> set[tuple]:
    clusters = defaultdict(list)
    for booking_id, person_id in sorted(person_by_booking.items()):
        clusters[person_id].append(booking_id)
    return {pair for cluster in clusters.values() for pair in combinations(cluster, 2)}


def test_name_variants_link_transitively_except_placeholders_and_different_birth_dates(
    spark,
):
    names = {
        "a": "ABCDEF, GH",
        "b": "abcdxx,  gh",
        "c": "ABXXXX, GH",
        "d": "ABCDEF, GH",
        "e": "ZZZDEF, GH",
    }
    names |= {
        "f": "UNKNOWN, UNKNOWN",
        "g": "unknown, unknown",
        "h": "",
        "i": " ",
        "j": None,
    }
    rows = [(booking_id, name, BIRTH_DATE) for booking_id, name in names.items()]
    rows += [
        ("k", "ABCDEF, GH", BIRTH_DATE + timedelta(1)),
        ("l", "ABCDEF, GH", None),
        ("m", "ABCDEF, GH", None),
    ]
    expected = [(booking_id, "a", 4) for booking_id in "abcd"] + [
        (booking_id, booking_id, 1) for booking_id in "efghijklm"
    ]
    assert to_sorted_tuples(person_clusters(create_df(spark, INMATE, rows))) == expected


def test_learned_weights_tolerate_birth_date_errors_and_separate_people_with_same_name(
    spark,
):
    rng, rows, ground_truth = Random(3), [], {}

    def add_booking(person_id, name, birth_date, sex, height, weight):
        ground_truth[f"{len(rows):04d}"] = person_id
        rows.append((f"{len(rows):04d}", name, birth_date, None, sex, height, weight))

    for person_id in range(400):
        name = "".join(rng.choices(ascii_uppercase, k=12))
        birth_date = BIRTH_DATE + timedelta(rng.randrange(9_000))
        sex, height, weight = (
            rng.choice("MF"),
            rng.randrange(60, 78),
            rng.randrange(110, 260),
        )
        add_booking(person_id, name, birth_date, sex, height, weight)
        if person_id % 2:
            name_variant = rng.choice([name, name.lower(), name[1:], name + " Q"])
            noisy_birth_date = birth_date + timedelta(
                rng.choice([0, 0, 0, 1, -10, 365])
            )
            add_booking(
                person_id,
                name_variant,
                noisy_birth_date,
                sex,
                rng.choice([height] * 9 + [0]),
                weight + rng.randrange(-15, 16),
            )
        elif person_id % 8 == 0:
            other_attributes = (
                rng.choice("MF"),
                height + rng.choice([-6, 3, 5]),
                rng.randrange(110, 260),
            )
            add_booking(
                -1 - person_id,
                name,
                birth_date + timedelta(rng.choice([3, 12, 15])),
                *other_attributes,
            )
    for person_id, name in enumerate(
        [None, "", "UNKNOWN, UNKNOWN", "UNKNOWN, UNKNOWN"], 1_000
    ):
        add_booking(person_id, name, BIRTH_DATE, "X", 70, None)

    result_df = probabilistic_person_linkage(create_df(spark, INMATE, rows))
    predictions = dict(to_sorted_tuples(result_df.select("inmate_id", "person_id")))
    assert predictions.keys() == ground_truth.keys()
    predicted_pairs = get_same_person_pairs(predictions)
    true_pairs = get_same_person_pairs(ground_truth)
    assert len(predicted_pairs & true_pairs) >= 0.98 * len(predicted_pairs)
    assert len(predicted_pairs & true_pairs) >= 0.95 * len(true_pairs)


def test_equal_evidence_scores_equally_on_any_date_and_name_collisions_are_not_linked(
    spark,
):
    rng, rows, scenario_by_booking = Random(4), [], {}

    def add_pair(scenario: str, first: tuple, second: tuple):
        name = "".join(rng.choices(ascii_uppercase, k=14))
        scenario_by_booking[f"{len(rows):04d}"] = scenario
        for birth_date, *attributes in (first, second):
            rows.append((f"{len(rows):04d}", name, birth_date, None, *attributes))

    for day_offset in range(0, 730, 13):
        birth_date = BIRTH_DATE + timedelta(day_offset)
        attributes = rng.choice("MF"), rng.randrange(60, 78), rng.randrange(110, 260)
        add_pair(
            "near", (birth_date, *attributes), (birth_date + timedelta(10), *attributes)
        )
        add_pair(
            "year",
            (birth_date, *attributes),
            (birth_date + timedelta(365), *attributes),
        )
        add_pair(
            "day",
            (birth_date.replace(day=3), *attributes),
            (birth_date.replace(day=23), *attributes),
        )
        add_pair(
            "swapped",
            (date(birth_date.year, 2, 11), *attributes),
            (date(birth_date.year, 11, 2), *attributes),
        )
        add_pair(
            "no slip",
            (birth_date, *attributes),
            (birth_date + timedelta(45), *attributes),
        )
    add_pair("namesakes", (BIRTH_DATE, "M", 78, 290), (BIRTH_DATE, "F", 59, 100))
    add_pair("remeasured", (BIRTH_DATE, "M", 70, 180), (BIRTH_DATE, "M", 71, 185))

    outcomes_by_scenario = defaultdict(set)
    for booking_id, _, cluster_size, match_probability in to_sorted_tuples(
        probabilistic_person_linkage(create_df(spark, INMATE, rows))
    ):
        if booking_id in scenario_by_booking:
            outcomes_by_scenario[scenario_by_booking[booking_id]].add(
                (cluster_size, match_probability)
            )
    assert all(len(outcomes) == 1 for outcomes in outcomes_by_scenario.values())
    assert {
        scenario
        for scenario, ((cluster_size, _),) in outcomes_by_scenario.items()
        if cluster_size == 1
    } == {"no slip", "namesakes"}


def test_thousands_of_similar_names_are_scored_without_enumerating_all_pairs(spark):
    inmate_df = create_df(
        spark,
        INMATE,
        [
            (f"{i:04d}", f"DOE, {i:04d}", BIRTH_DATE, None, "M", 70, 180)
            for i in range(2_000)
        ],
    )
    names_df = inmate_df.withColumnRenamed("inmate_id", "id")
    full_pair_count, pruned_pair_count = (
        fuzzy_self_join(names_df, "date_of_birth", "id", "name", kind=kind).count()
        for kind in (None, "sex")
    )
    assert pruned_pair_count < full_pair_count / 8
    # All pairs have the same evidence and therefore the same score, and the scored pairs connect all bookings.
    ((person_id, match_probability),) = to_sorted_tuples(
        probabilistic_person_linkage(inmate_df, 0)
        .select("person_id", "best_link")
        .distinct()
    )
    assert person_id == "0000" and match_probability > 0
