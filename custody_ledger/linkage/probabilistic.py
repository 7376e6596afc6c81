"""Probabilistic record linkage of bookings to people, tolerating errors in dates of birth.

This implements the Fellegi-Sunter model. Each candidate pair is reduced to an agreement level per field,
and unsupervised expectation-maximization (EM) estimates the probability of each level among matches (m)
and non-matches (u). EM runs on aggregated counts of the few hundred possible agreement patterns.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from custody_ledger.functions.sql import named_exprs
from custody_ledger.linkage.people import (
    IDENTITY_COLUMNS,
    assign_person_ids,
    distinct_identities,
)
from custody_ledger.operators.similarity import fuzzy_self_join
from custody_ledger.operators.timeline import Timeline, previous_non_null
from custody_ledger.sources.scratch import materialize


def _agreement_level_sql(field: str, same: int, near: int) -> str:
    abs_diff = f"abs(a.{field} - b.{field})"
    return f"CASE WHEN {abs_diff} <= {same} THEN 'same' WHEN {abs_diff} <= {near} THEN 'near' WHEN {abs_diff} > {near} THEN 'far' END"


# Agreement level per field for identities `a` and `b`; null if the field is missing on either side.
_PHYSICAL_COMPARISONS = {
    "sex": "CASE WHEN a.sex = b.sex THEN 'same' WHEN a.sex <> b.sex THEN 'far' END",
    "height": _agreement_level_sql("height", same=0, near=1),
    "weight": _agreement_level_sql("weight", same=10, near=30),
}
# Date-of-birth entry errors, most likely first. Each rule has a condition on the earlier and later date, plus
# blocking keys computed from a single date. Any two dates that meet the condition share at least one key.
_DOB_ERROR_RULES = {
    "same": ("{early} = {late}", ["born"]),
    "near": (
        "datediff({late}, {early}) <= 10",
        [
            "floor(unix_date(born) / 20)",
            "concat('shifted ', floor((unix_date(born) + 10) / 20))",
        ],
    ),
    "year": (
        "{late} IN ({early} + 365, add_months({early}, 12))",
        ["born", "born + 365", "add_months(born, 12)"],
    ),
    "swapped": (
        "year({early}) = year({late}) AND month({early}) = day({late}) AND day({early}) = month({late})",
        [
            "if(day(born) <= 12, year(born) || string(sort_array(array(month(born), day(born)))), NULL)"
        ],
    ),
    "day": (
        "trunc({early}, 'month') = trunc({late}, 'month')",
        ["trunc(born, 'month')"],
    ),
    "month": (
        "year({early}) = year({late}) AND day({early}) = day({late})",
        ["100 * year(born) + day(born)"],
    ),
    "decade": ("{late} = add_months({early}, 120)", ["born", "add_months(born, 120)"]),
}
_ORDERED_DOB_EXPRS = {
    "early": "least(a.date_of_birth, b.date_of_birth)",
    "late": "greatest(a.date_of_birth, b.date_of_birth)",
}
_DOB_ERROR_CASES = " ".join(
    f"WHEN {condition.format(**_ORDERED_DOB_EXPRS)} THEN '{error_type}'"
    for error_type, (condition, _) in _DOB_ERROR_RULES.items()
)
_FIELD_COMPARISONS = {
    "name": "CASE levenshtein(a.name, b.name, 2) WHEN 0 THEN 'same' WHEN 1 THEN 'near' WHEN 2 THEN 'far' END",
    "birth": f"CASE {_DOB_ERROR_CASES} END",
    **_PHYSICAL_COMPARISONS,
}

# Initial (m, u) values for EM: each level's probability among matching and non-matching candidate pairs.
_INITIAL_MU_PROBS = {
    "name": {"same": (0.6, 0.2), "near": (0.25, 0.3), "far": (0.15, 0.5)},
    "birth": {
        "same": (0.88, 0.02),
        "near": (0.05, 0.4),
        "year": (0.04, 0.05),
        "swapped": (0.01, 0.01),
        "day": (0.008, 0.26),
        "month": (0.008, 0.22),
        "decade": (0.004, 0.04),
    },
    "sex": {"same": (0.99, 0.6), "far": (0.01, 0.4)},
    "height": {"same": (0.75, 0.1), "near": (0.2, 0.2), "far": (0.05, 0.7)},
    "weight": {"same": (0.5, 0.2), "near": (0.35, 0.3), "far": (0.15, 0.5)},
}
# The initial probabilities are weighted as this many pairs, which stabilizes estimates on small datasets.
_PRIOR_PSEUDO_COUNT = 10
_EM_ITERATIONS = 50

# Bookings that match on all of these columns are treated as one person. Namesakes that differ on any are scored.
_PROFILE_COLUMNS = (*IDENTITY_COLUMNS, "sex", "height")
_ATTRIBUTES_STRUCT = "struct(spelling_id, name, date_of_birth, nullif(sex, '') AS sex, nullif(height, 0) AS height, weight)"

AgreementPattern = tuple[tuple[str, str], ...]


@dataclass(frozen=True)
class LinkageModel:
    """The prior log odds that a candidate pair is a match, and the match weight of each field and level."""

    prior: float
    weights: Mapping[tuple[str, str], float]

    def chance(self, pattern: AgreementPattern) -> float:
        return 1 / (
            1 + math.exp(-self.prior - sum(self.weights[level] for level in pattern))
        )

    def probability(self) -> Column:
        """Return the match probability (see ``chance``) as an expression over one agreement-level column per field."""
        terms = (
            f"if({field} <=> '{level}', {weight:.9f}D, 0)"
            for (field, level), weight in self.weights.items()
        )
        return expr(f"1 / (1 + exp(-({self.prior:.9f}D + {' + '.join(terms)})))")


def fit(
    candidate_counts: Mapping[AgreementPattern, int],
    random_counts: Mapping[AgreementPattern, int],
) -> LinkageModel:
    """Fit the match weights with EM, using the agreement pattern counts of candidate pairs and random pairs."""
    model = _fit_linkage_model({}, {}, random_counts)
    for _ in range(_EM_ITERATIONS):
        match_counts = {
            pattern: count * model.chance(pattern)
            for pattern, count in candidate_counts.items()
        }
        model = _fit_linkage_model(
            match_counts,
            {
                pattern: count - match_counts[pattern]
                for pattern, count in candidate_counts.items()
            },
            random_counts,
        )
    return model


def _fit_linkage_model(
    same: Mapping[AgreementPattern, float],
    non_match_counts: Mapping[AgreementPattern, float],
    random_counts: Mapping[AgreementPattern, int],
) -> LinkageModel:
    m_probs = _estimate_level_probs(0, same)
    u_probs = _estimate_level_probs(1, non_match_counts, random_counts)
    prior = math.log((sum(same.values()) + 1) / (sum(non_match_counts.values()) + 1))
    weights = {
        level: math.log(m_prob / u_probs[level]) for level, m_prob in m_probs.items()
    }
    # Keep name weights monotonic: a closer name never scores lower, so one pair can represent others that are no closer.
    for closer, further in pairwise(_INITIAL_MU_PROBS["name"]):
        weights["name", further] = min(
            weights["name", further], weights["name", closer]
        )
    return LinkageModel(prior, weights)


def _estimate_level_probs(
    prior_index: int, *pattern_counts: Mapping[AgreementPattern, float]
) -> dict[tuple[str, str], float]:
    """Estimate each field's level probabilities, smoothed with the m (``prior_index`` 0) or u (1) prior."""
    level_counts = Counter()
    for counts in pattern_counts:
        for pattern, count in counts.items():
            level_counts.update(dict.fromkeys(pattern, count))
    probs = {}
    for field, levels in _INITIAL_MU_PROBS.items():
        smoothed_counts = {
            (field, level): level_counts[field, level]
            + _PRIOR_PSEUDO_COUNT * priors[prior_index]
            for level, priors in levels.items()
        }
        probs |= {
            level: count / sum(smoothed_counts.values())
            for level, count in smoothed_counts.items()
        }
    return probs


def _count_patterns(
    comparisons: DataFrame, fields: Mapping[str, str]
) -> dict[AgreementPattern, int]:
    rows = comparisons.groupBy(*fields).count().collect()
    return dict(
        sorted(
            (tuple((field, row[field]) for field in fields if row[field]), row["count"])
            for row in rows
        )
    )


def _generate_candidate_pairs(identities: DataFrame) -> DataFrame:
    """Generate pairs with names within edit distance 2 and dates of birth that are equal or one entry error apart.

    Blocking depends only on the dates. Names with the same date are matched in the exact-date block and
    not again in the blocks for its error rules. For large groups of similar names with otherwise equal
    attributes, only enough pairs are emitted to connect them, so every link is either direct or transitive.
    """
    blocking_keys = (
        f"concat('{error_type} ', {key})"
        for error_type, (_, rule_keys) in _DOB_ERROR_RULES.items()
        for key in rule_keys
    )
    profiles = identities.selectExpr(
        "name", "date_of_birth AS born", f"{_ATTRIBUTES_STRUCT} AS traits"
    )
    blocked = profiles.selectExpr(
        "*",
        f"explode(array_compact(array_distinct(array({', '.join(blocking_keys)})))) AS slip",
    )
    blocked = blocked.withColumn("node", xxhash64("slip", "name"))
    name_nodes = blocked.groupBy("node", "slip", "name").agg(
        *named_exprs(
            bearers="count(*)",
            kind="bit_xor(xxhash64(string(struct(born, traits.sex, traits.height, traits.weight))))",
            only_date="CASE WHEN min(born) = max(born) AND NOT startswith(slip, 'same') THEN min(born) END",
        )
    )
    name_nodes = materialize(name_nodes)
    same_name_pairs = name_nodes.filter("bearers > 1 AND only_date IS NULL").selectExpr(
        "node AS node_a", "node AS node_b"
    )
    pairs = fuzzy_self_join(
        name_nodes, "slip", "node", "name", kind="kind", side="only_date"
    ).union(same_name_pairs)
    for side in "ab":
        node_attributes = blocked.selectExpr(
            f"node AS node_{side}", f"traits AS {side}"
        )
        pairs = pairs.join(node_attributes.hint("merge"), f"node_{side}")
    ordered_id_cols = named_exprs(
        node_a="least(a.spelling_id, b.spelling_id)",
        node_b="greatest(a.spelling_id, b.spelling_id)",
    )
    comparisons = pairs.filter("a.spelling_id <> b.spelling_id").select(
        *ordered_id_cols, *named_exprs(**_FIELD_COMPARISONS)
    )
    return comparisons.filter("name IS NOT NULL AND birth IS NOT NULL").distinct()


def _generate_random_pairs(identities: DataFrame) -> DataFrame:
    """Compare each identity with its predecessor in hash order to estimate how often fields agree by chance."""
    bucketed = identities.selectExpr(
        "pmod(hash(spelling_id), 8) AS pile",
        "xxhash64(spelling_id) AS ticket",
        f"{_ATTRIBUTES_STRUCT} AS a",
    )
    pairs = Timeline(bucketed, ["pile"], ["ticket"]).annotate(
        bucketed, b=previous_non_null("a")
    )
    return pairs.select(*named_exprs(**_PHYSICAL_COMPARISONS))


def probabilistic_person_linkage(
    inmate: DataFrame, threshold: float = 0.9
) -> DataFrame:
    """Assign each booking a ``person_id`` by clustering links with a match probability of at least ``threshold``.

    Bookings with the same name, date of birth, sex and height are treated as one person. ``best_link`` is their
    highest match probability with other bookings, accepted or not, so that borderline cases can be reviewed.
    """
    inmate = inmate.fillna({"sex": "", "height": 0})
    identities = distinct_identities(
        inmate, _PROFILE_COLUMNS, weight="avg(nullif(weight, 0))"
    )
    candidates = materialize(_generate_candidate_pairs(identities))
    # Repeat bookings of one profile never become candidates, but they show how often matches agree exactly.
    exact_match_pattern = tuple(
        (field, "same") for field in ("name", "birth", "sex", "height")
    )
    exact_match_counts = {
        exact_match_pattern: identities.selectExpr("sum(bookings - 1)").first()[0] or 0
    }
    model = fit(
        _count_patterns(candidates, _FIELD_COMPARISONS) | exact_match_counts,
        _count_patterns(_generate_random_pairs(identities), _PHYSICAL_COMPARISONS),
    )
    scored_pairs = candidates.select(
        "node_a", "node_b", model.probability().alias("chance")
    )
    identity_scores = scored_pairs.selectExpr(
        "explode(array(node_a, node_b)) AS spelling_id", "chance"
    )
    best_scores = identity_scores.groupBy("spelling_id").agg(
        *named_exprs(best_link="max(chance)")
    )
    identities = identities.drop("weight").join(best_scores, "spelling_id", "left")
    return assign_person_ids(
        inmate,
        identities,
        scored_pairs.filter(col("chance") >= threshold),
        _PROFILE_COLUMNS,
    )
