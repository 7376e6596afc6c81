"""Resolve alias booking ids, where a request for one id returns another id's page."""

from __future__ import annotations

from pyspark.sql import DataFrame

from custody_ledger.functions.sql import named_exprs
from custody_ledger.operators.components import connected_components
from custody_ledger.operators.skew import salted_join
from custody_ledger.sources.scratch import materialize


def find_redirects(poll: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each redirect from a requested id to a ``target`` id, with the latest check that observed it.

    A check is logged under the requested id, while its history rows use the id on the returned page.
    """
    returned_ids = entries.selectExpr("poll_id", "inmate_id AS target").distinct()
    redirected_checks = poll.join(returned_ids, "poll_id").filter("inmate_id <> target")
    return redirected_checks.groupBy("inmate_id", "target").agg(
        *named_exprs(poll_id="max(poll_id)")
    )


def id_alias_groups(poll: DataFrame, entries: DataFrame) -> DataFrame:
    """Group ids connected by redirects, including chains and cycles, and add each id's latest redirect target."""
    edges = materialize(find_redirects(poll, entries))
    members = materialize(
        connected_components(edges, "inmate_id", "target").toDF("inmate_id", "group_id")
    )
    group_sizes = members.groupBy("group_id").agg(*named_exprs(group_size="count(*)"))
    latest_targets = edges.groupBy("inmate_id").agg(
        *named_exprs(points_to="min(struct(~poll_id, target)).target")
    )
    groups = salted_join(members, group_sizes, ["group_id"]).join(
        latest_targets, "inmate_id", "left"
    )
    return groups.select("inmate_id", "group_id", "group_size", "points_to")
