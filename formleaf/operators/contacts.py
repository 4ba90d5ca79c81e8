"""Compute exact counts of the other people each person shares an incident with, at any size.

Small incidents use a self-join to list contact pairs. That is quadratic for large incidents, so
they are counted by size instead. People in exactly the same large incidents form a group
(``party``) that is processed once, and no pairs are listed for its largest incident (``home``).
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formleaf.operators.skew import sum_by_key, skew_safe_join
from formleaf.workspace import pin

LARGE_INCIDENT_THRESHOLD = 100


@dataclass(frozen=True)
class _Crowds:
    """Group-level co-occurrence data for large incidents.

    Attributes:
        members: The group (``party``) of each ``person_id``.
        visits: The ``headcount`` of each group (``other``) in each ``incident``.
        homes: Each group's largest ``incident`` and its size (``people``).
        met_away: The ``other`` groups that share an incident with each group, but not its largest.
    """

    members: DataFrame
    visits: DataFrame
    homes: DataFrame
    met_away: DataFrame

    @classmethod
    def of(cls, mentions: DataFrame) -> "_Crowds":
        # An order-independent 128-bit hash of each incident set avoids collecting the sets.
        digest = [
            F.bit_xor(F.xxhash64(F.lit(seed), "incident")).alias(seed) for seed in "ab"
        ]
        members = pin(
            mentions.groupBy("person_id").agg(F.struct(*digest).alias("party"))
        )
        group_incidents = pin(
            skew_safe_join(mentions, members, ["person_id"])
            .groupBy("party", "incident", "people")
            .agg(F.count("*").alias("headcount"))
        )
        largest_incidents = group_incidents.groupBy("party").agg(
            F.max(F.struct("people", "incident")).alias("home")
        )
        headcounts = group_incidents.selectExpr(
            "party AS other", "incident", "headcount"
        )
        with_largest = skew_safe_join(
            group_incidents.select("party", "incident"), largest_incidents, ["party"]
        )
        group_pairs = skew_safe_join(
            with_largest.where("incident != home.incident"), headcounts, ["incident"]
        )
        group_pairs = group_pairs.select(
            "party", "home.incident", "other", "headcount"
        ).distinct()
        additional_pairs = pin(
            skew_safe_join(group_pairs, headcounts, ["other", "incident"], "left_anti")
        )
        return cls(
            members,
            headcounts,
            largest_incidents.select("party", "home.*"),
            additional_pairs,
        )

    def contacts(self) -> DataFrame:
        largest_counts = self.homes.selectExpr("party", "people - 1 AS direct_contacts")
        additional_counts = self.met_away.selectExpr(
            "party", "headcount AS direct_contacts"
        )
        return skew_safe_join(
            self.members,
            sum_by_key(["party"], largest_counts, additional_counts),
            ["party"],
        ).drop("party")

    def not_yet_counted(self, contact_pairs: DataFrame) -> DataFrame:
        """Return the contact pairs that do not also share a large incident."""
        person_groups = skew_safe_join(
            self.members, self.homes.drop("people"), ["party"]
        )
        contact_groups = self.members.selectExpr(
            "person_id AS companion", "party AS other"
        )
        with_groups = skew_safe_join(
            contact_pairs, person_groups, ["person_id"], "left"
        )
        with_groups = skew_safe_join(with_groups, contact_groups, ["companion"], "left")
        outside_largest = skew_safe_join(
            with_groups, self.visits, ["other", "incident"], "left_anti"
        )
        return skew_safe_join(
            outside_largest, self.met_away, ["party", "other"], "left_anti"
        )


def direct_contacts(
    mentions: DataFrame, large_incident_threshold: int = LARGE_INCIDENT_THRESHOLD
) -> DataFrame:
    """Return ``direct_contacts`` per person, from distinct ``person_id`` and ``incident`` rows."""
    incident_sizes = mentions.groupBy("incident").agg(F.count("*").alias("people"))
    large_incidents = pin(
        incident_sizes.where(F.col("people") > large_incident_threshold)
    )
    small_mentions = skew_safe_join(
        mentions, large_incidents, ["incident"], "left_anti"
    )
    # The self-join produces at most large_incident_threshold rows per mention.
    contact_pairs = (
        small_mentions.join(
            small_mentions.withColumnRenamed("person_id", "companion"), "incident"
        )
        .where("person_id != companion")
        .select("person_id", "companion")
        .distinct()
    )
    partial_counts = [mentions.selectExpr("person_id", "0L AS direct_contacts")]
    if not large_incidents.isEmpty():
        groups = _Crowds.of(skew_safe_join(mentions, large_incidents, ["incident"]))
        contact_pairs = groups.not_yet_counted(contact_pairs)
        partial_counts.append(groups.contacts())
    pair_counts = contact_pairs.selectExpr("person_id", "1L AS direct_contacts")
    return sum_by_key(["person_id"], pair_counts, *partial_counts)
