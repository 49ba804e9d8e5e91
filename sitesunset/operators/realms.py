"""From sites to realms, the scopes in which memberships and grants hold.

The link exists only in a realm's name: a site's own realm is `/site/<site_id>`, and the realms of
its groups and folders extend or embed the id.
"""

from __future__ import annotations

from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit

from sitesunset.algorithms.joins import count_for_keys, distinct_keys, skew_join
from sitesunset.algorithms.substring_join import substring_join
from sitesunset.execution import materialize, prepare_for_join

SITE_PREFIX = "/site/"
_REALM_ID_TAIL = f"substr(realm_id, {len(SITE_PREFIX) + 1})"


class MatchMode(str, Enum):
    """The rules by which jobs find a site's realms.

    All are literal and case-sensitive. The last three ignore path boundaries, as the platform's
    administrators are used to, so `a1` also finds the realms of `a10`.
    """

    EXACT = "exact"
    TAIL = "tail"
    PREFIX = "prefix"
    SLASH = "slash"
    CONTAINS = "contains"


MATCH_CONDITIONS = {
    MatchMode.EXACT: f"realm_id = '{SITE_PREFIX}' || site_id",
    MatchMode.TAIL: f"{_REALM_ID_TAIL} = site_id",
    MatchMode.PREFIX: f"startswith(realm_id, '{SITE_PREFIX}' || site_id)",
    MatchMode.SLASH: "contains(realm_id, '/' || site_id)",
    MatchMode.CONTAINS: "contains(realm_id, site_id)",
}


def match_realms(realm: DataFrame, ids: DataFrame, match: MatchMode) -> DataFrame:
    """The columns of `realm` and a `site_id`, once per pair for which the rule holds."""
    return _join_realms(realm, ids, match, "inner").distinct()


def get_matching_realm_keys(
    realm: DataFrame, ids: DataFrame, match: MatchMode
) -> DataFrame:
    """The `realm_key` of each realm that matches any id, perhaps more than once.

    The keys are stored, so that a short list is known to be small before it meets a large table,
    which is then filtered where it lies instead of being shuffled.
    """
    matched = _join_realms(realm, ids, match, "left_semi")
    return materialize(matched.select("realm_key"))


def match_realms_by_every_rule(realm: DataFrame, site: DataFrame) -> DataFrame:
    """`match_mode`, `site_id` and `realm_key` under all rules, which all imply `CONTAINS`."""
    modes = ", ".join(
        f"IF({rule}, '{match.value}', NULL)" for match, rule in MATCH_CONDITIONS.items()
    )
    pairs = match_realms(realm, site, MatchMode.CONTAINS)
    by_mode = pairs.selectExpr(
        f"explode(array({modes})) AS match_mode", "site_id", "realm_key"
    )
    return by_mode.where("match_mode IS NOT NULL")


def own_realms(realm: DataFrame, sites: DataFrame) -> DataFrame:
    """`realm_key`, `realm_id` and `site_id` of the own realm of each of `sites` that has one."""
    named = (
        _filter_by_site_prefix(realm)
        .withColumn("site_id", expr(_REALM_ID_TAIL))
        .where("site_id != ''")
    )
    return named.join(sites.select("site_id"), "site_id", "left_semi")


def join_own_realms(rows: DataFrame, realm: DataFrame, sites: DataFrame) -> DataFrame:
    """The memberships or grants in the own realms of `sites`, by `site_id` instead of realm."""
    own = prepare_for_join(own_realms(realm, sites).select("realm_key", "site_id"))
    return skew_join(rows, own, "realm_key").drop("realm_key")


def count_by_matching_realm(
    realm: DataFrame, ids: DataFrame, match: MatchMode, /, **parts: DataFrame
) -> DataFrame:
    """`match_realms`, with the rows that each part has in the realm, if any part has some."""
    pairs = materialize(match_realms(realm, ids, match))
    return pairs.join(count_for_keys(pairs.select("realm_key"), **parts), "realm_key")


def count_in_matching_realms(
    realm: DataFrame, ids: DataFrame, match: MatchMode, /, **parts: DataFrame
) -> DataFrame:
    """Per `site_id`, the rows of each part in its realms. A shared realm counts for each site."""
    pairs = count_by_matching_realm(realm, ids, match, **parts)
    return pairs.groupBy("site_id").agg(*(F.sum(name).alias(name) for name in parts))


def _filter_by_site_prefix(realm: DataFrame) -> DataFrame:
    return realm.where(col("realm_id").startswith(SITE_PREFIX))


def _join_realms(
    realm: DataFrame, ids: DataFrame, match: MatchMode, how: str
) -> DataFrame:
    match = MatchMode(match)
    name = col("realm_id")
    tail = expr(_REALM_ID_TAIL)
    site_id = col("site_id")
    ids = distinct_keys(ids, "site_id").where("site_id != ''")
    if match is MatchMode.CONTAINS:
        return substring_join(realm, name, ids, site_id, how=how)
    if match is MatchMode.SLASH:
        return substring_join(realm, name, ids, concat(lit("/"), site_id), how=how)
    if match is MatchMode.PREFIX:
        return substring_join(
            _filter_by_site_prefix(realm), tail, ids, site_id, at_start=True, how=how
        )
    candidates = _filter_by_site_prefix(realm) if match is MatchMode.EXACT else realm
    return skew_join(candidates, ids, [tail == site_id], how)
