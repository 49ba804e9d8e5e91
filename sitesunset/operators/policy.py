"""Resolution of the read-only policy against an environment's roles, functions and sites."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from sitesunset.algorithms.joins import distinct_keys, union_by_name
from sitesunset.config import ReadOnlyPolicy
from sitesunset.execution import collect_catalog
from sitesunset.sources.schemas import Tables


@dataclass(frozen=True)
class ResolvedPolicy:
    """A policy with key-to-name mappings for the roles and functions it covers.

    Names missing from the lookup tables are omitted from the mappings. Resolving the keys up front
    turns the policy into a predicate that can be pushed down to the grant table scan.
    """

    names: ReadOnlyPolicy
    roles: Mapping[int, str]
    functions: Mapping[int, str]

    @cached_property
    def covers_site(self) -> Column:
        return col("site_type").isin(list(self.names.site_types))

    @cached_property
    def covers_role(self) -> Column:
        return _is_in("role_key", self.roles)

    @cached_property
    def covers_function(self) -> Column:
        return _is_in("function_key", self.functions)

    @cached_property
    def covers_grant(self) -> Column:
        return self.covers_role & self.covers_function


def get_lookup_terms(tables: Tables) -> DataFrame:
    """Return `kind`, `term_name` and `term_key` for every role and function."""
    roles = tables["realm_role"].select(lit("role"), "role_name", "role_key")
    functions = tables["realm_function"].select(
        lit("function"), "function_name", "function_key"
    )
    return roles.union(functions).toDF("kind", "term_name", "term_key")


def resolve_policy(
    tables: Tables, policy: ReadOnlyPolicy | None = None
) -> ResolvedPolicy:
    """Resolve the names in `policy` to keys, defaulting to the policy stored in `policy_term`."""
    sources = (
        [get_lookup_terms(tables)]
        if policy
        else [get_lookup_terms(tables), tables["policy_term"]]
    )
    terms = defaultdict(list)
    for term in collect_catalog(
        union_by_name(sources).coalesce(1), "roles, functions and policy names"
    ):
        terms[term.kind].append(term)

    def get_names(kind: str) -> tuple[str, ...]:
        return tuple(sorted({term.term_name for term in terms[kind]}))

    def resolve_keys(kind: str, names: tuple[str, ...]) -> dict[int, str]:
        return {
            term.term_key: term.term_name
            for term in terms[kind]
            if term.term_name in names
        }

    policy = policy or ReadOnlyPolicy(
        get_names("policy_type"), get_names("policy_role"), get_names("policy_function")
    )
    return ResolvedPolicy(
        policy,
        resolve_keys("role", policy.roles),
        resolve_keys("function", policy.functions),
    )


def select_target_sites(
    site: DataFrame, policy: ResolvedPolicy, exempt: DataFrame
) -> DataFrame:
    """Return `site_id` and `site_type` for the sites that a batch run makes read-only.

    Selection depends only on type and exemption, so sites that are already read-only are included.
    """
    candidates = site.where(policy.covers_site).select("site_id", "site_type")
    return candidates.join(distinct_keys(exempt, "site_id"), "site_id", "left_anti")


def _is_in(column: str, keys: Mapping[int, str]) -> Column:
    return expr(f"{column} IN ({', '.join(map(str, keys))})") if keys else lit(False)
