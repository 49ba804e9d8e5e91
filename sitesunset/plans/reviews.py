"""Sign-off reports for lock, restore and purge jobs. These do not modify any table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sitesunset.environment import Environment
from sitesunset.execution import materialize
from sitesunset.operators.reviews import review_changes, review_findings
from sitesunset.plans import members, read_only
from sitesunset.sources.id_lists import ListSource
from sitesunset.sources.reports import write_sorted

REVIEWED_JOBS = ("revoke", "restore", "purge", "verify-purge")


def write_review(
    env: Environment,
    job: str,
    sites: ListSource,
    snapshot: str | None = None,
    tsv: bool = False,
) -> DataFrame:
    """Write a sign-off report of a job's planned row changes or a verification's findings.

    Changed rows are identified by human-readable names.
    """
    if job == "verify-purge":
        report_df = review_findings(members.verify_purge(env, sites))
    else:
        planned_job = {
            "revoke": lambda: read_only.revoke_by_id(env, sites),
            "restore": lambda: read_only.restore_by_id(env, sites, snapshot),
            "purge": lambda: members.purge(env, sites),
        }[job]()
        tables = env.tables()
        report_df = review_changes(
            tables, planned_job.plan(tables), update_means="unpublish"
        )
    # Materialize before sorting: the sort samples its input, which would run every join twice.
    path = env.unused_report_path(f"review_{job}")
    return write_sorted(materialize(report_df), path, *report_df.columns, tsv=tsv)
