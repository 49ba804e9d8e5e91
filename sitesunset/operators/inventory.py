"""Site inventory reports covering members, files, mail and tools."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode_outer,
    expr,
    lit,
    row_number,
    struct,
    when,
)

from sitesunset.algorithms.joins import (
    count_by,
    skew_join,
    union_by_name,
    union_with_label,
    join_totals,
)
from sitesunset.execution import materialize
from sitesunset.functions.text import ascii_lower
from sitesunset.operators.sites import PROJECT_TYPES, sites_of_type
from sitesunset.sources.schemas import Tables

# Maps each tool column of the inventory, in report order, to its registration prefix.
TOOL_FAMILIES = {
    "resources": "lms.resources",
    "announcements": "lms.announcements",
    "messages": "lms.messages",
    "webcontent": "lms.iframe",
    "dropbox": "lms.dropbox",
    "mail": "lms.mail",
    "dashboard": "lms.dashboard",
    "schedule": "lms.schedule",
    "syllabus": "lms.syllabus",
    "assignments": "lms.assignment",
    "news": "lms.news",
    "ltitool": "lms.basiclti",
    "lessonbuilder": "lms.lessonbuildertool",
    "testcenter": "lms.mneme",
    "wiki": "lms.rwiki",
    "gradebook": "lms.gradebook",
    "forums": "lms.forums",
    "chat": "lms.chat",
    "poll": "lms.poll",
    "itunesu": "lms.iTunesU",
    "modules": "lms.melete",
    "podcast": "lms.podcasts",
    "gradtool": "campus.dissertation",
    "signup": "lms.signup",
    "portfolio": "osp",
    "evaluation": "lms.rsf.evaluation",
}


def compute_site_footprints(tables: Tables) -> DataFrame:
    """Sum `member_rows`, `files`, `resource_bytes` and `mails` per `site_id` in one shuffle."""
    members = tables["site_user"].selectExpr("site_id", "1 AS member_rows")
    files = tables["site_resource"].selectExpr(
        "site_id", "1 AS files", "size_bytes AS resource_bytes"
    )
    mails = tables["site_message"].selectExpr("site_id", "1 AS mails")
    metrics = union_by_name([members, files, mails])
    return metrics.groupBy("site_id").agg(
        *(F.sum(name).alias(name) for name in metrics.columns[1:])
    )


def stored_bytes(site_resource: DataFrame) -> DataFrame:
    return site_resource.groupBy("site_id").agg(
        F.sum("size_bytes").alias("resource_bytes")
    )


def compute_tool_flags(
    site_tool: DataFrame,
    families: Mapping[str, str] = TOOL_FAMILIES,
    exact: bool = False,
) -> DataFrame:
    """Return one boolean column per tool family for each `site_id` that has tools.

    A flag is true if any registration starts with the family's prefix, or equals it when `exact`
    is set.
    """
    registration = col("registration")
    matches = registration.eqNullSafe if exact else registration.startswith
    flags = [bool_or(matches(prefix)).alias(name) for name, prefix in families.items()]
    return site_tool.groupBy("site_id").agg(*flags)


def site_inventory(
    tables: Tables,
    site_types: Sequence[str] = PROJECT_TYPES,
    families: Mapping[str, str] = TOOL_FAMILIES,
    exact: bool = False,
) -> DataFrame:
    """Return one row per site with its mail alias, size metrics and a flag per tool family.

    Each table is aggregated to one row per site before the join, so large sites cause no join skew.
    """
    aliases = (
        tables["site_alias"]
        .groupBy("site_id")
        .agg(F.min("mail_alias").alias("site_alias"))
    )
    sites = sites_of_type(tables["site"], site_types)
    return (
        join_totals(sites, compute_site_footprints(tables), "site_id")
        .join(aliases, "site_id", "left")
        .join(
            compute_tool_flags(tables["site_tool"], families, exact), "site_id", "left"
        )
        .fillna(False, list(families))
        .select(
            "title",
            "site_id",
            "site_type",
            "site_alias",
            col("member_rows").alias("member_count"),
            col("resource_bytes").alias("resource_size"),
            col("mails").alias("emailmessage_count"),
            *families,
        )
    )


def flag_coverage(
    site_tool: DataFrame,
    inventory: DataFrame,
    families: Mapping[str, str] = TOOL_FAMILIES,
) -> DataFrame:
    """Report which `registration` values each tool flag matches across the `inventory` sites.

    `sites` counts the sites with the registration, and `flagged_sites` those with the flag set. A
    `flag` that matches nothing has a null registration, and a registration that matches no flag
    has a null flag. Either case suggests that a prefix is wrong for this platform.
    """
    tools = site_tool.select("site_id", "registration").dropna().distinct()
    inventory_tools = skew_join(
        tools, inventory.select("site_id"), "site_id", "left_semi"
    )
    flag_exprs = [
        when(col("registration").startswith(s), name) for name, s in families.items()
    ]
    coverage = inventory_tools.groupBy("registration").agg(count("*").alias("sites"))
    coverage = coverage.withColumn(
        "flag", explode_outer(array_compact(array(*flag_exprs)))
    )
    totals = inventory.agg(*(count_if(name).alias(name) for name in families))
    flag_counts = materialize(
        totals.unpivot([], list(families), "flag", "flagged_sites")
    )
    unmatched_flags = flag_counts.where("flagged_sites = 0").withColumn("sites", lit(0))
    return union_by_name([coverage.join(flag_counts, "flag", "left"), unmatched_flags])


def rollup_footprints(tables: Tables) -> DataFrame:
    """Roll up sites, members, bytes and mail by type and published state, by type, and overall."""
    measures = ["sites", "member_rows", "resource_bytes", "messages"]
    sums = [expr(f"coalesce(sum({name}), 0) AS {name}") for name in measures]
    sites = tables["site"].join(compute_site_footprints(tables), "site_id", "left")
    sites = sites.selectExpr("*", "1 AS sites", "mails AS messages")
    finest_grain = sites.groupBy("site_type", "published").agg(*sums)
    return union_with_label(
        "grain",
        type_published=finest_grain,
        type=finest_grain.groupBy("site_type").agg(*sums),
        total=finest_grain.agg(*sums),
    )


def largest_sites(tables: Tables, top_n: int = 20) -> DataFrame:
    """Return the `top_n` sites of each type by stored bytes, with their share of the type's total.

    Spark applies the rank limit before the shuffle, so no task receives all sites of a type.
    """
    sizes = stored_bytes(tables["site_resource"]).where("resource_bytes > 0")
    sites = _get_typed_sites(tables).join(sizes, "site_id")
    size_window = Window.partitionBy("site_type").orderBy(
        desc("resource_bytes"), "site_id"
    )
    ranked = sites.withColumn("size_rank", row_number().over(size_window))
    totals = sites.groupBy("site_type").agg(F.sum("resource_bytes").alias("type_bytes"))
    return (
        ranked.where(col("size_rank") <= top_n)
        .join(totals, "site_type")
        .selectExpr(
            "site_type",
            "size_rank",
            "site_id",
            "resource_bytes",
            "resource_bytes / type_bytes AS share_of_type",
        )
    )


def tool_adoption(tables: Tables) -> DataFrame:
    """Count the sites of each type that use each tool, and those where it is the only tool."""
    sites = _get_typed_sites(tables)
    tools = tables["site_tool"]
    placements = tools.groupBy("site_id", "registration").agg(
        count("*").alias("placements")
    )
    tool_counts = tools.groupBy("site_id").agg(count("*").alias("tools"))
    site_counts = sites.groupBy("site_type").agg(count("*").alias("sites_of_type"))
    return (
        skew_join(placements.dropna(), sites.join(tool_counts, "site_id"), "site_id")
        .groupBy("site_type", "registration")
        .agg(
            F.sum("placements").alias("placements"),
            count("*").alias("sites"),
            count_if(col("tools") == 1).alias("sole_tool_sites"),
        )
        .join(site_counts, "site_type")
        .withColumn("site_share", col("sites") / col("sites_of_type"))
        .drop("sites_of_type")
    )


def assign_mail_aliases(tables: Tables) -> DataFrame:
    """Return each existing site's lowercased mail aliases with a `keeps_alias` flag.

    An address can migrate to only one group. If several `sites` share it, it is assigned to the one
    with the most archived mail, with ties broken by the smallest site id.
    """
    alias = ascii_lower(col("mail_alias")).alias("mail_alias")
    aliases = (
        tables["site_alias"]
        .where("mail_alias != ''")
        .select(alias, "site_id")
        .distinct()
    )
    aliases = skew_join(aliases, tables["site"], "site_id", "left_semi")
    mail_counts = count_by(["site_id"], mails=tables["site_message"])
    aliases = materialize(skew_join(aliases, mail_counts, "site_id", "left").fillna(0))
    owner = F.min(struct(-col("mails"), "site_id"))["site_id"]
    owners = aliases.groupBy("mail_alias").agg(
        count("*").alias("sites"), owner.alias("keeper")
    )
    return skew_join(aliases, owners, "mail_alias").selectExpr(
        "mail_alias", "site_id", "mails", "sites", "site_id = keeper AS keeps_alias"
    )


def _get_typed_sites(tables: Tables) -> DataFrame:
    return tables["site"].select("site_id", "site_type").dropna()
