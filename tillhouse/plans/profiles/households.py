"""Identity resolution: group devices and accounts linked directly or transitively by logins into households."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import skew_aware_join
from tillhouse.session import materialize
from tillhouse.sources.tables import read_table


def resolve_households(pages: DataFrame, most_users: int = 10) -> DataFrame:
    """Return each linked device and user with its group id (the smallest user id) and the group's user and device counts.

    Devices with more than ``most_users`` users are treated as public and excluded. Connected components are computed
    only over users who share a device; each device is then assigned to the group of its smallest user id.
    """
    links = materialize(
        pages.filter("common.uid <> ''").select("mid", "common.uid").distinct(), "links"
    )
    devices = links.groupBy("mid").agg(
        F.min("uid").alias("owner"), F.count("*").alias("users")
    )
    private_links = materialize(
        skew_aware_join(links, devices.filter(F.col("users") <= most_users), ["mid"]),
        "private",
    )
    components = connected_components(private_links.select("uid", "owner"))

    user_nodes = private_links.selectExpr(
        "'user' AS node_kind", "uid AS node_id", "uid AS node"
    ).distinct()
    device_nodes = private_links.filter("uid = owner").selectExpr(
        "'device' AS node_kind", "mid AS node_id", "owner AS node"
    )
    nodes = user_nodes.union(device_nodes).join(components, "node", "left")
    members = materialize(
        nodes.selectExpr("node_kind", "node_id", "coalesce(root, node) AS group_id"),
        "members",
    )
    group_sizes = members.groupBy("group_id").agg(
        *[
            F.expr(f"count_if(node_kind = '{kind}') AS {kind}_count")
            for kind in ("user", "device")
        ]
    )
    return skew_aware_join(members, group_sizes, ["group_id"]).select(
        *members.columns, "user_count", "device_count"
    )


def identity_groups(
    spark: SparkSession, data_dir: str, most_users: int = 10
) -> DataFrame:
    """Group devices and accounts by the logins that link them."""
    return resolve_households(read_table(spark, data_dir, "page_log"), most_users)
