"""Group accounts by shared billing name and by ownership hierarchy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold.functions import SEQ, col, id_key, money_sum, text_key
from billfold.operators.coercion import ColumnType, read_as
from billfold.operators.columns import union_by_name
from billfold.operators.graphs import connected_components, resolve_hierarchy
from billfold.operators.joins import join_lookup
from billfold.publishers import DOGWOOD, PUBLISHERS, Publisher
from billfold.sources.inputs import Inputs
from billfold.storage.scratch import materialize


def advertiser_identity_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster accounts across publishers into connected components linked by advertiser name.

    ``cluster_id`` is the cluster's minimum ``publisher:account``. Sharing an account number
    across publishers does not link two accounts.
    """
    inputs = Inputs(spark, input_dir)
    publishers = [publisher for publisher in PUBLISHERS.values() if publisher.account]
    account_names = union_by_name(
        _extract_account_names(inputs, publisher) for publisher in publishers
    ).distinct()
    node = F.concat_ws(":", "publisher", "account")
    account_names = materialize(
        account_names.filter(col("account").isNotNull()).withColumn("node", node)
    )

    # Link each account to the minimum account for each of its names to keep the edge count linear.
    min_nodes = (
        account_names.groupBy("name")
        .agg(F.min("node").alias("b"), F.count("name").alias("accounts"))
        .filter(col("accounts") > 1)
    )
    edges = join_lookup(account_names, min_nodes, ["name"], "inner").select(
        col("node").alias("a"), "b"
    )
    accounts = (
        account_names.groupBy("node", "publisher", "account")
        .agg(F.count("name").alias("name_count"))
        .join(connected_components(edges), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    accounts = materialize(accounts, "accounts")
    clusters = accounts.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return join_lookup(accounts, clusters, ["component"]).select(
        "publisher", "account", "cluster_id", "cluster_size", "name_count"
    )


def ultimate_parent_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve each Dogwood account to its root account and sum revenue per hierarchy.

    An account's parent is the last one that it was billed under. If ownership forms a cycle,
    the cycle's lowest account number is the root and every account in the cycle has depth 0.
    """
    lines = Inputs(spark, input_dir).raw(DOGWOOD.feed)
    child, parent = (
        read_as(lines, name, ColumnType.WHOLE)
        for name in ("child_acct_no", "parent_acct_no")
    )
    account_refs = lines.select(
        F.posexplode(F.array(child, parent)).alias("role", "node"),
        parent.alias("parent"),
        read_as(lines, DOGWOOD.amount, ColumnType.MONEY).alias("amount"),
        SEQ,
    )
    is_child = col("role") == 0
    last_parent = F.max_by(
        "parent", F.when(is_child & col("parent").isNotNull(), col(SEQ))
    )
    accounts = account_refs.filter(col("node").isNotNull()).groupBy("node")
    accounts = accounts.agg(
        F.coalesce(last_parent, "node").alias("parent"),
        money_sum("amount", is_child).alias("own_revenue"),
    )
    accounts = materialize(accounts, "accounts")

    hierarchy = materialize(
        accounts.join(resolve_hierarchy(accounts.drop("own_revenue")), "node")
    )
    root_totals = hierarchy.groupBy("top").agg(
        F.count("*").alias("family_size"),
        money_sum("own_revenue").alias("family_revenue"),
    )
    return join_lookup(hierarchy, root_totals, ["top"]).select(
        col("node").alias("account_no"),
        col("top").alias("top_account_no"),
        col("depth").cast("int"),
        "own_revenue",
        "family_size",
        "family_revenue",
    )


def _extract_account_names(inputs: Inputs, publisher: Publisher) -> DataFrame:
    lines = inputs.raw(publisher.feed)
    if publisher.account in publisher.feed.numeric_kinds:
        account = read_as(lines, publisher.account, ColumnType.WHOLE).cast("string")
    else:
        account = id_key(publisher.account)
    return lines.select(
        F.lit(publisher.name).alias("publisher"),
        account.alias("account"),
        text_key(publisher.advertiser).alias("name"),
    )
