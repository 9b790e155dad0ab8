"""Account graphs built from shared devices and referrals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if

from cartwright.operators.components import connected_components
from cartwright.operators.joins import salted_lookup
from cartwright.operators.trees import trace_to_roots
from cartwright.sources.scratch import materialize
from cartwright.sources.tables import read_table


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into the connected components of the shared-device graph.

    The cluster id is its lowest user id. Each account on a device is linked only to the device's
    owner, defined as its lowest user id, so even a public terminal adds just one edge per account.
    """
    app_log = read_table(spark, data_dir, "app_log").filter(col("user_id").isNotNull())
    user_devices = materialize(app_log.select("user_id", "device_id").distinct())
    device_owners = user_devices.groupBy("device_id").agg(
        F.min("user_id").alias("owner_id")
    )
    edges = salted_lookup(user_devices, device_owners, "device_id")

    components = connected_components(
        edges.select("user_id", "owner_id").toDF("a", "b")
    )
    users = materialize(
        edges.groupBy("user_id")
        .agg(count_if(col("owner_id") == col("user_id")).alias("n_owned"))
        .join(components.withColumnRenamed("node", "user_id"), "user_id", "left")
        .withColumn("component", coalesce("component", "user_id"))
    )
    clusters = users.groupBy("component").agg(
        F.min("user_id").alias("cluster_id"),
        count("*").alias("n_users"),
        F.sum("n_owned").alias("n_devices"),
    )
    return salted_lookup(users, clusters, "component").select(
        "user_id", "cluster_id", "n_users", "n_devices"
    )


def referral_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each account to the root of its referral chain and count its descendants.

    Accounts whose chain leads into a cycle are ``circular``, which suggests referral bonus abuse.
    """
    referrals = read_table(spark, data_dir, "shoppers").select("user_id", "referrer_id")
    chains = trace_to_roots(referrals.toDF("node", "parent"))
    return chains.withColumnsRenamed({"node": "user_id", "root": "root_id"})
