"""Identity resolution: find customer ids that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayer.operators.graph import connected_components
from assayer.operators.skew import salted_join
from assayer.sources.scratch import ScratchDirectory
from assayer.standards.entities import EMAIL_PATTERN

MIN_PHONE_DIGITS = 7


def identity_clusters(customers: DataFrame) -> DataFrame:
    """Cluster silver customers that are transitively linked by a shared email or phone number.

    Returns ``(customer_id, cluster_id, cluster_size)`` for every customer, where ``cluster_id``
    is the cluster's smallest id. Customers sharing a contact are linked to the smallest id among
    them rather than pairwise, so a placeholder address produces only one edge per customer.
    """
    email = F.lower("email")
    phone_digits = F.regexp_replace(F.col("phone").cast("string"), "[^0-9]", "")
    valid_contacts = F.array(
        F.when(email.rlike(EMAIL_PATTERN), email),
        F.when(F.length(phone_digits) >= MIN_PHONE_DIGITS, phone_digits),
    )
    customer_contacts = ScratchDirectory(
        customers.sparkSession, "contacts"
    ).keep_counted(customers.select("customer_id", valid_contacts.alias("contacts")))
    contacts = customer_contacts.rows.selectExpr(
        "customer_id AS a", "explode(contacts) AS contact"
    ).filter("contact IS NOT NULL")
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(F.min("a").alias("b"), F.count("*").alias("sharers"))
        .filter("sharers > 1")
    )
    edges = salted_join(
        contacts, shared_contacts, "contact", size=customer_contacts.size
    )
    clusters = connected_components(edges).withColumnRenamed("node", "customer_id")
    return customer_contacts.rows.join(clusters, "customer_id", "left").selectExpr(
        "customer_id",
        "coalesce(component, customer_id) AS cluster_id",
        "coalesce(component_size, 1) AS cluster_size",
    )
