"""Vendor master checks. Split or merged records distort reports and hide duplicate invoices."""

from fractions import Fraction

from pyspark.sql import DataFrame

from duebook.functions.expressions import derive, null_safe_flag, aliased_columns
from duebook.functions.text import match_key
from duebook.operators.components import linked_components
from duebook.operators.grouping import SkewAwareGrouping
from duebook.operators.trigram_similarity import find_similar_pairs
from duebook.sizing import shuffle_partitions
from duebook.sources.scratch import materialize, reusable

NAME_SIMILARITY = Fraction(7, 10)

_NAMESAKES_PER_BATCH = 200


def vendor_master_audit(invoices: DataFrame, vendors: DataFrame) -> DataFrame:
    """Find invoiced vendors that are unknown or inactive, have multiple names or share a name."""
    name_counts = reusable(
        invoices.where("vendor_num IS NOT NULL")
        .groupBy("vendor_num", "vendor_name")
        .agg(*aliased_columns(invoices="count(*)"))
    )
    aggregations = aliased_columns(
        invoice_count="sum(invoices)",
        name_count="count(vendor_name)",
        shares_name="bool_or(vendor_name IS NOT NULL AND numbers_with_name > 1)",
    )
    invoiced_vendors = (
        SkewAwareGrouping.measure(name_counts, "vendor_name")
        .with_aggregates(name_counts, numbers_with_name="count(*)")
        .groupBy("vendor_num")
        .agg(*aggregations)
    )
    vendor_master = vendors.selectExpr(
        "vendor_num", "struct(vendor_name, is_active) AS record"
    )
    return (
        invoiced_vendors.join(vendor_master, "vendor_num", "left")
        .selectExpr(
            "vendor_num",
            "record.vendor_name AS master_name",
            "invoice_count",
            "name_count",
            "shares_name",
            "record IS NOT NULL AS in_master",
            f"{null_safe_flag('NOT record.is_active')} AS is_closed",
        )
        .where("name_count > 1 OR shares_name OR NOT in_master OR is_closed")
    )


def duplicate_vendor_clusters(vendors: DataFrame) -> DataFrame:
    """Assign each vendor to a cluster of records connected by shared tax IDs or bank accounts."""
    identifiers = ", ".join(
        f"struct('{column}' AS kind, {match_key(column)} AS value)"
        for column in ("tax_id", "bank_account")
    )
    links = vendors.selectExpr(
        "vendor_num AS node", f"explode(array({identifiers})) AS link"
    )
    clusters = linked_components(links.where("link.value IS NOT NULL"))
    return vendors.join(
        clusters, vendors.vendor_num == clusters.node, "left"
    ).selectExpr(
        "vendor_num",
        "coalesce(component, vendor_num) AS cluster_id",
        "coalesce(size, 1) AS cluster_size",
    )


def similar_vendor_names(
    vendors: DataFrame, threshold: Fraction = NAME_SIMILARITY
) -> DataFrame:
    """Find all vendor pairs whose names match by trigram similarity, ignoring case and punctuation.

    Each distinct normalized name is compared once, however many records share it. Those records
    are salted into batches so that the pairs for a very common name are spread across many tasks.
    """
    vendor_names = vendors.select(
        "vendor_num", *aliased_columns(name=match_key("vendor_name"))
    )
    vendor_names = vendor_names.where("length(name) >= 3")
    salt = f"pmod(xxhash64(vendor_num), 1 + namesakes div {_NAMESAKES_PER_BATCH})"
    batches = materialize(
        SkewAwareGrouping.measure(vendor_names, "name")
        .with_aggregates(vendor_names, namesakes="count(*)")
        .groupBy("name", *aliased_columns(batch=salt))
        .agg(*aliased_columns(vendors="collect_list(vendor_num)"))
        .drop("batch")
    )
    name_counts = batches.groupBy("name").agg(
        *aliased_columns(records="sum(size(vendors))")
    )
    exact_matches = name_counts.where("records > 1").selectExpr("name", "name", "1D")
    return (
        find_similar_pairs(name_counts.select("name"), threshold)
        .union(exact_matches)
        .join(batches.toDF("name_a", "ones"), "name_a")
        .join(batches.toDF("name_b", "others"), "name_b")
        .repartition(shuffle_partitions(vendors.sparkSession))
        .transform(derive, one="explode(ones)")
        .transform(derive, other="explode(others)")
        .where("name_a != name_b OR one < other")
        .select(
            *aliased_columns(
                vendor_a="least(one, other)", vendor_b="greatest(one, other)"
            ),
            "similarity",
        )
    )
