"""SKU lineage: product families that span several SKUs, and SKU replacement chains."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.combine import look_up
from shelfwise.operators.dedup import descending_key
from shelfwise.operators.graph import connected_components, follow_links
from shelfwise.sources.scratch import Scratch


def replacement_chains(inventory: DataFrame, scratch: Scratch) -> DataFrame:
    """Resolve each SKU to its final replacement and the number of hops to reach it.

    A SKU's successor comes from its latest phase-out record, with ties broken by the lowest SKU.
    If the chain leads into a cycle, ``in_loop`` is set and the final SKU and hop count are null.
    """
    successor = F.when(
        F.col("phase_in_out_type") == "OUT", F.col("phase_in_out_retailer_sku")
    )
    sort_key = F.when(
        F.isnotnull("target"), F.struct(descending_key("file_id"), "target")
    )
    skus = scratch.keep(
        inventory.filter(F.isnotnull("retailer_sku"))
        .groupBy(F.col("retailer_sku").alias("node"), successor.alias("target"))
        .agg(F.max("file_id").alias("file_id"))
        .groupBy("node")
        .agg(F.min(sort_key)["target"].alias("target"))
    )
    replaced_skus = follow_links(skus.filter(F.isnotnull("target")), scratch)
    current_skus = skus.filter(F.isnull("target")).selectExpr(
        "node", "node AS target", "0L AS hops", "true AS ends"
    )
    terminates = F.col("ends")
    return replaced_skus.unionByName(current_skus).select(
        F.col("node").alias("retailer_sku"),
        F.when(terminates, F.col("target")).alias("final_sku"),
        F.when(terminates, F.col("hops").cast("int")).alias("hop_count"),
        (~terminates).alias("in_loop"),
    )


def product_families(inventory: DataFrame, scratch: Scratch) -> DataFrame:
    """Group SKUs that are connected through shared barcodes or merchandise families.

    A family is identified by its lowest SKU. SKUs that share a code are linked only to the lowest
    SKU with that code, so a widely shared code adds one edge per SKU rather than one per pair.
    """
    barcode = F.concat(F.lit("barcode "), F.nullif("upc", F.lit("")))
    family_code = F.concat(F.lit("family "), F.col("mds_fam_id").cast("string"))
    codes = scratch.keep(
        inventory.filter(F.isnotnull("retailer_sku"))
        .select(F.col("retailer_sku").alias("node"), "upc", "mds_fam_id")
        .distinct()
        .select("node", F.explode(F.array(barcode, family_code)).alias("code"))
    )
    min_sku_per_code = codes.groupBy("code").agg(F.min("node").alias("other"))
    roots = connected_components(
        look_up(codes, min_sku_per_code, ["code"], "inner"), scratch
    )
    members = (
        codes.select("node")
        .distinct()
        .join(roots, "node", "left")
        .select("node", F.coalesce("root", "node").alias("root"))
    )
    return look_up(members, roots.groupBy("root").count(), ["root"]).select(
        F.col("node").alias("retailer_sku"),
        F.col("root").alias("family_sku"),
        (F.coalesce("count", F.lit(0)) + 1).alias("family_size"),
    )
