"""Group barcodes that identify the same product into families."""

from pyspark.sql import DataFrame

from shelfledger.functions import named
from shelfledger.functions.barcodes import clean_float_barcode
from shelfledger.operators.graphs import find_connected_components
from shelfledger.operators.skew import with_group_aggregates
from shelfledger.settings import IN_STORE_BARCODE
from shelfledger.storage.scratch import materialize, staging


def barcode_families(product_lines: DataFrame) -> DataFrame:
    """Map each barcode in the archives' product lines to the smallest barcode in its family.

    A family is a connected component of barcodes, linked when a chain lists them under the same
    product id. Each barcode gets an edge only to its product id's smallest barcode, so the edge
    count is linear rather than quadratic in the number of barcodes per id.
    """
    product_key = ["folder", "product_id"]
    with staging(product_lines.sparkSession) as stage:
        barcodes = stage(
            product_lines.select(
                *product_key, clean_float_barcode("barcode").alias("barcode")
            )
            .filter(f"product_id IS NOT NULL AND barcode != '{IN_STORE_BARCODE}'")
            .distinct()
        )
        edges = with_group_aggregates(
            barcodes, product_key, ["barcode"], smallest="min(barcode)"
        )
        roots = find_connected_components(
            edges.selectExpr("barcode AS a", "smallest AS b"), stage
        )
        members = materialize(
            barcodes.selectExpr("barcode", "barcode AS family")
            .union(roots)
            .groupBy("barcode")
            .agg(*named(family="min(family)"))
        )
    return with_group_aggregates(
        members, ["family"], ["barcode"], family_size="count(*)"
    )
