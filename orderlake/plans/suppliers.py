"""Entity resolution for supplier master data: find misspelled names and suppliers with multiple IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.numbers import sum_money
from orderlake.functions.shapes import alias_columns
from orderlake.operators.checkpoints import settle
from orderlake.operators.cleaning import drop_null_rows
from orderlake.operators.components import connected_components
from orderlake.operators.joins import join_on, union_all
from orderlake.operators.similarity import near_duplicates
from orderlake.plans.silver import standardize_orders
from orderlake.rules import STANDARD_RULES, Rulebook


def supplier_alias_candidates(
    bronze: DataFrame, rules: Rulebook = STANDARD_RULES
) -> DataFrame:
    """Return all pairs of cleaned supplier names within a case-insensitive edit distance of 2, with raw row counts.

    The less frequent name in a pair is usually a misspelling of the other and should be added to the alias table.
    """
    name_counts = (
        standardize_orders(bronze.groupBy("supplier_name").count(), rules)
        .groupBy("supplier_name")
        .agg(F.sum("count").alias("rows"))
        .filter(F.col("supplier_name") != "")
        .withColumn("lowered", F.lower("supplier_name"))
    )
    return near_duplicates(name_counts, "lowered").select(
        F.col("a.supplier_name").alias("name_a"),
        F.col("b.supplier_name").alias("name_b"),
        "edit_distance",
        F.col("a.rows").alias("rows_a"),
        F.col("b.rows").alias("rows_b"),
    )


def supplier_identity_groups(sightings: DataFrame, fact: DataFrame) -> DataFrame:
    """Group supplier IDs that share a name, directly or transitively through renames, and sum each group's spend.

    ``sightings`` holds pairs of supplier ID and cleaned name. Names are compared on letters and digits only. Each ID
    is linked only to the smallest ID with the same name, so a name shared by n IDs produces n edges instead of n^2.
    """
    name_key = F.regexp_replace(F.lower("supplier_name"), r"[^\p{L}\p{Nd}]+", "").alias(
        "name_key"
    )
    sightings = settle(
        drop_null_rows(sightings, "supplier_id")
        .select("supplier_id", name_key)
        .distinct()
    )
    named_suppliers = sightings.filter(F.col("name_key") != "")
    min_ids = named_suppliers.groupBy("name_key").agg(
        F.min("supplier_id").alias("anchor_id")
    )
    components = connected_components(
        join_on(named_suppliers, min_ids, ["name_key"]), "supplier_id", "anchor_id"
    )

    costs = drop_null_rows(fact, "supplier_id").select(
        "supplier_id", "procurement_cost"
    )
    members = settle(
        union_all([sightings.select("supplier_id"), costs])
        .groupBy("supplier_id")
        .agg(sum_money("procurement_cost").alias("spend"))
        .join(components, F.col("supplier_id") == F.col("node"), "left")
        .select(
            "supplier_id", F.coalesce("root", "supplier_id").alias("group_id"), "spend"
        )
    )
    groups = members.groupBy("group_id").agg(
        *alias_columns({"group_size": F.count("*"), "group_spend": sum_money("spend")})
    )
    return join_on(members.drop("spend"), groups, ["group_id"])
