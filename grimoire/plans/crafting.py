"""What a recipe takes in the end, when the materials that can be crafted are crafted too."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grimoire.plans import recipes
from grimoire.session import work_dir


def _total(needs: DataFrame) -> DataFrame:
    """Quantities added up per recipe and material; one unknown quantity makes the total unknown."""
    known = F.count("quantity") == F.count("*")
    return needs.groupBy("recipe_id", "material_id").agg(F.when(known, F.sum("quantity")).alias("quantity"))


def _on_a_circle(steps: DataFrame) -> DataFrame:
    """Items that are, at any depth, a material of themselves."""
    edges = steps.join(steps.select(F.col("item").alias("material_id")).distinct(), "material_id", "left_semi")
    edges = edges.select("item", "material_id").distinct().checkpoint()
    onward = edges.select(F.col("item").alias("material_id"), F.col("material_id").alias("next"))
    reached = new = edges
    while not new.isEmpty():
        further = new.join(onward, "material_id").select("item", F.col("next").alias("material_id")).distinct()
        new = further.join(reached, ["item", "material_id"], "left_anti").checkpoint()
        reached = reached.union(new)
    return reached.where("item = material_id").select("item")


def raw_materials(results: DataFrame, materials: DataFrame) -> DataFrame:
    """Raw materials of one use of each recipe.

    ``results`` has recipe_id, result_item_id and result_quantity, ``materials`` recipe_id, id and quantity. An item is
    crafted by the lowest recipe that makes it and lists materials. One that needs itself counts as raw, so every
    chain of recipes ends. Each pass replaces one level of crafted materials and adds up equal ones, so the number of
    ways to an item never multiplies the rows.
    """
    work_dir(results.sparkSession)  # names the folder for checkpoints
    needs = _total(materials.where("id is not null").select("recipe_id", F.col("id").alias("material_id"), F.col("quantity").cast("double")))
    needs = needs.checkpoint()
    made = results.where("result_item_id is not null").join(needs.select("recipe_id").distinct(), "recipe_id")
    made = made.groupBy(F.col("result_item_id").alias("item")).agg(F.min_by(F.struct("recipe_id", "result_quantity"), "recipe_id").alias("by"))
    pieces = F.coalesce(F.nullif("by.result_quantity", F.lit(0)), F.lit(1))
    steps = made.select("item", "by.recipe_id", pieces.alias("pieces")).join(needs, "recipe_id")
    steps = steps.select("item", "material_id", (F.col("quantity") / F.col("pieces")).alias("each")).checkpoint()
    steps = steps.join(_on_a_circle(steps), "item", "left_anti").checkpoint()
    crafted = steps.select(F.col("item").alias("material_id")).distinct()
    parts = steps.select(F.col("item").alias("material_id"), F.col("material_id").alias("part"), "each")

    raw, open_needs = needs.join(crafted, "material_id", "left_anti"), needs
    while True:
        open_needs = _total(open_needs.join(parts, "material_id").select(
            "recipe_id", F.col("part").alias("material_id"), (F.col("quantity") * F.col("each")).alias("quantity")
        )).checkpoint()
        if open_needs.isEmpty():
            break
        raw = raw.unionByName(open_needs.join(crafted, "material_id", "left_anti"))
    own = results.groupBy("recipe_id").agg(F.min("result_item_id").alias("result_item_id"))
    return _total(raw).join(own, "recipe_id", "left").select("recipe_id", "material_id", "result_item_id", "quantity")


def crafting_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw materials that each recipe needs in total, at any depth; the latest page of a recipe counts."""
    docs = recipes.recipe_docs(spark, data_dir).where("recipe_id is not null")
    page = F.struct(*[c for c in docs.columns if c != "recipe_id"])
    latest = docs.groupBy("recipe_id").agg(F.max_by(page, F.struct("fetched_at", "fetch_id")).alias("page")).select("recipe_id", "page.*")
    return raw_materials(recipes.results_rows(latest), recipes.materials_rows(latest))
