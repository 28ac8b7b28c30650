"""Learned models: resale price and warranty claim rate.

Both use Spark ML tree ensembles (gradient-boosted trees for prices, a
random forest for claim rates), trained and scored on the executors.  Rows are split by SKU with a seeded hash, so about a fifth of the
SKUs are held out entirely and the split does not depend on partitioning.
Each function returns one row per example with its split and prediction;
:func:`evaluate_resale` and :func:`evaluate_claim_rate` compare the held-out
error with the simple baseline the model has to beat.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopstock.functions.stats import exact_median
from loopstock.session import cache_for_reuse


def split_by_key(df: DataFrame, key: str, test_fraction: float = 0.2, seed: int = 7) -> DataFrame:
    """Add ``split`` (train or test) from a seeded hash of ``key``."""
    u = (F.xxhash64(F.col(key), F.lit(int(seed))).bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(
        float(1 << 53)
    )
    return df.withColumn("split", F.when(u < F.lit(test_fraction), F.lit("test")).otherwise(F.lit("train")))


def _bins(examples: DataFrame, cats: list[str]) -> int:
    """Bins for tree splits: one for each value of the widest category, and one for unseen values."""
    widest = examples.agg(*[F.count_distinct(c) for c in cats]).first()
    return max(64, *[n + 2 for n in widest])


def _indexers(cols: list[str]) -> list[StringIndexer]:
    return [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in cols]


def resale_examples(priced: DataFrame, products: DataFrame) -> DataFrame:
    """Priced matches with scrape time and list price, with product and age features."""
    rows = priced.filter(F.col("scraped_at").isNotNull()).join(
        products.select("sku", "brand", "category", "model", "list_price", "launched_on").filter(
            F.col("list_price").isNotNull() & (F.col("list_price") > 0)
        ),
        "sku",
    )
    return rows.select(
        "listing_key",
        "sku",
        "price_amount",
        "condition_grade",
        "brand",
        "category",
        F.col("list_price").cast("double").alias("list_price_d"),
        (F.datediff(F.to_date("scraped_at"), F.col("launched_on")) / F.lit(365.25)).alias("age_years"),
        F.month("scraped_at").alias("scrape_month"),
        F.log(F.col("price_amount").cast("double") / F.col("list_price").cast("double")).alias("log_ratio"),
    )


def resale_price_model(
    priced: DataFrame, products: DataFrame, seed: int = 7, max_iter: int = 15, step_size: float = 0.3
) -> DataFrame:
    """Predict each listing's asking price from its product, condition grade and age.

    The model learns ln(price / list price) with gradient-boosted trees over
    grade, category, brand, log list price and age; the prediction is list
    price times the exponentiated score, so it is always positive.
    """
    examples = split_by_key(resale_examples(priced, products), "sku", seed=seed).withColumn(
        "log_list", F.log("list_price_d")
    )
    # Every step of the training reads the examples.
    examples = cache_for_reuse(examples)
    cats = ["condition_grade", "category", "brand"]
    assembler = VectorAssembler(
        inputCols=[f"{c}_idx" for c in cats] + ["log_list", "age_years"], outputCol="features"
    )
    gbt = GBTRegressor(
        featuresCol="features",
        labelCol="log_ratio",
        maxDepth=5,
        maxIter=max_iter,
        stepSize=step_size,
        maxBins=_bins(examples, cats),
        seed=seed,
    )
    model = Pipeline(stages=_indexers(cats) + [assembler, gbt]).fit(examples.filter(F.col("split") == "train"))
    scored = model.transform(examples)
    return scored.select(
        "listing_key",
        "sku",
        "split",
        "price_amount",
        (F.col("list_price_d") * F.exp("prediction")).alias("predicted_price"),
    )


def evaluate_resale(predictions: DataFrame, priced: DataFrame, products: DataFrame) -> DataFrame:
    """Held-out median absolute percentage error of the model and of the grade-median baseline.

    The baseline predicts list price times the training median of
    price / list price for the same condition grade.
    """
    ex = resale_examples(priced, products).select("listing_key", "condition_grade", "list_price_d", "log_ratio")
    rows = predictions.join(ex, "listing_key")
    ratio = rows.filter(F.col("split") == "train").groupBy("condition_grade").agg(
        exact_median(F.exp("log_ratio")).alias("grade_ratio")
    )
    test = rows.filter(F.col("split") == "test").join(ratio, "condition_grade", "left")
    price = F.col("price_amount").cast("double")
    return test.agg(
        F.count(F.lit(1)).alias("test_rows"),
        exact_median(F.abs(F.col("predicted_price") - price) / price).alias("model_mape"),
        exact_median(F.abs(F.col("list_price_d") * F.col("grade_ratio") - price) / price).alias("baseline_mape"),
    )


def claim_rate_examples(
    products: DataFrame, bom: DataFrame, components: DataFrame, warranty: DataFrame
) -> DataFrame:
    """Catalogue SKUs sold at least once, with product and bill-of-materials features."""
    rows = bom.select("sku", "component_id", "quantity", "unit_cost", "reusable").distinct()
    kinds = rows.join(components.select("component_id", "kind", "hazardous", "weight_g"), "component_id", "left")
    line_cost = F.col("quantity") * F.col("unit_cost")
    per_sku = kinds.groupBy("sku").agg(
        F.count(F.lit(1)).alias("n_components"),
        F.sum("quantity").alias("n_parts"),
        F.sum(line_cost).cast("double").alias("bom_cost"),
        F.sum(F.when(F.col("reusable") == F.lit(True), line_cost)).cast("double").alias("reusable_cost"),
        F.sum(F.when(F.col("hazardous"), F.col("quantity")).otherwise(0)).alias("hazardous_parts"),
        F.sum(F.col("weight_g") * F.col("quantity")).alias("weight_g"),
    )
    # Parts per component kind, one column per kind (the kinds are a small fixed list).
    kind_list = sorted(r["kind"] for r in components.select("kind").distinct().collect() if r["kind"])
    per_kind = (
        kinds.filter(F.col("kind").isNotNull())
        .groupBy("sku")
        .pivot("kind", kind_list)
        .agg(F.sum("quantity"))
        .fillna(0)
    )
    kind_cols = [c for c in per_kind.columns if c != "sku"]
    per_kind = per_kind.select("sku", *[F.col(f"`{c}`").alias(f"kind_{i}") for i, c in enumerate(kind_cols)])
    base = products.filter(F.col("units_sold") > 0).select(
        "sku",
        "brand",
        "category",
        F.col("list_price").cast("double").alias("list_price_d"),
        F.year("launched_on").alias("launch_year"),
    )
    return (
        base.join(warranty.select("sku", "claim_rate"), "sku")
        .join(per_sku, "sku", "left")
        .join(per_kind, "sku", "left")
        .fillna(0, subset=["n_components", "n_parts", "hazardous_parts"] + [f"kind_{i}" for i in range(len(kind_cols))])
    )


def claim_rate_model(
    products: DataFrame,
    bom: DataFrame,
    components: DataFrame,
    warranty: DataFrame,
    seed: int = 7,
    num_trees: int = 60,
) -> DataFrame:
    """Predict each SKU's warranty claim rate from its category, brand, price and BOM.

    Claim rates are small and right-skewed, and most of their spread is
    count noise, so the forest learns ln(1 + claims per thousand units): the
    back-transformed prediction sits near the conditional median, which is
    what minimises absolute error.  Predictions are never negative.
    """
    examples = split_by_key(claim_rate_examples(products, bom, components, warranty), "sku", seed=seed)
    kind_cols = [c for c in examples.columns if c.startswith("kind_")]
    numeric = ["list_price_d", "launch_year", "n_components", "n_parts", "bom_cost", "reusable_cost",
               "hazardous_parts", "weight_g"] + kind_cols
    cats = ["category", "brand"]
    examples = examples.fillna(-1.0, subset=["list_price_d", "bom_cost", "reusable_cost", "weight_g"]).withColumn(
        "log_per_mille", F.log1p(F.col("claim_rate") * F.lit(1000.0))
    )
    assembler = VectorAssembler(inputCols=[f"{c}_idx" for c in cats] + numeric, outputCol="features")
    forest = RandomForestRegressor(
        featuresCol="features", labelCol="log_per_mille", numTrees=num_trees, maxDepth=6, maxBins=_bins(examples, cats), seed=seed
    )
    model = Pipeline(stages=_indexers(cats) + [assembler, forest]).fit(examples.filter(F.col("split") == "train"))
    return model.transform(examples).select(
        "sku",
        "split",
        "claim_rate",
        F.greatest(F.expm1(F.col("prediction")) / F.lit(1000.0), F.lit(0.0)).alias("predicted_rate"),
    )


def evaluate_claim_rate(predictions: DataFrame, products: DataFrame) -> DataFrame:
    """Held-out mean absolute error of the model and of the per-category training mean."""
    rows = predictions.join(products.select("sku", "category"), "sku")
    means = rows.filter(F.col("split") == "train").groupBy("category").agg(F.avg("claim_rate").alias("cat_mean"))
    test = rows.filter(F.col("split") == "test").join(means, "category", "left")
    return test.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.abs(F.col("predicted_rate") - F.col("claim_rate"))).alias("model_mae"),
        F.avg(F.abs(F.coalesce("cat_mean", F.lit(0.0)) - F.col("claim_rate"))).alias("baseline_mae"),
    )


#: Grades that a usable condition can state.
KNOWN_GRADES = ["new", "open_box", "refurbished", "used", "for_parts"]


def infer_missing_condition(
    priced: DataFrame, valid: DataFrame, products: DataFrame, seed: int = 7, trees: int = 40, depth: int = 10
) -> DataFrame:
    """Tell the condition grade of each priced match from its price, its product and the listing's other scrapes.

    A random forest learns from listings whose grade is known, four fifths of
    the SKUs.  ``split`` is ``predict`` where the grade is unknown, else
    ``train`` or ``test``.  It reads how far the price lies below the list price
    and below its first and highest price, the age and kind of the product, and
    never the condition text or a grade.  Without any known grade every listing
    counts as used.
    """
    seen = valid.groupBy("listing_key").agg(
        F.max("price_amount").alias("highest"), F.min_by("price_amount", "scraped_at").alias("first"), F.count(F.lit(1)).alias("scrapes")
    )
    catalogue = products.filter(F.col("list_price").isNotNull()).select("sku", "brand", "category", "list_price", "launched_on", "units_sold")
    rows = priced.filter(F.col("scraped_at").isNotNull()).join(catalogue, "sku").join(seen, "listing_key")

    def share(price: str, of: str) -> F.Column:
        """Logarithm of a price ratio, -10 where there is none."""
        ratio = F.when(F.col(of) > 0, F.col(price).cast("double") / F.col(of).cast("double"))
        return F.coalesce(F.log(ratio), F.lit(-10.0))

    numbers = {
        "to_list": share("price_amount", "list_price"),
        "to_highest": share("price_amount", "highest"),
        "first_to_list": share("first", "list_price"),
        "list_level": F.log1p(F.col("list_price").cast("double")),
        "age": F.datediff(F.to_date("scraped_at"), F.col("launched_on")).cast("double"),
        "sold": F.log1p(F.col("units_sold").cast("double")),
        "times_seen": F.col("scrapes").cast("double"),
    }
    grade = F.array_position(F.array(*map(F.lit, KNOWN_GRADES)), F.col("condition_grade"))
    examples = split_by_key(
        rows.select("listing_key", "sku", "condition_grade", "brand", "category", *[c.alias(n) for n, c in numbers.items()]), "sku", seed=seed
    ).withColumns({"split": F.when(grade > 0, F.col("split")).otherwise("predict"), "label": (grade - 1).cast("double")})
    # Every step of the training reads the examples.
    examples = cache_for_reuse(examples)
    train = examples.filter(F.col("split") == "train")
    columns = ["listing_key", "sku", "split", "condition_grade"]
    if train.isEmpty():
        return examples.select(*columns, F.lit("used").alias("predicted_grade"))
    cats = ["category", "brand"]
    assembler = VectorAssembler(inputCols=[f"{c}_idx" for c in cats] + list(numbers), outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, maxBins=_bins(examples, cats), minInstancesPerNode=5, seed=seed)
    scored = Pipeline(stages=_indexers(cats) + [assembler, forest]).fit(train).transform(examples)
    predicted = F.element_at(F.array(*map(F.lit, KNOWN_GRADES)), F.col("prediction").cast("int") + 1)
    return scored.select(*columns, predicted.alias("predicted_grade"))
