"""Modelling jobs: model input, power transform, splits, the churn forest and its evaluation.

Shared stages (feature table, category codes, lambdas, model table, fitted forest, predictions)
are written once per input fingerprint and reused by every job that needs them.
"""

from __future__ import annotations

import datetime as dt
import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.operators import model as mdl
from churnlens.operators import preprocess as pre
from churnlens.operators.deep_forest import fit_forest
from churnlens.operators.drivers import standardised_odds_ratios
from churnlens.operators.features import feature_table_price_rows, resolve_as_of
from churnlens.operators.forest_depths import correct_by_size
from churnlens.operators.ingest import clean_prices
from churnlens.operators.stats import column_skewness, correlated_pairs as pairs_above
from churnlens.plans.featuring import build_feature_table
from churnlens.plans.staged import input_fingerprint, stage_path, staged_table, staged_value
from churnlens.sources.tables import CLIENT, PRICE, read_grid, read_price
from churnlens.sources.workspace import output_path, write_and_read, write_table


#: A table of one row that names the saved model of the latest training run.
CURRENT_MODEL = "models/churn_forest_current"


class ModelInputs:
    """The stored stages behind the model table of the inputs at ``source``."""

    def __init__(self, spark: SparkSession, source: str, as_of: dt.date | str | None = None):
        self.spark, self.source = spark, source
        self.as_of = resolve_as_of(as_of)
        self.out = output_path(spark, source, "stages")
        self.fingerprint = input_fingerprint(spark, source, [CLIENT, PRICE], as_of=self.as_of)
        self.features = staged_table(
            spark, f"{self.out}/feature_table", self.fingerprint, lambda: build_feature_table(spark, source, self.as_of)
        )
        self.codes = staged_table(spark, f"{self.out}/category_codes", self.fingerprint, lambda: pre.category_codes(self.features))
        self.untransformed = pre.untransformed_model_rows(self.features, self.codes)
        self.lambdas_table = staged_table(spark, f"{self.out}/yeo_johnson_lambdas", self.fingerprint, self._fit_lambdas)
        # Ten rows: one lambda per transformed column.
        self.lambdas = {r["column"]: r["lambda"] for r in self.lambdas_table.collect()}
        self.model_table = staged_table(
            spark, f"{self.out}/model_table", self.fingerprint, lambda: pre.apply_lambdas(self.untransformed, self.lambdas)
        )
        self.feature_names = pre.feature_names(self.features.columns)

    def _fit_lambdas(self) -> DataFrame:
        fitted = pre.fit_yeo_johnson(self.untransformed, pre.SKEWED_COLUMNS)
        rows = [
            (c, int(fitted[c][2]), float(fitted[c][0]), None if math.isnan(fitted[c][1]) else float(fitted[c][1]))
            for c in pre.SKEWED_COLUMNS
        ]
        return self.spark.createDataFrame(rows, "column string, n bigint, lambda double, log_likelihood double")

    def model_customers(self) -> DataFrame:
        """Feature rows of the model-table customers, before encoding and transform."""
        keep = [pre.KEY, pre.LABEL, *pre.CATEGORY_COLUMNS] + [
            c for c in self.feature_names if not c.endswith("_encoded")
        ]
        return self.features.join(self.model_table.select(pre.KEY), pre.KEY, "left_semi").select(*keep)


# ---------------------------------------------------------------- preprocessing jobs


def model_table(spark: SparkSession, source: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Writes the complete numeric model input (and its codes and lambdas); returns the key, label,
    the ten transformed columns and the two encodings."""
    m = ModelInputs(spark, source, as_of).model_table
    return m.select(pre.KEY, pre.LABEL, *pre.SKEWED_COLUMNS, *[f"{c}_encoded" for c in pre.CATEGORY_COLUMNS])


def category_codes(spark: SparkSession, source: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Integer code of each sales channel and origin value in the model input."""
    return ModelInputs(spark, source, as_of).codes


def yeo_johnson_lambdas(spark: SparkSession, source: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Maximum-likelihood Yeo-Johnson lambda of each skewed column."""
    return ModelInputs(spark, source, as_of).lambdas_table


def yeo_johnson_transform(spark: SparkSession, source: str, as_of: dt.date | str | None = None) -> DataFrame:
    """The ten skewed columns of each model customer after the fitted transform."""
    return ModelInputs(spark, source, as_of).model_table.select(pre.KEY, *pre.SKEWED_COLUMNS)


def skew_before_after(spark: SparkSession, source: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Skewness of the ten transformed columns before and after the transform, with lambda."""
    m = ModelInputs(spark, source, as_of)
    before = column_skewness(m.untransformed.select(*pre.SKEWED_COLUMNS)).select("column", F.col("skewness").alias("skew_before"))
    after = column_skewness(m.model_table.select(*pre.SKEWED_COLUMNS)).select("column", F.col("skewness").alias("skew_after"))
    return m.lambdas_table.select("column", "lambda").join(before, "column").join(after, "column")


def correlated_pairs(spark: SparkSession, source: str, as_of: dt.date | str | None = None, threshold: float = 0.9) -> DataFrame:
    """Model-input column pairs with |r| above the threshold, later column first."""
    m = ModelInputs(spark, source, as_of).model_table
    cols = [c for c in m.columns if c != pre.KEY]
    return pairs_above(m, cols, threshold)


def customer_split(spark: SparkSession, source: str, seed: int = mdl.DEFAULT_SEED, as_of: dt.date | str | None = None) -> DataFrame:
    """Seeded 70/30 split of the model customers."""
    m = ModelInputs(spark, source, as_of).model_table
    return mdl.customer_split(m.select(pre.KEY), seed).select(pre.KEY, "split")


def stratified_folds(spark: SparkSession, source: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Five folds, contiguous by id within each churn class."""
    m = ModelInputs(spark, source, as_of).model_table
    return mdl.stratified_folds(m.select(pre.KEY, pre.LABEL)).select(pre.KEY, pre.LABEL, "fold")


# ---------------------------------------------------------------- the churn forest


class ChurnModel:
    """The forest of the churn study: preprocessing and forest fitted on training customers only."""

    def __init__(self, spark: SparkSession, source: str, as_of=None, seed: int = mdl.DEFAULT_SEED, trees: int = mdl.DEFAULT_TREES):
        self.inputs = ModelInputs(spark, source, as_of)
        self.spark, self.seed, self.trees = spark, seed, trees
        root = output_path(spark, source)
        # Names the ways of fitting and of storing too, so that no model is reused whose codes come from a sample or whose nodes are not packed.
        fingerprint = f"{self.inputs.fingerprint}:{seed}:{trees}:prepared on all:packed"
        self.model_path = stage_path(f"{root}/models/churn_forest", fingerprint)
        self.rows = mdl.customer_split(self.inputs.model_customers(), seed)
        train = self.rows.where(F.col("split") == "train")
        self.model: PipelineModel = staged_value(
            spark,
            f"{root}/models/churn_forest",
            fingerprint,
            lambda path: self._fit(train).write().overwrite().save(path),
            PipelineModel.load,
        )
        self.predictions = staged_table(
            spark, f"{root}/churn_predictions", fingerprint, lambda: self._score(self.rows).select(pre.KEY, "split", pre.LABEL, "probability", "prediction")
        )
        self.importances_path = f"{root}/feature_importance"
        # Scoring runs find the model of the latest training run here.
        write_table(spark.range(1, numPartitions=1).select(F.lit(self.model_path).alias("model_path")), f"{root}/{CURRENT_MODEL}")

    def _fit(self, train: DataFrame) -> PipelineModel:
        train = train.persist()  # every stage of the pipeline reads these rows
        try:
            return mdl.fit_churn_pipeline(train, self.inputs.feature_names, num_trees=self.trees, seed=self.seed)
        finally:
            train.unpersist()

    def _score(self, rows: DataFrame) -> DataFrame:
        scored = mdl.churn_probability(self.model.transform(rows))
        return scored.select("*").drop("probability", "prediction").withColumnsRenamed(
            {"churn_probability": "probability", "predicted": "prediction"}
        )

    def importances(self) -> DataFrame:
        forest = self.model.stages[-1]
        values = forest.featureImportances.toArray()
        # One row per feature: the size is fixed by the schema.
        df = self.spark.createDataFrame(
            [(f, float(v)) for f, v in zip(self.inputs.feature_names, values)], "feature string, importance double"
        )
        order = Window.orderBy(F.desc("importance"), F.asc("feature"))
        return df.withColumn("rank", F.row_number().over(order).cast("int"))


def churn_model_run(spark: SparkSession, source: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Fits and saves the churn forest; writes test predictions and importances; returns accuracy and
    majority rate per split."""
    cm = ChurnModel(spark, source, as_of)
    write_and_read(cm.predictions.where(F.col("split") == "test"), f"{output_path(spark, source)}/churn_test_predictions")
    write_and_read(cm.importances(), cm.importances_path)
    train = cm.predictions.where(F.col("split") == "train")
    scored = cm.predictions.withColumn("predicted", F.col("prediction"))
    return mdl.split_summary(scored, mdl.majority_label(train))


def churn_forest_fit(spark: SparkSession, source: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Fits and saves the churn forest on training customers; returns where it is and what it holds."""
    cm = ChurnModel(spark, source, as_of)
    forest = cm.model.stages[-1]
    train = cm.rows.where(F.col("split") == "train")
    return train.agg(F.count(F.lit(1)).alias("train_customers")).select(
        F.lit(cm.model_path).alias("model_path"),
        F.lit(forest.getNumTrees).alias("trees"),
        F.lit(len(cm.inputs.feature_names)).alias("features"),
        "train_customers",
    )


def churn_predictions(spark: SparkSession, source: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Churn probability and predicted class of every model customer, with its split."""
    return ChurnModel(spark, source, as_of).predictions


def classification_report(spark: SparkSession, source: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Precision, recall, F1 and support per class on the test customers."""
    test = ChurnModel(spark, source, as_of).predictions.where(F.col("split") == "test")
    return mdl.classification_report(test.withColumn("predicted", F.col("prediction")))


def feature_importance(spark: SparkSession, source: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Impurity importance of each model feature in the churn forest, ranked."""
    return ChurnModel(spark, source, as_of).importances()


def churn_lift_table(spark: SparkSession, source: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Leavers reached by contacting the test customers in ten groups, those with the highest predicted churn first."""
    return mdl.churn_lift(ChurnModel(spark, source, as_of).predictions.where(F.col("split") == "test"))


def is_price_feature(name: str) -> bool:
    return "price" in name or name.startswith("offpeak_diff")


def price_driver_ablation(spark: SparkSession, source: str, as_of: dt.date | str | None = None, trees: int = mdl.DEFAULT_TREES) -> DataFrame:
    """Does price drive churn? Holdout quality of the churn forest with all features, without prices, and on prices only.

    If prices carried the signal, leaving them out would cost accuracy and AUC, and prices alone would nearly keep them.
    """
    whole = ChurnModel(spark, source, as_of, trees=trees)
    names = whole.inputs.feature_names
    train, test = (whole.rows.where(F.col("split") == side).persist() for side in ("train", "test"))
    majority = mdl.majority_label(train)

    def quality(feature_set: str, features: list[str]) -> tuple:
        if features == names:
            scored = whole.predictions.where(F.col("split") == "test").withColumn("predicted", F.col("prediction"))
        else:
            model = mdl.fit_churn_pipeline(train, features, num_trees=trees, seed=whole.seed)
            scored = mdl.churn_probability(model.transform(test)).select(pre.LABEL, "predicted", F.col("churn_probability").alias("probability"))
        same = F.avg((F.col(pre.LABEL) == F.lit(majority)).cast("double"))
        r = scored.agg(F.count("*").alias("n"), same.alias("majority"), mdl.accuracy(scored).alias("accuracy")).first()
        return feature_set, len(features), r["n"], r["majority"], r["accuracy"], mdl.area_under_curve(scored)

    sets = {
        "all": names,
        "without_price": [c for c in names if not is_price_feature(c)],
        "price_only": [c for c in names if is_price_feature(c)],
    }
    try:
        rows = [quality(name, features) for name, features in sets.items()]
    finally:
        train.unpersist()
        test.unpersist()
    return spark.createDataFrame(rows, "feature_set string, features int, test_customers bigint, majority_rate double, accuracy double, auc double")


def churn_driver_effects(spark: SparkSession, source: str, as_of: dt.date | str | None = None) -> DataFrame:
    """The factor on the odds of leaving for one standard deviation more of each feature, all others held equal."""
    m = ModelInputs(spark, source, as_of)
    ratios = standardised_odds_ratios(m.model_table, m.feature_names, pre.LABEL)
    return spark.createDataFrame(list(ratios.items()), "feature string, odds_ratio double")


def saved_model_path(spark: SparkSession, source: str) -> str | None:
    """Where the latest training run on the inputs at ``source`` saved its model; None before the first."""
    try:
        row = spark.read.parquet(f"{output_path(spark, source)}/{CURRENT_MODEL}").first()
    except AnalysisException:
        return None
    return row and row["model_path"]


def churn_scoring(spark: SparkSession, source: str, as_of: dt.date | str | None = None, model_path: str | None = None) -> DataFrame:
    """Loads a saved churn model, by default that of the latest training run, and scores every current customer with
    complete model columns; writes the scores table, replacing the previous one. Never trains: without a saved model
    it raises an error."""
    as_of = resolve_as_of(as_of)
    if model_path is None:
        model_path = saved_model_path(spark, source)
    if model_path is None:
        raise ValueError("no churn model is saved for these inputs; run churn_model_run first or name a model_path")
    model = PipelineModel.load(model_path)
    features = build_feature_table(spark, source, as_of)
    numeric = [c for c in pre.feature_names(features.columns) if not c.endswith("_encoded")]
    rows = features.select(pre.KEY, pre.LABEL, *pre.CATEGORY_COLUMNS, *numeric).na.drop("any", subset=numeric)
    scored = mdl.churn_probability(model.transform(rows)).select(
        pre.KEY, F.col("churn_probability").alias("probability"), F.col("predicted").alias("prediction")
    )
    return write_and_read(scored, f"{output_path(spark, source)}/churn_scores")


# ---------------------------------------------------------------- cross-validation and tuning


def _assembled_folds(m: ModelInputs) -> DataFrame:
    rows = mdl.stratified_folds(m.model_table)
    return mdl.assembler(m.feature_names).transform(mdl.with_label(rows)).select(pre.KEY, "label", "features", "fold")


def cross_validate(
    spark: SparkSession, source: str, as_of: dt.date | str | None = None, trees: int = mdl.DEFAULT_TREES, parallelism: int = mdl.FOLDS
) -> DataFrame:
    """Accuracy of the default forest on each of the five folds, trained on the other four.

    ``parallelism`` fold fits run at once (all five by default); each holds its own split statistics,
    at most MLlib's per-fit budget, in executor memory. Deep trees need many passes of small jobs, so
    concurrent fits keep the cluster busy between them.
    """
    m = ModelInputs(spark, source, as_of)
    data = _assembled_folds(m).persist()
    try:
        def run(fold: int):
            forest = mdl.forest(len(m.feature_names), num_trees=trees)
            model = fit_forest(forest, mdl.in_few_tasks(mdl.fitting_rows(data.where(F.col("fold") != fold))))
            held = data.where(F.col("fold") == fold)
            scored = mdl.churn_probability(model.transform(held))
            r = scored.agg(F.count(F.lit(1)).alias("n"), F.avg((F.col("label") == F.col("predicted")).cast("double")).alias("a")).first()
            return fold, r["n"], r["a"]

        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, mdl.FOLDS))) as pool:
            results = list(pool.map(run, range(mdl.FOLDS)))
    finally:
        data.unpersist()
    return spark.createDataFrame(results, "fold int, test_customers bigint, accuracy double")


def grid_search(spark: SparkSession, source: str, as_of: dt.date | str | None = None, parallelism: int = 8) -> DataFrame:
    """Five-fold accuracy of every tuning-grid setting; the best is refitted on all rows and saved.

    Settings are mapped to what MLlib can enforce (depth at most 30, a leaf size standing in for the minimum split size);
    settings that map to the same forest share a score. For each leaf size and fold one forest is grown, with the most
    trees and the greatest depth of the grid, and every other size is scored from its nodes. These forests are stored, so
    that a run that was stopped goes on with the next one.
    """
    m = ModelInputs(spark, source, as_of)
    grid = read_grid(spark, source).withColumn(
        "effective_min_samples_leaf", mdl.effective_min_leaf(F.col("min_samples_split"), F.col("min_samples_leaf"))
    ).withColumn("_depth", F.coalesce(F.least(F.col("max_depth"), F.lit(mdl.MAX_TREE_DEPTH)), F.lit(mdl.MAX_TREE_DEPTH)))
    # The tuning grid is a fixed list of settings; its distinct sizes reach the driver.
    settings = grid.select("n_estimators", "_depth", "effective_min_samples_leaf").distinct().collect()
    tree_counts, depths, leaf_sizes = (sorted({int(r[i]) for r in settings}) for i in range(3))
    data = _assembled_folds(m).persist()
    forests = f"{output_path(spark, source)}/models/tuning"

    def run(job: tuple[int, int]) -> list[tuple[int, int, int, int, float]]:
        leaf, fold = job
        fingerprint = f"{m.fingerprint}:{tree_counts[-1]}:{depths[-1]}:{leaf}:{fold}"

        def fit(path: str) -> None:
            forest = mdl.forest(len(m.feature_names), num_trees=tree_counts[-1], max_depth=depths[-1], min_leaf=leaf)
            forest.fit(mdl.in_few_tasks(mdl.fitting_rows(data.where(F.col("fold") != fold)))).write().overwrite().save(path)

        model = staged_value(spark, forests, fingerprint, fit, RandomForestClassificationModel.load)
        held = data.where(F.col("fold") == fold)
        right, rows = correct_by_size(model, stage_path(forests, fingerprint), held, depths, tree_counts)
        return [(t, d, leaf, fold, float(right[i, j] / rows)) for i, d in enumerate(depths) for j, t in enumerate(tree_counts)]

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            jobs = [(leaf, fold) for leaf in leaf_sizes for fold in range(mdl.FOLDS)]
            scores = [score for found in pool.map(run, jobs) for score in found]
        result = write_and_read(_ranked_settings(grid, scores), f"{output_path(spark, source)}/grid_search")
        best = result.where("is_best").first()
        if best is not None:
            forest = mdl.forest(len(m.feature_names), best["n_estimators"], best["_depth"], best["effective_min_samples_leaf"])
            forest.fit(mdl.fitting_rows(data)).write().overwrite().save(f"{output_path(spark, source)}/models/grid_best")
    finally:
        data.unpersist()
    return result.drop("_depth")


def _ranked_settings(grid: DataFrame, scores: list[tuple[int, int, int, int, float]]) -> DataFrame:
    """The settings with their mean accuracy over the folds, the best first; equal ones rank by their key."""
    sizes = ["n_estimators", "_depth", "effective_min_samples_leaf"]
    by_fold = grid.sparkSession.createDataFrame(scores, f"{sizes[0]} bigint, _depth bigint, {sizes[2]} bigint, fold int, accuracy double")
    scored = grid.join(by_fold.groupBy(*sizes).agg(F.avg("accuracy").alias("mean_accuracy")), sizes)
    order = Window.orderBy(F.desc("mean_accuracy"), F.asc("setting_id"))
    return scored.withColumn("rank", F.row_number().over(order).cast("int")).select(
        "setting_id",
        "n_estimators",
        "max_depth",
        "min_samples_split",
        "min_samples_leaf",
        "effective_min_samples_leaf",
        "_depth",
        "mean_accuracy",
        "rank",
        (F.col("rank") == 1).alias("is_best"),
    )


def grain_leakage_check(spark: SparkSession, source: str, as_of: dt.date | str | None = None, trees: int = mdl.DEFAULT_TREES) -> DataFrame:
    """Holdout accuracy when repeated price rows are split at random, against a split by customer.

    Splitting rows puts most customers on both sides, so the forest is scored on customers it has
    already seen; splitting customers keeps every customer on one side. Both forests are fitted on all
    their training rows: a sample of customers would leave most of the others unseen and hide the effect.
    """
    m = ModelInputs(spark, source, as_of)
    price_rows = feature_table_price_rows(m.features, clean_prices(read_price(spark, source)))
    row_codes = pre.category_codes(price_rows)
    untransformed = _with_row_key(price_rows, row_codes)
    lambdas = {c: v[0] for c, v in pre.fit_yeo_johnson(untransformed, pre.SKEWED_COLUMNS).items()}
    row_input = pre.apply_lambdas(untransformed, lambdas)
    scenarios = [
        ("row_split", mdl.customer_split(row_input, key="row_key")),
        ("customer_split", mdl.customer_split(m.model_table)),
    ]
    out = []
    for name, rows in scenarios:
        data = mdl.assembler(m.feature_names).transform(mdl.with_label(rows)).persist()
        try:
            train = data.where(F.col("split") == "train")
            test = data.where(F.col("split") == "test")
            model = fit_forest(mdl.forest(len(m.feature_names), num_trees=trees), train)
            majority = mdl.majority_label(train)
            scored = mdl.churn_probability(model.transform(test))
            r = scored.agg(
                F.count(F.lit(1)).alias("n"),
                F.avg((F.col("label") == F.col("predicted")).cast("double")).alias("acc"),
                F.avg((F.col(pre.LABEL) == F.lit(majority)).cast("double")).alias("maj"),
            ).first()
            both = train.select(pre.KEY).distinct().join(test.select(pre.KEY).distinct(), pre.KEY).count()
            out.append((name, r["n"], both, r["acc"], r["maj"]))
        finally:
            data.unpersist()
    return spark.createDataFrame(
        out, "scenario string, test_rows bigint, customers_on_both_sides bigint, accuracy double, majority_rate double"
    )


def _with_row_key(price_rows: DataFrame, codes: DataFrame) -> DataFrame:
    """Model rows at price-row grain: encoded, reduced and complete, keeping the row key."""
    encoded = pre.encode_categories(price_rows, codes)
    cols = pre.model_columns([c for c in price_rows.columns if c not in ("price_date", "row_key")])
    typed = encoded.select(
        *[
            F.col(c) if c == pre.KEY else F.col(c).cast("int") if c == pre.LABEL else F.col(c).cast("double").alias(c)
            for c in cols
        ],
        "row_key",
    )
    return typed.na.drop("any")


# Reference SQL (DuckDB, views named after the raw tables) for the model customers and their split.
def _model_sql() -> dict[str, str]:
    from churnlens.operators.features import FEATURE_COLUMNS
    from churnlens.operators.prices import mean_std_columns, window_mean_columns
    from churnlens.plans.featuring import FEATURE_SQL
    from churnlens.sources.tables import CLIENT_SCHEMA

    table = [f.name for f in CLIENT_SCHEMA.fields] + ["month_year"] + window_mean_columns() + mean_std_columns() + FEATURE_COLUMNS
    kept = [c for c in table if c not in pre.DROPPED_COLUMNS]
    rows = f"""SELECT * FROM ({FEATURE_SQL['customer_price_table']}) m JOIN ({FEATURE_SQL['feature_table']}) f USING (id)
               WHERE channel_sales IS NOT NULL AND origin_up IS NOT NULL AND {' AND '.join(f'{c} IS NOT NULL' for c in kept)}"""
    codes = " UNION ALL ".join(
        f"""SELECT '{c}' AS "column", {c} AS value, (row_number() OVER (ORDER BY {c} COLLATE "C") - 1)::INTEGER AS code,
                   count(*)::BIGINT AS customers
            FROM ({FEATURE_SQL['customer_price_table']}) m JOIN ({FEATURE_SQL['feature_table']}) f USING (id)
            WHERE {c} IS NOT NULL GROUP BY {c}"""
        for c in pre.CATEGORY_COLUMNS
    )
    return {
        "category_codes": codes,
        "customer_split": f"""SELECT id, CASE WHEN ('0x' || substr(md5('42:' || id), 1, 8))::BIGINT / 4294967296.0 < 0.3
                                   THEN 'test' ELSE 'train' END AS split FROM ({rows}) r""",
        "stratified_folds": f"""SELECT id, churn, (ntile(5) OVER (PARTITION BY churn ORDER BY id COLLATE "C") - 1)::INTEGER AS fold
                                FROM ({rows}) r""",
    }


MODEL_SQL = _model_sql()
