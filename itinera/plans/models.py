"""Risk models of any symptom during travel (pyspark.ml).

One row per cohort trip with traveller and trip predictors and a Yes/No
outcome; a reproducible stratified 3:1 split and 10 stratified folds of
the training rows; preprocessing recipes (zero-variance removal,
normalisation, correlation filter, one-hot coding, class balancing) and
classifiers fitted and tuned with cross-validation on the folds.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LinearSVC, LogisticRegression,
                                       MultilayerPerceptronClassifier, NaiveBayes, RandomForestClassifier)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from itinera.operators import evaluation, resample
from itinera.operators.attach import attach_row
from itinera.operators.linear import fourier_features
from itinera.operators.stats import lump_prop
from itinera.plans.cohort import indicators, select_cohort
from itinera.plans.daily import load_clean_answers
from itinera.plans.panel import build_panel
from itinera.plans.registrations import load_clean_trips
from itinera.session import new_output_dir, use_utc
from itinera.sources.sinks import write_table

CATEGORICAL = ["continent_clean", "gender", "travel_purpose", "health_chronic", "smoking_status"]
# A heavy user has thousands of trips, so 'Trip 12' enters as the number 12 and not as a level of its own.
NUMERIC = ["travel_duration", "age", "trip_number_value"]
PREDICTORS = ["continent_clean", "gender", "travel_duration", "travel_purpose", "age", "health_chronic",
              "smoking_status", "trip_number"]
OUTCOME = "overall"
SEED = "1234"
FOLDS = 10


# ---------------------------------------------------------------- tables

def model_rows(trips: DataFrame, answers: DataFrame, rare_share: float = 0.05) -> DataFrame:
    """One row per cohort trip: predictors and overall = 'Yes' when any day of
    the trip had a symptom.  Purposes holding at most ``rare_share`` of the
    trips become 'Other'; rows with a null predictor or outcome are dropped."""
    panel = build_panel(trips, answers)
    cohort = select_cohort(panel)
    ind = indicators(cohort).select("trip_id", "overall")
    duration = cohort.groupBy("trip_id").agg(F.max("travel_duration").alias("travel_duration"))
    attrs = trips.select("trip_id", "continent_clean", "gender", "travel_purpose", "age", "health_chronic",
                         "smoking_status", "trip_number")
    rows = ind.join(duration, "trip_id").join(attrs, "trip_id") \
        .withColumn(OUTCOME, F.when(F.col("overall") > 0, F.lit("Yes")).otherwise(F.lit("No")))
    rows = lump_prop(rows, "travel_purpose", rare_share)
    rows = rows.na.drop(subset=PREDICTORS + [OUTCOME])
    return rows.select("trip_id", "continent_clean", "gender", "travel_duration", "travel_purpose", "age",
                       "health_chronic", "smoking_status", "trip_number", OUTCOME)


def load_model_rows(spark: SparkSession, folder: str) -> DataFrame:
    return model_rows(load_clean_trips(spark, folder), load_clean_answers(spark, folder))


def stored_model_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Model rows written once; resampling numbers rows with self-joins, which
    should start from stored rows rather than repeat the cleaning lineage."""
    return write_table(load_model_rows(spark, folder), new_output_dir(spark, "model-table"))


def split_rows(rows: DataFrame, seed: str = SEED) -> DataFrame:
    """Model rows with set ('train'/'test') and, for training rows, fold 0-9."""
    split = resample.stratified_split(rows, OUTCOME, "trip_id", 0.75, seed)
    train = resample.stratified_folds(split.where(F.col("set") == "train"), OUTCOME, "trip_id", FOLDS, seed)
    test = split.where(F.col("set") == "test").withColumn("fold", F.lit(None).cast("int"))
    return train.unionByName(test)


def stored_split(spark: SparkSession, folder: str, seed: str = SEED) -> DataFrame:
    """Split model rows written once: model jobs fit many times on them, so
    they start from stored rows instead of the whole cleaning lineage."""
    from pyspark import StorageLevel
    rows = split_rows(stored_model_rows(spark, folder), seed).withColumn(
        "label", (F.col(OUTCOME) == "Yes").cast("double"))
    stored = write_table(rows, new_output_dir(spark, "model-rows"))
    # Model rows are one per trip and are read by every fit of a tuning run.
    return encoded(stored).persist(StorageLevel.MEMORY_AND_DISK)


# ---------------------------------------------------------------- recipes

def encoding_stages(drop_last: bool = False, categorical: Sequence[str] = CATEGORICAL,
                    numeric: Sequence[str] = NUMERIC):
    """Indexing (unseen levels kept apart), one-hot coding and assembly.

    These stages learn only level lists, so they are fitted once on the
    training rows; statistics that could leak between folds
    (normalisation) stay inside the cross-validated pipeline.
    """
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep", stringOrderType="alphabetAsc")
           for c in categorical]
    ohe = OneHotEncoder(inputCols=[f"{c}_idx" for c in categorical], outputCols=[f"{c}_vec" for c in categorical],
                        dropLast=drop_last, handleInvalid="keep")
    assembled = VectorAssembler(inputCols=[*numeric] + [f"{c}_vec" for c in categorical], outputCol="encoded")
    number = SQLTransformer(statement="SELECT *, CAST(regexp_extract(trip_number, '[0-9]+', 0) AS DOUBLE) "
                                      "AS trip_number_value FROM __THIS__")
    return [number, *idx, ohe, assembled]


def encoder(rows: DataFrame):
    """Encoder fitted on the training rows."""
    return Pipeline(stages=encoding_stages()).fit(rows.where(F.col("set") == "train"))


def encoded(rows: DataFrame) -> DataFrame:
    """Rows with the ``encoded`` predictor vector, encoder fitted on training rows."""
    return encoder(rows).transform(rows)


def scaling_stages(normalize: bool):
    if normalize:
        return [StandardScaler(inputCol="encoded", outputCol="features", withMean=True, withStd=True)]
    return [VectorAssembler(inputCols=["encoded"], outputCol="features")]


def model_specs(n_features: int | None = None) -> dict:
    """Classifiers and their tuning grids."""
    dt = DecisionTreeClassifier(labelCol="label", featuresCol="features", seed=1234)
    rf = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=500,
                                featureSubsetStrategy="sqrt", seed=1234)
    gbt = GBTClassifier(labelCol="label", featuresCol="features", seed=1234)
    lr = LogisticRegression(labelCol="label", featuresCol="features")
    svm = LinearSVC(labelCol="label", featuresCol="features")
    nb = NaiveBayes(labelCol="label", featuresCol="features", modelType="gaussian")
    specs = {
        "decision_tree": (dt, ParamGridBuilder().addGrid(dt.maxDepth, [3, 5, 8])
                          .addGrid(dt.minInstancesPerNode, [2, 10]).addGrid(dt.minInfoGain, [0.0, 0.01]).build()),
        "random_forest": (rf, ParamGridBuilder().addGrid(rf.minInstancesPerNode, [1, 10]).build()),
        "boosted_trees": (gbt, ParamGridBuilder().addGrid(gbt.maxDepth, [2, 4])
                          .addGrid(gbt.maxIter, [20, 50]).addGrid(gbt.stepSize, [0.1]).build()),
        "logistic_regression": (lr, ParamGridBuilder().addGrid(lr.regParam, [0.0, 0.01, 0.1])
                                .addGrid(lr.elasticNetParam, [0.0, 0.5, 1.0]).build()),
        "linear_svm": (svm, ParamGridBuilder().addGrid(svm.regParam, [0.01, 0.1, 1.0]).build()),
        "naive_bayes": (nb, ParamGridBuilder().addGrid(nb.smoothing, [1.0]).build()),
    }
    if n_features:
        mlp = MultilayerPerceptronClassifier(labelCol="label", featuresCol="features", seed=1234,
                                             layers=[n_features, 5, 2], maxIter=200)
        specs["neural_net"] = (mlp, ParamGridBuilder().addGrid(mlp.layers, [[n_features, 3, 2], [n_features, 5, 2]])
                               .addGrid(mlp.maxIter, [100, 200]).build())
    return specs


def auc_evaluator() -> BinaryClassificationEvaluator:
    """Area under the ROC curve of the raw prediction (built when a session runs)."""
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction", metricName="areaUnderROC")


def n_features(train: DataFrame) -> int:
    return len(train.select("encoded").first()[0])


def cross_validate(train: DataFrame, name: str, normalize: bool = True,
                   parallelism: int = 8) -> tuple:
    """Tune one model over its grid with the stored folds; returns
    (fitted CrossValidatorModel, table of mean AUC per configuration)."""
    nf = n_features(train) if name == "neural_net" else None
    est, grid = model_specs(nf)[name]
    pipe = Pipeline(stages=[*scaling_stages(normalize), est])
    pgrid = grid
    cv = CrossValidator(estimator=pipe, estimatorParamMaps=pgrid, evaluator=auc_evaluator(), foldCol="fold",
                        numFolds=FOLDS, parallelism=parallelism, seed=1234)
    model = cv.fit(train)
    rows = []
    for params, metric in zip(pgrid, model.avgMetrics):
        desc = ", ".join(f"{p.name}={v}" for p, v in sorted(params.items(), key=lambda kv: kv[0].name))
        rows.append((name, desc, float(metric)))
    table = train.sparkSession.createDataFrame(rows, "model string, params string, mean_auc double")
    return model, table


def scored(model, test: DataFrame) -> DataFrame:
    """Test rows with the predicted class and the probability of 'Yes'."""
    out = model.transform(test)
    # A support vector machine gives no probability; its decision value ranks rows as well.
    prob = vector_to_array("probability" if "probability" in out.columns else "rawPrediction")[1]
    return out.select("trip_id", OUTCOME, F.when(F.col("prediction") == 1.0, "Yes").otherwise("No").alias("predicted"),
                      prob.alias("score"))


def fit_summary(spark, folder, name: str, normalize: bool = True) -> DataFrame:
    use_utc(spark)
    rows = stored_split(spark, folder)
    train, test = rows.where(F.col("set") == "train"), rows.where(F.col("set") == "test")
    model, table = cross_validate(train, name, normalize)
    s = scored(model.bestModel, test)
    metrics = evaluation.confusion(s, OUTCOME, "predicted").select("accuracy")
    auc = evaluation.auc_by(evaluation.score_counts(s.where(F.col("score").isNotNull()), OUTCOME, "score"))
    best = table.orderBy(F.col("mean_auc").desc()).limit(1)
    return attach_row(attach_row(best, metrics), auc.withColumnRenamed("auc", "test_auc"))


# ---------------------------------------------------------------- jobs

def model_table(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return load_model_rows(spark, folder)


def stratified_split_job(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return resample.stratified_split(stored_model_rows(spark, folder), OUTCOME, "trip_id", 0.75, SEED) \
        .select("trip_id", OUTCOME, "set")


def stratified_folds_job(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return stored_split(spark, folder).where(F.col("set") == "train").select("trip_id", "fold")


def balance_classes_job(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    rows = stored_split(spark, folder).where(F.col("set") == "train")
    return resample.balance_classes(rows, OUTCOME, "trip_id").select("trip_id", OUTCOME, "fold", "copy")


def fit_decision_tree(spark, folder):
    return fit_summary(spark, folder, "decision_tree", normalize=False)


def fit_random_forest(spark, folder):
    return fit_summary(spark, folder, "random_forest", normalize=False)


def fit_logistic_regression(spark, folder):
    return fit_summary(spark, folder, "logistic_regression")


def fit_neural_net(spark, folder):
    return fit_summary(spark, folder, "neural_net")


def fit_linear_svm(spark, folder):
    return fit_summary(spark, folder, "linear_svm")


def naive_bayes(spark, folder):
    return fit_summary(spark, folder, "naive_bayes")


def _tree_predictions(spark, folder):
    rows = stored_split(spark, folder)
    train, test = rows.where(F.col("set") == "train"), rows.where(F.col("set") == "test")
    model, _ = cross_validate(train, "decision_tree", normalize=False)
    return model, scored(model.bestModel, test), train, test


def scored_test_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows scored by one logistic regression fitted on the training rows."""
    rows = stored_split(spark, folder)
    steps = Pipeline(stages=[*scaling_stages(True),
                             LogisticRegression(labelCol="label", featuresCol="features", regParam=0.01)])
    return scored(steps.fit(rows.where(F.col("set") == "train")), rows.where(F.col("set") == "test"))


def confusion_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion matrix of the logistic regression on the test rows."""
    use_utc(spark)
    return evaluation.confusion(scored_test_rows(spark, folder), OUTCOME, "predicted")


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """ROC curve and AUC of the logistic regression on the test rows."""
    use_utc(spark)
    return evaluation.roc_curve(scored_test_rows(spark, folder), OUTCOME, "score")


def bootstrap_auc_interval(spark: SparkSession, folder: str, reps: int = 100) -> DataFrame:
    """Mean and 95 % interval of that AUC over resamples of the test rows."""
    use_utc(spark)
    return evaluation.bootstrap_auc(scored_test_rows(spark, folder), OUTCOME, "score", "trip_id", reps)


def variable_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Tuned tree's importance per source predictor (one-hot columns summed)."""
    use_utc(spark)
    model, _, train, _ = _tree_predictions(spark, folder)
    best = model.bestModel
    tree = best.stages[-1]
    sample = best.transform(train.limit(1))
    attrs = sample.schema["features"].metadata.get("ml_attr", {}).get("attrs", {})
    names = {a["idx"]: a["name"] for group in attrs.values() for a in group}
    source = []
    for i, v in enumerate(tree.featureImportances.toArray().tolist()):
        n = names.get(i, str(i)).removeprefix("encoded_")
        src = next((c for c in PREDICTORS if n == c or n.startswith((f"{c}_vec", f"{c}_value"))), n)
        source.append((src, float(v)))
    df = spark.createDataFrame(source, "predictor string, importance double")
    return df.groupBy("predictor").agg(F.sum("importance").alias("importance"))


# ---------------------------------------------------------------- resampled fits

def _fit_auc(estimator, train: DataFrame, test: DataFrame) -> float:
    model = estimator.fit(train)
    s = model.transform(test).select(OUTCOME, vector_to_array("probability")[1].alias("score"))
    row = evaluation.auc_by(evaluation.score_counts(s, OUTCOME, "score")).first()
    return float(row["auc"]) if row and row["auc"] is not None else float("nan")


def _in_threads(tasks, workers: int = 8):
    """Run independent Spark jobs concurrently from driver threads."""
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(lambda f: f(), tasks))


CART_PARAMS = dict(maxDepth=10, minInstancesPerNode=7, minInfoGain=0.0)


def cart_bootstrap_auc(spark: SparkSession, folder: str, reps: int = 100, seed: int = 1234) -> DataFrame:
    """Tree fitted on ``reps`` bootstrap resamples of all model rows (Poisson
    weights), each scored on its out-of-bag rows; mean AUC and 95 % interval.

    A resample is a column of weights beside the stored rows, made when its
    tree is fitted, so no copies of the rows are kept."""
    use_utc(spark)
    rows = stored_split(spark, folder).select("trip_id", OUTCOME, "label", "encoded")
    est = Pipeline(stages=[*scaling_stages(False),
                           DecisionTreeClassifier(labelCol="label", featuresCol="features", weightCol="weight",
                                                  seed=seed, **CART_PARAMS)])

    def task(r):
        def run():
            rep = rows.withColumn("weight", evaluation.replicate_weight("trip_id", F.lit(r), seed).cast("double"))
            return (r, _fit_auc(est, rep.where(F.col("weight") > 0), rep.where(F.col("weight") == 0)))
        return run
    aucs = _in_threads([task(r) for r in range(reps)])
    table = spark.createDataFrame(aucs, "replicate int, auc double")
    return table.agg(F.avg("auc").alias("mean_auc"), F.percentile("auc", 0.025).alias("auc_lo"),
                     F.percentile("auc", 0.975).alias("auc_hi"), F.count("auc").alias("replicates"))


def permute_column(df: DataFrame, col: str, id_col: str, seed: str) -> DataFrame:
    """``df`` with the values of ``col`` shuffled across rows.

    Row i in id order receives the value of row i in md5(seed || col || id)
    order; both positions come from the hot-key-safe numbering (no single
    task sorts the table)."""
    from itinera.operators.ranking import number_within
    base = df.withColumn("_all", F.lit(0))
    by_id = number_within(base, "_all", [F.col(id_col)], F.substring(F.col(id_col), 1, 2), out="_i")
    h = F.md5(F.concat(F.lit(seed), F.lit(col), F.col(id_col).cast("string")))
    values = base.select("_all", id_col, F.col(col).alias("_v"), h.alias("_h"))
    by_hash = number_within(values, "_all", [F.col("_h"), F.col(id_col)], F.substring(F.col("_h"), 1, 3), out="_i")
    shuffled = by_id.drop(col).join(by_hash.select("_i", F.col("_v").alias(col)), "_i")
    return shuffled.select(*df.columns)


def permutation_importance(spark: SparkSession, folder: str, seed: str = SEED) -> DataFrame:
    """Loss (1 - AUC) of the tuned tree on test rows after shuffling each
    predictor, and its increase over the unshuffled loss."""
    use_utc(spark)
    rows = stored_split(spark, folder)
    train, test = rows.where(F.col("set") == "train"), rows.where(F.col("set") == "test")
    cv, _ = cross_validate(train, "decision_tree", normalize=False)
    model = cv.bestModel
    derived = ["encoded", "trip_number_value", *[f"{c}_idx" for c in CATEGORICAL], *[f"{c}_vec" for c in CATEGORICAL]]
    enc = encoder(rows.drop(*derived))
    raw_test = test.drop(*derived)

    def loss(df):
        s = scored(model, enc.transform(df))
        row = evaluation.auc_by(evaluation.score_counts(s, OUTCOME, "score")).first()
        return 1.0 - float(row["auc"])
    full = loss(raw_test)
    tasks = [(lambda p=p: (p, loss(permute_column(raw_test, p, "trip_id", seed)))) for p in PREDICTORS]
    results = _in_threads(tasks)
    table = spark.createDataFrame([(p, v, v - full, full) for p, v in results],
                                  "predictor string, loss double, loss_increase double, full_model_loss double")
    return table


def column_value(variable: str, level: str | None):
    """A number column (no level) or the 0/1 column of one level, as a double."""
    return (F.col(variable) if level is None else F.col(variable) == F.lit(level)).cast("double")


def level_correlations(rows: DataFrame, categorical: Sequence[str], numeric: Sequence[str],
                       chosen: Sequence[tuple[str, str | None]]) -> DataFrame:
    """Absolute correlations of the ``chosen`` columns with every column that varies.

    One row per column: ``variable``, ``level`` (null for numbers) and the array
    ``r`` in the order of ``chosen``.  A level's correlations need only its count
    and the sums of the chosen columns over its rows, so any number of levels will do.
    """
    x = [column_value(*c) for c in chosen]
    numbers = [column_value(c, None) for c in numeric]
    n, means, spreads, between = rows.agg(
        F.count(F.lit(1)), F.array(*map(F.avg, x)), F.array(*map(F.stddev_pop, x)),
        F.array(*[F.array(*[F.abs(F.corr(a, b)) for a in x]) for b in numbers])).first()
    found = rows.sparkSession.createDataFrame(
        [(c, None, r) for c, r in zip(numeric, between)], "variable string, level string, r array<double>") \
        .join(varying(rows, numeric), "variable", "left_semi")
    share = F.col("n") / n
    r = F.array(*[F.abs(F.col("sums")[i] / n - share * means[i]) / (F.sqrt(share * (1 - share)) * spreads[i])
                  for i in range(len(x))])
    for c in categorical:
        per_level = rows.groupBy(F.col(c).alias("level")).agg(F.count(F.lit(1)).alias("n"), F.array(*map(F.sum, x)).alias("sums"))
        found = found.unionByName(per_level.where(F.col("n") < n).select(F.lit(c).alias("variable"), "level", r.alias("r")))
    return found


def varying(rows: DataFrame, numeric: Sequence[str]) -> DataFrame:
    """Names of the number columns with more than one value."""
    return rows.agg(F.array(*[F.when(F.min(c) < F.max(c), F.lit(c)) for c in numeric]).alias("c")) \
        .select(F.explode(F.array_compact("c")).alias("variable"))


def screened(rows: DataFrame, categorical: Sequence[str], numeric: Sequence[str], many: str,
             threshold: float = 0.9) -> DataFrame:
    """Which number columns and 0/1 columns of levels to keep, see ``predictor_screen``.

    ``many`` is a further variable that may have any number of levels.  Two of
    its levels never share a row, so they can only correlate strongly when one
    holds over two fifths of the rows: these few levels and all columns of the
    other variables are compared with every column.
    """
    variables = [*numeric, *categorical, many]
    n = rows.count()

    def levels(c: str) -> DataFrame:
        return rows.groupBy(F.col(c).alias("level")).agg(F.count(F.lit(1)).alias("n"))
    varied = {r[0] for r in varying(rows, numeric).collect()}
    chosen = [(c, None) for c in numeric if c in varied]
    chosen += [(c, r["level"]) for c in categorical for r in levels(c).where(F.col("n") < n).collect()]
    chosen += [(many, r["level"]) for r in levels(many).where((F.col("n") < n) & (F.col("n") > 0.4 * n)).collect()]

    def place(column):
        return variables.index(column[0]), column[1] or ""

    def with_all(columns):
        return level_correlations(rows, [*categorical, many], numeric, columns).select(
            "variable", "level", F.posexplode("r").alias("i", "r"))
    reasons = {}
    if chosen:
        strong = {}
        for variable, level, i, r in with_all(chosen).where(F.col("r") > threshold).collect():
            pair = tuple(sorted([(variable, level), chosen[i]], key=place))
            if pair[0] != pair[1]:
                strong[pair] = round(r, 12)
        paired = sorted({c for pair in strong for c in pair}, key=place)
        # All sums include the column itself, so they compare as the means of the others do.
        total = {paired[i]: s for i, s in with_all(paired).groupBy("i").agg(F.sum("r")).collect()} if paired else {}
        for a, b in sorted(strong, key=lambda p: (-strong[p], place(p[0]), place(p[1]))):
            if a not in reasons and b not in reasons:
                victim, other = (a, b) if round(total[a] - total[b], 9) > 0 else (b, a)
                reasons[victim] = "correlated_with:" + "_".join(filter(None, other))
    names = [(c, c in varied) for c in numeric]
    spark = rows.sparkSession
    columns = spark.createDataFrame(names, "predictor string, varies boolean")
    for c in [*categorical, many]:
        columns = columns.unionByName(levels(c).select(F.concat(F.lit(f"{c}_"), "level").alias("predictor"),
                                                       (F.col("n") < n).alias("varies")))
    dropped = spark.createDataFrame([("_".join(filter(None, c)), why) for c, why in reasons.items()],
                                    "predictor string, reason string")
    reason = F.when(~F.col("varies"), "zero_variance").otherwise(F.coalesce("reason", F.lit("kept")))
    return columns.join(F.broadcast(dropped), "predictor", "left").select(
        "predictor", (reason == "kept").alias("kept"), reason.alias("reason"))


def predictor_screen(spark: SparkSession, folder: str, threshold: float = 0.9) -> DataFrame:
    """Zero-variance and correlation screen of the dummy-coded training predictors.

    Zero variance: one distinct value.  Pairs with |r| > threshold are scanned
    by descending |r|; of each pair still complete the column with the larger
    mean absolute correlation is dropped (ties: the later column).  Only the
    strongly correlated pairs reach the driver, as a heavy user's trip numbers
    give very many columns.
    """
    use_utc(spark)
    rows = stored_split(spark, folder).where(F.col("set") == "train")
    return screened(rows, CATEGORICAL, ["travel_duration", "age"], "trip_number", threshold)


# One-sided 5 % critical values of Student's t for 1..9 degrees of freedom.
T_CRIT_05 = [6.314, 2.920, 2.353, 2.132, 2.015, 1.943, 1.895, 1.860, 1.833]


def _fold_aucs(rows: DataFrame, estimator, folds) -> list[float]:
    def task(f):
        def run():
            return _fit_auc(estimator, rows.where(F.col("fold") != f), rows.where(F.col("fold") == f))
        return run
    return _in_threads([task(f) for f in folds])


def racing_tune(spark: SparkSession, folder: str, burn_in: int = 3) -> DataFrame:
    """Tree grid tuned with racing: every configuration runs the first
    ``burn_in`` folds; configurations whose paired AUC difference to the
    leader is significantly negative (one-sided t test, 5 %) stop there; the
    rest run all folds."""
    import math
    use_utc(spark)
    train = stored_split(spark, folder).where(F.col("set") == "train")
    est, grid = model_specs()["decision_tree"]
    pipes = [Pipeline(stages=[*scaling_stages(False), est.copy(pm)]) for pm in grid]
    first = [_fold_aucs(train, p, range(burn_in)) for p in pipes]
    means = [sum(a) / len(a) for a in first]
    leader = max(range(len(pipes)), key=lambda i: means[i])
    status = []
    for i, a in enumerate(first):
        if i == leader:
            status.append("kept")
            continue
        d = [x - y for x, y in zip(a, first[leader])]
        mean = sum(d) / len(d)
        var = sum((x - mean) ** 2 for x in d) / (len(d) - 1)
        t = mean / math.sqrt(var / len(d)) if var > 0 else (0.0 if mean == 0 else -math.inf)
        status.append("dropped" if t < -T_CRIT_05[len(d) - 2] else "kept")
    rows = []
    for i, (pm, a) in enumerate(zip(grid, first)):
        aucs = a + (_fold_aucs(train, pipes[i], range(burn_in, FOLDS)) if status[i] == "kept" else [])
        desc = ", ".join(f"{p.name}={v}" for p, v in sorted(pm.items(), key=lambda kv: kv[0].name))
        rows.append(("decision_tree", desc, status[i], len(aucs), sum(aucs) / len(aucs)))
    return spark.createDataFrame(rows, "model string, params string, status string, folds int, mean_auc double")


def model_compare(spark: SparkSession, folder: str, band: float = 0.006, iterations: int = 5000,
                  seed: int = 247) -> DataFrame:
    """Paired per-fold AUC differences of tuned logistic regression and tuned
    tree, and the share of bootstrap means of those differences inside
    +/- ``band``.  Resampling runs as a Spark job over (iteration, draw)."""
    use_utc(spark)
    train = stored_split(spark, folder).where(F.col("set") == "train")
    best = {}
    for name, norm in (("logistic_regression", True), ("decision_tree", False)):
        cv, _ = cross_validate(train, name, normalize=norm)
        top = max(range(len(cv.avgMetrics)), key=lambda i: cv.avgMetrics[i])
        tuned = model_specs()[name][0].copy(cv.getEstimatorParamMaps()[top])
        best[name] = Pipeline(stages=[*scaling_stages(norm), tuned])
    a = _fold_aucs(train, best["logistic_regression"], range(FOLDS))
    b = _fold_aucs(train, best["decision_tree"], range(FOLDS))
    diffs = spark.createDataFrame([(f, x - y) for f, (x, y) in enumerate(zip(a, b))], "fold int, diff double")
    draws = spark.range(iterations).withColumnRenamed("id", "iteration") \
        .withColumn("draw", F.explode(F.sequence(F.lit(0), F.lit(FOLDS - 1)))) \
        .withColumn("fold", F.pmod(F.xxhash64(F.lit(seed), "iteration", "draw"), F.lit(FOLDS)).cast("int"))
    means = draws.join(F.broadcast(diffs), "fold").groupBy("iteration").agg(F.avg("diff").alias("m"))
    share = means.agg(F.avg((F.abs(F.col("m")) <= band).cast("double"))).first()[0]
    return diffs.agg(F.avg("diff").alias("mean_diff"), F.stddev_samp("diff").alias("sd_diff"),
                     F.count("diff").alias("folds")) \
        .select(F.lit("logistic_regression - decision_tree").alias("comparison"), "*",
                F.lit(share).cast("double").alias("share_within_band"))


def random_fourier_features(df: DataFrame, n_in: int, dim: int = 100, gamma: float = 0.1, seed: int = 1234,
                            input_col: str = "features", output_col: str = "rff") -> DataFrame:
    """Map vectors to ``dim`` random Fourier features approximating an RBF
    kernel exp(-gamma |x - y|^2): z = sqrt(2/dim) cos(W x + b), W ~ N(0, 2 gamma).

    The (dim x n_in) projection is drawn from ``seed`` in each task (small,
    fixed size) and applied per Arrow batch with numpy in a Pandas UDF."""
    @pandas_udf("array<double>")
    def project(x: pd.Series) -> pd.Series:
        rows = np.vstack(x.to_numpy()) if len(x) else np.zeros((0, n_in))
        return pd.Series(list(fourier_features(rows, gamma, dim, seed)))
    return df.withColumn(output_col, array_to_vector(project(vector_to_array(input_col))))
