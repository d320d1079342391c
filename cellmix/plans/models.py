"""Models of immune composition: clusters, principal axes, response prediction and anomaly scores.

Training data are per-sample (or per-subject) percentage vectors derived from the
store by Spark. Fits that need the whole data are distributed (Spark ML's
k-means and logistic regression, or one aggregation of moments); only fixed-size
results (a 5 x 5 covariance, four centroids) ever reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmix.functions.stats import uniform_hash
from cellmix.operators.composition import with_percentages
from cellmix.plans.baseline import baseline_cohort
from cellmix.presets import POPULATIONS
from cellmix.session import materialize, new_work_dir
from cellmix.sources.store import read_table

PCT = [f"pct_{p}" for p in POPULATIONS]


def baseline_points(spark: SparkSession, store: str) -> DataFrame:
    """Baseline cohort rows with a positive total, as five percentages."""
    rows = with_percentages(baseline_cohort(spark, store)).where(F.col("total_count") > 0)
    return rows.select("treatment_id", "subject_id", "response", *PCT)


# --- clusters ---------------------------------------------------------------------------

def _sq_dist(center: list[float]) -> Column:
    return sum(((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(PCT, center)), F.lit(0.0))


def _nearest(centers: list[list[float]]) -> Column:
    """Index of the nearest center (the smaller index on a tie), as a native expression."""
    best_d, best_i = _sq_dist(centers[0]), F.lit(0)
    for i, c in enumerate(centers[1:], start=1):
        d = _sq_dist(c)
        closer = d < best_d
        best_i = F.when(closer, F.lit(i)).otherwise(best_i)
        best_d = F.when(closer, d).otherwise(best_d)
    return best_i


def stable_partition(points: DataFrame, k: int = 4, seed: int = 7, max_rounds: int = 100) -> tuple[DataFrame, list]:
    """A k-means partition in which every point is nearest its own cluster's mean.

    Spark ML's k-means (k-means|| start, distributed Lloyd steps) gives the start;
    assignment and mean steps then repeat until no point changes cluster, with
    clusters renumbered by ascending CD4 percentage and ties to the smaller number.
    A partition that still moves after ``max_rounds`` is an error, never a result.
    An emptied cluster restarts at the point farthest from its own center. Each
    round is one distributed aggregation of k rows.
    """
    # Every round re-reads the points, so they are materialised once.
    points = materialize(points)
    vec = VectorAssembler(inputCols=PCT, outputCol="_features").transform(points)
    model = KMeans(k=k, seed=seed, featuresCol="_features", maxIter=50).fit(vec)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    while len(centers) < k:
        centers.append(list(centers[-1]))
    cd4 = PCT.index("pct_cd4_t_cell")
    last = None
    for _ in range(max_rounds):
        centers.sort(key=lambda c: c[cd4])
        assigned = points.withColumn("cluster", _nearest(centers))
        moved = F.lit(1) if last is None else (_nearest(last) != F.col("cluster")).cast("int")
        stats = {r["cluster"]: r for r in assigned.groupBy("cluster").agg(
            F.sum(moved).alias("moved"), *[F.avg(c).alias(c) for c in PCT]).collect()}
        if not any(r["moved"] for r in stats.values()):
            return assigned.select("treatment_id", F.col("cluster").cast("int").alias("cluster")), centers
        new = []
        for i in range(k):
            if i in stats:
                new.append([float(stats[i][c]) for c in PCT])
            else:
                far = assigned.withColumn("_d", F.lit(0.0))
                for j, c in enumerate(centers):
                    far = far.withColumn("_d", F.when(F.col("cluster") == j, _sq_dist(c)).otherwise(F.col("_d")))
                row = far.orderBy(F.col("_d").desc(), F.col("treatment_id")).first()
                new.append([float(row[c]) for c in PCT] if row else centers[i])
        last, centers = centers, new
    raise RuntimeError(f"points still change cluster after {max_rounds} rounds")


def composition_clusters(spark: SparkSession, store: str, out: str | None = None, k: int = 4) -> DataFrame:
    """Baseline cohort samples grouped into four composition clusters; centroids and sizes are written."""
    points = baseline_points(spark, store).select("treatment_id", *PCT)
    assigned, centers = stable_partition(points, k)
    path = out or new_work_dir(spark, "clusters")
    sizes = {r["cluster"]: r["count"] for r in assigned.groupBy("cluster").count().collect()}
    spark.createDataFrame(
        [(i, int(sizes.get(i, 0)), *c) for i, c in enumerate(centers)],
        "cluster int, size bigint, " + ", ".join(f"{p} double" for p in POPULATIONS),
    ).write.mode("overwrite").parquet(f"{path}/centroids.parquet")
    return assigned


# --- principal axes ----------------------------------------------------------------------------

def covariance(rows: DataFrame, cols: list[str]) -> tuple[int, np.ndarray]:
    """Sample covariance matrix (divisor n - 1) of ``cols`` from one aggregation pass."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, a in enumerate(cols):
        for b in cols[i:]:
            aggs.append(F.covar_samp(a, b).alias(f"{a}__{b}"))
    r = rows.agg(*aggs).first()
    m = np.zeros((len(cols), len(cols)))
    for i, a in enumerate(cols):
        for j, b in enumerate(cols[i:], start=i):
            v = r[f"{a}__{b}"]
            m[i, j] = m[j, i] = np.nan if v is None else v
    return int(r["n"]), m


def principal_axes(rows: DataFrame) -> list[tuple]:
    _, cov = covariance(rows, PCT)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    total = float(np.sum(vals))
    out = []
    for comp, idx in enumerate(order, start=1):
        v = vecs[:, idx]
        v = v / np.linalg.norm(v)
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        out.append((comp, float(vals[idx]), float(vals[idx]) / total if total else None, *map(float, v)))
    return out


def composition_principal_axes(spark: SparkSession, store: str) -> DataFrame:
    """Principal axes of the five percentages over stored samples with a positive total."""
    rows = with_percentages(read_table(spark, store, "treatments")).where(F.col("total_count") > 0)
    return spark.createDataFrame(
        principal_axes(rows),
        "component int, variance double, explained double, " + ", ".join(f"{p} double" for p in POPULATIONS),
    )


# --- response prediction -------------------------------------------------------------------------

def subject_features(spark: SparkSession, store: str) -> DataFrame:
    """Per baseline subject: mean of each percentage over its rows with a positive total, and the label."""
    pts = baseline_points(spark, store)
    per = pts.groupBy("subject_id", "response").agg(*[F.avg(c).alias(c) for c in PCT])
    label = F.when(F.col("response") == "yes", 1.0).when(F.col("response") == "no", 0.0)
    return per.withColumn("label", label)


def _assembled(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=PCT, outputCol="features").transform(df)


def _fit(train: DataFrame):
    return LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100).fit(train)


def response_classifier(spark: SparkSession, store: str, out: str | None = None, seed: int = 11) -> DataFrame:
    """Predict response to miraclib from baseline composition; hold out a seeded fifth of labelled subjects.

    The fitted model and the scores of unassessed subjects are written under ``out``.
    """
    from pyspark.ml.functions import vector_to_array

    feats = _assembled(subject_features(spark, store))
    labelled = F.col("label").isNotNull()
    held = labelled & (uniform_hash(F.lit(seed), F.col("subject_id")) < 0.2)
    feats = materialize(feats.withColumn("held_out", held))
    model = _fit(feats.where(labelled & ~F.col("held_out")))
    scored = model.transform(feats).select(
        "subject_id", "response", "held_out", vector_to_array("probability")[1].alias("p_yes"))
    path = out or new_work_dir(spark, "response_model")
    model.write().overwrite().save(f"{path}/model")
    scored.where(~F.col("response").isin("yes", "no")).write.mode("overwrite").parquet(f"{path}/unassessed_scores.parquet")
    return scored


def response_model_evaluation(spark: SparkSession, store: str, folds: int = 5, seed: int = 11) -> DataFrame:
    """Cross-validated AUC of the response model: seeded folds of labelled subjects, one model per fold."""
    feats = _assembled(subject_features(spark, store)).where(F.col("label").isNotNull())
    feats = feats.withColumn("fold", (F.floor(uniform_hash(F.lit(seed), F.col("subject_id")) * folds) + 1).cast("int"))
    feats = materialize(feats)
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction", metricName="areaUnderROC")
    rows = []
    for f in range(1, folds + 1):
        train, test = feats.where(F.col("fold") != f), feats.where(F.col("fold") == f)
        n_train, n_test = train.count(), test.count()
        auc = evaluator.evaluate(_fit(train).transform(test)) if n_test and n_train else None
        rows.append((f, n_train, n_test, auc))
    return spark.createDataFrame(rows, "fold int, n_train bigint, n_test bigint, auc double")


# --- anomaly model ------------------------------------------------------------------------------------

PSEUDO_COUNT = 0.5


def log_ratios(measures: tuple[str, ...] = POPULATIONS) -> dict[str, Column]:
    """Additive log-ratios of the first four counts against the last, with a pseudo-count for zeros."""
    ref = F.log(F.col(measures[-1]) + F.lit(PSEUDO_COUNT))
    return {f"lr_{m}": F.log(F.col(m) + F.lit(PSEUDO_COUNT)) - ref for m in measures[:-1]}


def composition_anomaly_model(spark: SparkSession, store: str, out: str | None = None) -> DataFrame:
    """Fit a Gaussian model of PBMC compositions (log-ratios) and score every stored sample row.

    Compositions are closed (they total 100), so they are modelled as four
    log-ratios against monocytes. The PBMC mean and covariance come from one
    aggregation; the score is the squared Mahalanobis distance, a native
    expression, with ``flag`` set beyond the chi-square 99.9% point for four
    degrees of freedom. Rows with a total of 0 get no score. The model is written
    under ``out``.
    """
    t = read_table(spark, store, "treatments")
    total = sum((F.col(p) for p in POPULATIONS[1:]), F.col(POPULATIONS[0]))
    lr = t.withColumns(log_ratios()).withColumn("total_count", total)
    cols = list(log_ratios().keys())
    fit_rows = lr.where((F.col("sample_type") == "PBMC") & (F.col("total_count") > 0))
    means = fit_rows.agg(*[F.avg(c).alias(c) for c in cols]).first()
    mu = np.array([means[c] for c in cols], dtype=float)
    _, cov = covariance(fit_rows, cols)
    prec = np.linalg.pinv(cov)
    centered = [F.col(c) - F.lit(float(m)) for c, m in zip(cols, mu)]
    score = sum((F.lit(float(prec[i, j])) * centered[i] * centered[j]
                 for i in range(len(cols)) for j in range(len(cols))), F.lit(0.0))
    score = F.when(F.col("total_count") > 0, score)
    path = out or new_work_dir(spark, "anomaly_model")
    spark.createDataFrame(
        [(c, float(mu[i]), [float(x) for x in prec[i]]) for i, c in enumerate(cols)],
        "feature string, mean double, precision_row array<double>",
    ).write.mode("overwrite").parquet(f"{path}/model.parquet")
    return lr.select(
        "treatment_id", "sample", "sample_type", score.alias("anomaly_score"),
        (score > F.lit(CHI2_4DF_999)).alias("flag"),
    )


# The 99.9% point of the chi-square distribution with four degrees of freedom.
CHI2_4DF_999 = 18.4668


# --- nearest neighbours ---------------------------------------------------------------------------------

def nearest_composition_neighbours(spark: SparkSession, store: str, k: int = 5) -> DataFrame:
    """For each baseline cohort sample, the ``k`` most similar other samples by composition.

    Exact, by regions of similar samples; see :mod:`cellmix.operators.neighbours`.
    """
    from cellmix.operators.neighbours import nearest_neighbours

    pts = baseline_points(spark, store).select("treatment_id", *PCT)
    return nearest_neighbours(pts, "treatment_id", PCT, k=k)


NEAREST_COMPOSITION_NEIGHBOURS_SQL = f"""
WITH b AS (SELECT t.treatment_id, {', '.join(f'CAST(100.0 AS DOUBLE) * t.{p} / NULLIF({" + ".join("t." + q for q in POPULATIONS)}, 0) AS {p}' for p in POPULATIONS)}
  FROM treatments t JOIN patients p ON t.subject_id = p.subject_id JOIN projects pr ON t.subject_id = pr.subject_id
  WHERE p.condition = 'melanoma' AND p.treatment = 'miraclib' AND t.sample_type = 'PBMC'
    AND t.time_from_treatment_start = 0 AND {" + ".join("t." + q for q in POPULATIONS)} > 0),
d AS (SELECT a.treatment_id, c.treatment_id AS neighbour_id,
        sqrt({' + '.join(f'(a.{p} - c.{p}) * (a.{p} - c.{p})' for p in POPULATIONS)}) AS distance
      FROM b a JOIN b c ON a.treatment_id <> c.treatment_id),
r AS (SELECT *, row_number() OVER (PARTITION BY treatment_id ORDER BY distance, neighbour_id) AS rank FROM d)
SELECT treatment_id, CAST(rank AS INTEGER) AS rank, neighbour_id, distance FROM r WHERE rank <= 5
"""
