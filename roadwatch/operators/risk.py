"""Per-plate speeding risk: weekly features, a next-week label and a
logistic regression trained and applied with Spark ML.

Features for plate p in week w: readings, violations, top and mean speed in
w, and violations in all weeks before w.  The label is whether p speeds in
week w + 1.  Readings are aggregated per (plate, week) before any window,
so a plate with a third of all readings becomes a handful of rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.readings import SPEED_LIMIT, event_day

FEATURES = ["readings", "violations", "max_speed", "avg_speed", "rate", "prior_violations",
            "prior_readings", "prior_weeks"]


def week_start(day):
    """Monday of the day's week."""
    return F.date_sub(day, (F.dayofweek(day) + F.lit(5)) % F.lit(7))


def weekly_features(readings: DataFrame) -> DataFrame:
    """One row per (plate, week) with activity, plus violations before it."""
    usable = (readings.withColumn("day", event_day(F.col("iottimestamp")))
              .where(F.col("licensePlate").isNotNull() & F.col("day").isNotNull())
              .withColumn("week_start", week_start(F.col("day"))))
    weekly = usable.groupBy("licensePlate", "week_start").agg(
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("speed") > F.lit(SPEED_LIMIT), F.lit(1))).alias("violations"),
        F.coalesce(F.max("speed"), F.lit(0)).cast("double").alias("max_speed"),
        F.coalesce(F.avg("speed"), F.lit(0.0)).alias("avg_speed"))
    before = (Window.partitionBy("licensePlate").orderBy("week_start")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (weekly
            .withColumn("rate", F.col("violations") / F.col("readings"))
            .withColumn("prior_violations",
                        F.coalesce(F.sum("violations").over(before), F.lit(0)).cast("double"))
            .withColumn("prior_readings",
                        F.coalesce(F.sum("readings").over(before), F.lit(0)).cast("double"))
            .withColumn("prior_weeks", F.count(F.lit(1)).over(before).cast("double")))


def labelled(features: DataFrame) -> DataFrame:
    """Feature rows with label 1 when the plate speeds in the following week.

    Only weeks whose following week lies wholly inside the data are
    labelled, so a partial last week does not pass for a quiet one.
    """
    nxt = features.select("licensePlate", F.date_sub(F.col("week_start"), 7).alias("week_start"),
                          (F.col("violations") > 0).cast("double").alias("label"))
    last_day = F.lit(features.agg(F.max("last_day")).first()[0])
    return (features.where(F.date_add(F.col("week_start"), 13) <= last_day)
            .join(nxt, ["licensePlate", "week_start"], "left")
            .withColumn("label", F.coalesce(F.col("label"), F.lit(0.0))))


def scoring_rows(features: DataFrame) -> DataFrame:
    """For every plate, its features in the last week of data (zeros when it
    was not seen then) and all of its earlier violations."""
    last = F.lit(features.agg(F.max("week_start")).first()[0]).cast("date")
    earlier = F.col("week_start") < last
    plates = features.groupBy("licensePlate").agg(
        F.sum(F.when(earlier, F.col("violations")).otherwise(0)).cast("double").alias("prior_violations"),
        F.sum(F.when(earlier, F.col("readings")).otherwise(0)).cast("double").alias("prior_readings"),
        F.count(F.when(earlier, F.lit(1))).cast("double").alias("prior_weeks"))
    current = features.where(F.col("week_start") == last).drop(
        "prior_violations", "prior_readings", "prior_weeks", "week_start")
    rows = plates.join(current, "licensePlate", "left")
    return rows.select("licensePlate", last.alias("week_start"),
                       *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in FEATURES])


def risk_pipeline(max_iter: int = 50) -> Pipeline:
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter,
                               regParam=0.01)
    return Pipeline(stages=[assembler, model])


def chance(model: PipelineModel) -> Column:
    """The fitted model as a plain expression over the feature columns.

    Scoring then needs no function objects that would have to travel to the tasks.
    """
    fitted = model.stages[-1]
    logit = F.lit(float(fitted.intercept))
    for name, weight in zip(FEATURES, fitted.coefficients.toArray().tolist()):
        logit = logit + F.lit(weight) * F.col(name)
    return 1 / (1 + F.exp(-logit))


def speeding_risk(readings: DataFrame) -> DataFrame:
    """Train on every labelled plate-week and score each plate's next week."""
    return score_plates(weekly_features(readings).checkpoint())


def score_plates(features: DataFrame, training: DataFrame | None = None) -> DataFrame:
    """Fit on every labelled plate-week of ``features`` and score all plates.

    ``training`` may pass the labelled rows when they are already built.
    """
    model = risk_pipeline().fit(training if training is not None else labelled(features))
    return scoring_rows(features).select("licensePlate", "week_start",
                         F.col("readings").cast("long").alias("readings"),
                         F.col("violations").cast("long").alias("violations"),
                         F.col("prior_violations").cast("long").alias("prior_violations"),
                         chance(model).alias("p_speeding"))


def held_out_auc(data: DataFrame) -> tuple[object, float | None, int]:
    """Fit on all labelled weeks but the last and score that last week.

    ``data`` holds the labelled rows.  Returns the held-out week, its area
    under the ROC curve (None when the week has a single class) and the
    number of training rows.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    held = data.agg(F.max("week_start")).first()[0]
    train = data.where(F.col("week_start") < F.lit(held))
    test = data.where(F.col("week_start") == F.lit(held))
    rows = train.count()
    classes = test.select("label").distinct().count()
    if rows == 0 or classes < 2:
        return held, None, rows
    model = risk_pipeline().fit(train)
    scored = test.select("label", chance(model).alias("chance"))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="chance").evaluate(scored)
    return held, auc, rows
