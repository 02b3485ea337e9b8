"""Member models learned from the stored feeds: reading attribution, imputation, profiles, forecasts.

All four are distributed Spark jobs: windows partitioned by member (bounded by
calendar days of history), aggregates with map-side combining, and Spark ML
estimators that train over the whole population without collecting rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegrid.operators.daily import daily_health
from pulsegrid.plans.common import stored
from pulsegrid.plans.trends import surrounding_days, weekly_summary
from pulsegrid.session import Staging


def household_reading_split(spark: SparkSession, data_dir: str, half_window_days: int = 15,
                            limit: float = 0.10) -> DataFrame:
    """Label each weigh-in as the member's own or another household member's.

    Pass one takes the median of all readings within ``half_window_days``
    either side; readings more than ``limit`` (as a share) away from it are set
    aside. Pass two recomputes the median over the remaining readings only, so
    a second person who weighs in often cannot drag the member's reference, and
    labels every reading against that. Only readings with ``own`` true should
    feed the daily view.
    """
    readings, window, own = surrounding_days(
        stored(spark, data_dir, "weight").select("user_id", "measured_at", "weight_kg", "grpid"), half_window_days)
    near = F.abs(F.col("weight_kg") - F.col("_ref1")) <= limit * F.col("_ref1")
    p1 = (readings.select("*", own.alias("_own"), F.percentile("weight_kg", F.lit(0.5)).over(window).alias("_ref1"))
          .where("_own").drop("_own", "_us", "_stretch").withColumn("_kept", F.when(near, F.col("weight_kg"))))
    readings, window, own = surrounding_days(p1, half_window_days)
    p2 = readings.select(
        "*", own.alias("_own"), F.percentile("_kept", F.lit(0.5)).over(window).alias("reference_kg"),
        F.count("_kept").over(window).cast("int").alias("own_readings")).where("_own")
    ref = F.coalesce(F.col("reference_kg"), F.col("_ref1"))
    return p2.select(
        "user_id", "measured_at", "weight_kg", "grpid",
        ref.alias("reference_kg"),
        (F.abs(F.col("weight_kg") - ref) <= limit * ref).alias("own"),
        "own_readings",
    )


def daily_health_own_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily health view built from each member's own weigh-ins, without those of others on the same scale."""
    return daily_health(
        household_reading_split(spark, data_dir).where("own"), stored(spark, data_dir, "steps"),
        stored(spark, data_dir, "heart"), stored(spark, data_dir, "sleep"))


def missing_steps_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every calendar day of each member's steps history, with missing days estimated.

    A stored day keeps its greatest stored count. A missing day inside the
    member's span gets the member's mean for that weekday, or the member's
    overall mean when that weekday never occurs.
    """
    s = stored(spark, data_dir, "steps").where(F.col("date").isNotNull())
    days = s.groupBy("user_id", "date").agg(F.max("steps").alias("steps"))
    dow = days.withColumn("dow", F.dayofweek("date"))
    by_dow = dow.groupBy("user_id", "dow").agg(F.avg("steps").alias("dow_mean"))
    overall = days.groupBy("user_id").agg(F.avg("steps").alias("user_mean"),
                                          F.min("date").alias("lo"), F.max("date").alias("hi"))
    cal = overall.select("user_id", "user_mean",
                         F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date"))
    cal = cal.withColumn("dow", F.dayofweek("date"))
    out = cal.join(days, ["user_id", "date"], "left").join(by_dow, ["user_id", "dow"], "left")
    estimate = F.round(F.coalesce(F.col("dow_mean"), F.col("user_mean"))).cast("bigint")
    return out.select(
        "user_id", "date",
        F.coalesce(F.col("steps"), estimate).alias("steps"),
        F.col("steps").isNull().alias("imputed"),
    )


PROFILE_FEATURES = ("avg_steps", "avg_asleep", "avg_resting_hr", "active_weeks")


def member_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member: mean weekly steps, sleep and resting heart rate, and weeks with data."""
    w = weekly_summary(spark, data_dir)
    return w.groupBy("user_id").agg(
        F.avg("avg_steps").alias("avg_steps"),
        F.avg("avg_asleep").alias("avg_asleep"),
        F.avg("avg_resting_hr").alias("avg_resting_hr"),
        F.count("*").cast("double").alias("active_weeks"),
    )


def activity_clusters(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Group members into ``k`` activity profiles with k-means on standardised weekly patterns.

    Missing feeds are filled with the population mean before scaling, so a
    member without a scale or tracker still gets a profile; a feed that nobody
    has counts as zero. Fewer distinct profiles than ``k`` leave clusters unused.
    """
    prof = Staging(spark, "profiles").write(member_profiles(spark, data_dir), "profiles")
    means = prof.agg(*(F.avg(c).alias(c) for c in PROFILE_FEATURES)).first()
    filled = prof.withColumns({f"{c}_f": F.coalesce(c, F.lit(means[c] or 0.0)) for c in PROFILE_FEATURES})
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=[f"{c}_f" for c in PROFILE_FEATURES], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        KMeans(featuresCol="_x", predictionCol="cluster", k=k, seed=seed),
    ])
    return pipe.fit(filled).transform(filled).select("user_id", F.col("cluster").cast("int").alias("cluster"),
                                        *PROFILE_FEATURES)


FORECAST_FEATURES = ("hr_prev", "hr_mean_7d", "hr_mean_28d", "steps_prev", "asleep_prev")


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member and day: the resting rate and features known by the end of the day before.

    A day's features are the rate of the latest earlier day, trailing 7- and
    28-day mean rates ending the day before, the steps of the day before and
    the sleep of the night dated that day (the night before it).
    """
    h = stored(spark, data_dir, "heart").where(F.col("date").isNotNull()).groupBy("user_id", "date").agg(
        F.avg("resting_hr").alias("hr"))
    s = stored(spark, data_dir, "steps").where(F.col("date").isNotNull()).groupBy("user_id", "date").agg(
        F.max("steps").cast("double").alias("steps"))
    z = stored(spark, data_dir, "sleep").where(F.col("date").isNotNull()).groupBy("user_id", "date").agg(
        F.max("minutes_asleep").cast("double").alias("asleep"))
    day = F.unix_date("date")
    w = Window.partitionBy("user_id").orderBy(day)
    feats = h.withColumn("_d", day).select(
        "user_id", "date", "hr",
        F.lag("hr").over(w).alias("hr_prev"),
        F.avg("hr").over(w.rangeBetween(-7, -1)).alias("hr_mean_7d"),
        F.avg("hr").over(w.rangeBetween(-28, -1)).alias("hr_mean_28d"),
    )
    prev_steps = s.select("user_id", F.date_add("date", 1).alias("date"), F.col("steps").alias("steps_prev"))
    feats = feats.join(prev_steps, ["user_id", "date"], "left").join(
        z.select("user_id", "date", F.col("asleep").alias("asleep_prev")), ["user_id", "date"], "left")
    return feats


def _forecast_pipeline(features: list[str]) -> Pipeline:
    return Pipeline(stages=[
        Imputer(inputCols=features, outputCols=[f"{c}_f" for c in features]),
        VectorAssembler(inputCols=[f"{c}_f" for c in features], outputCol="_x"),
        LinearRegression(featuresCol="_x", labelCol="hr", predictionCol="forecast_hr", regParam=0.1),
    ])


def fit_forecaster(train: DataFrame):
    """Fit the next-day model on rows with a known previous rate, without features that no row has."""
    train = train.where(F.col("hr_prev").isNotNull())
    known = train.agg(*(F.count(c).alias(c) for c in FORECAST_FEATURES)).first()
    return _forecast_pipeline([c for c in FORECAST_FEATURES if known[c]]).fit(train)


def resting_hr_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's forecast resting heart rate for the day after their latest stored rate.

    One linear model is trained across all members on (previous rate, 7- and
    28-day trailing means, previous day's steps, previous night's sleep); the
    forecast row's features are those known at the end of the member's last day.
    """
    feats = forecast_features(spark, data_dir)
    model = fit_forecaster(feats)
    h = stored(spark, data_dir, "heart").where(F.col("date").isNotNull()).groupBy("user_id", "date").agg(
        F.avg("resting_hr").alias("hr"))
    s = stored(spark, data_dir, "steps").where(F.col("date").isNotNull()).groupBy("user_id", "date").agg(
        F.max("steps").cast("double").alias("steps"))
    z = stored(spark, data_dir, "sleep").where(F.col("date").isNotNull()).groupBy("user_id", "date").agg(
        F.max("minutes_asleep").cast("double").alias("asleep"))
    last = h.groupBy("user_id").agg(F.max("date").alias("last_date"))
    hist = h.join(last, "user_id").withColumn("_age", F.date_diff("last_date", "date"))
    nxt = hist.groupBy("user_id", "last_date").agg(
        F.max_by("hr", "date").alias("hr_prev"),
        F.avg(F.when(F.col("_age") < 7, F.col("hr"))).alias("hr_mean_7d"),
        F.avg(F.when(F.col("_age") < 28, F.col("hr"))).alias("hr_mean_28d"),
    ).withColumn("date", F.date_add("last_date", 1))
    nxt = nxt.join(s.select("user_id", F.date_add("date", 1).alias("date"), F.col("steps").alias("steps_prev")),
                   ["user_id", "date"], "left")
    nxt = nxt.join(z.select("user_id", "date", F.col("asleep").alias("asleep_prev")), ["user_id", "date"], "left")
    nxt = nxt.withColumn("hr", F.lit(None).cast("double"))
    return model.transform(nxt).select(
        "user_id", F.col("date").alias("forecast_date"), "forecast_hr", "hr_prev", "hr_mean_7d")
