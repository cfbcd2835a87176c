"""Learned and statistical queries: missing servers, time to merge, similar servers, forecasts.

Each is a distributed Spark job: features are built with DataFrame
operations, models are Spark ML estimators or closed-form aggregates, and
every result carries the held-out quality measure it was checked with.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.keys import iso_instant, utc_date
from fleetlens.llm.components import connected_components
from fleetlens.llm.tables import settled
from fleetlens.operators import merge_requests as mr
from fleetlens.operators.records import latest_by, package_count, records_of_day, resolve_day, winning_records
from fleetlens.plans.inventory import rollup_history, snapshots
from fleetlens.plans.merge_requests import listing, lookups
from fleetlens.sources import read_table

# ---------------------------------------------------------------- missing servers

SERVER_FEATURES = ["package_count", "appearances", "days_known", "gap_days", "recent_share", "managed_flag",
                   "registry_missing"]


def server_day_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reported (uuid, date): history features and whether the uuid misses the next snapshot date."""
    snaps = snapshots(spark, base_dir)
    winners = winning_records(snaps, extra_keys=["snapshot_date"], columns=[
        "managed", package_count(F.col("extraPackages")).alias("package_count")])
    dates = snaps.select("snapshot_date").distinct()
    # One row per snapshot date: a calendar-sized table.
    by_date = Window.orderBy("snapshot_date")
    steps = dates.select("snapshot_date", F.lead("snapshot_date").over(by_date).alias("next_date"),
                         F.row_number().over(by_date).alias("day_no"))
    series = winners.join(F.broadcast(steps), "snapshot_date")
    per_server = Window.partitionBy("uuid").orderBy("snapshot_date")
    so_far = per_server.rowsBetween(Window.unboundedPreceding, 0)
    features = series.select(
        "uuid", "snapshot_date", "next_date", F.col("package_count").cast("double").alias("package_count"),
        F.count(F.lit(1)).over(so_far).cast("double").alias("appearances"),
        (F.col("day_no") - F.min("day_no").over(so_far) + 1).cast("double").alias("days_known"),
        F.coalesce(F.datediff("snapshot_date", F.lag("snapshot_date").over(per_server)), F.lit(0))
        .cast("double").alias("gap_days"),
        F.when(F.col("managed"), 1.0).otherwise(0.0).alias("managed_flag"))
    features = features.withColumn("recent_share", F.col("appearances") / F.col("days_known"))
    registry = read_table(spark, base_dir, "server_registry").select(
        F.col("id").alias("uuid"),
        F.when(F.col("inventory_status") == "MISSING", 1.0).otherwise(0.0).alias("registry_missing"))
    features = features.join(registry, "uuid", "left").na.fill(0.0, ["registry_missing"])
    present = winners.select("uuid", F.col("snapshot_date").alias("next_date"), F.lit(True).alias("_next"))
    labelled = features.join(present, ["uuid", "next_date"], "left").withColumn(
        "label", F.when(F.col("next_date").isNull(), F.lit(None).cast("double"))
        .when(F.col("_next").isNull(), 1.0).otherwise(0.0))
    return labelled.drop("_next")


def _missing_model() -> Pipeline:
    return Pipeline(stages=[VectorAssembler(inputCols=SERVER_FEATURES, outputCol="features"),
                            LogisticRegression(maxIter=50, regParam=0.01)])


def predict_server_missing(spark: SparkSession, base_dir: str, holdout_days: int = 3) -> DataFrame:
    """Probability that each server is absent from the next snapshot, scored on its latest report.

    A logistic regression is fitted on every labelled (server, date) except the
    last ``holdout_days`` labelled dates, which measure it (area under the ROC
    curve, ``holdout_auc``); the scores come from a refit on all labelled rows.
    """
    data = server_day_features(spark, base_dir).persist()
    labelled = data.where(F.col("label").isNotNull())
    holdout = [r[0] for r in labelled.select("snapshot_date").distinct()
               .orderBy(F.desc("snapshot_date")).limit(holdout_days).collect()]  # a few dates
    train = labelled.where(~F.col("snapshot_date").isin(holdout))
    test = labelled.where(F.col("snapshot_date").isin(holdout))
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(_missing_model().fit(train).transform(test))
    latest = data.withColumn("_last", F.max("snapshot_date").over(Window.partitionBy("uuid"))) \
        .where(F.col("snapshot_date") == F.col("_last"))
    scored = _missing_model().fit(labelled).transform(latest)
    return scored.select("uuid", F.col("snapshot_date").alias("last_seen"), "package_count", "appearances",
                         "gap_days", vector_to_array("probability")[1].alias("p_missing"),
                         F.lit(float(auc)).alias("holdout_auc"))


# ---------------------------------------------------------------- time to merge

def merge_request_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge requests with project, author, title, approval count and (for merged ones) hours to merge."""
    mrs = listing(spark, base_dir).join(lookups(spark, base_dir), mr.MR_KEYS, "left")
    hours = mr.merge_hours(mrs)
    return mrs.select(
        "project", "iid", "state", F.coalesce("author", F.lit("-")).alias("author_key"),
        F.coalesce("title", F.lit("")).alias("title_text"),
        F.coalesce(F.size("approvers"), F.lit(-1)).cast("double").alias("approvals"),
        F.length(F.coalesce("title", F.lit(""))).cast("double").alias("title_length"),
        F.when((F.col("state") == "merged") & iso_instant(F.col("created_at")).isNotNull()
               & iso_instant(F.col("merged_at")).isNotNull(), hours).alias("hours"))


MERGE_CELLS = ["project", "approval_state"]


def _fit_merge_medians(train: DataFrame, min_count: int) -> tuple[DataFrame, float]:
    """Median hours per (project, approval state) with at least ``min_count`` merges, and overall."""
    overall = train.agg(F.percentile_approx("hours", 0.5, 10000)).first()[0]
    cells = train.groupBy(*MERGE_CELLS).agg(F.count(F.lit(1)).alias("n"),
                                           F.percentile_approx("hours", 0.5, 10000).alias("cell_median"))
    return cells.where(F.col("n") >= min_count).select(*MERGE_CELLS, "cell_median"), float(overall or 0.0)


def _predict_merge(rows: DataFrame, cells: DataFrame, overall: float) -> DataFrame:
    return rows.join(cells, MERGE_CELLS, "left").withColumn(
        "predicted_hours", F.coalesce(F.col("cell_median"), F.lit(overall)))


def predict_time_to_merge(spark: SparkSession, base_dir: str, holdout_share: float = 0.2,
                          min_count: int = 5) -> DataFrame:
    """Predicted hours to merge for every open merge request.

    The model is the median merge time of the request's project and approval
    state (approved, unapproved, lookup unavailable), falling back to the
    overall median where a cell has fewer than ``min_count`` merges. With few
    and noisy merges this beat tree ensembles on held-out data. It is measured
    on a held-out share of merged requests (``holdout_mae_hours``) against
    always predicting the overall median (``baseline_mae_hours``), then
    refitted on all merged requests.
    """
    data = merge_request_features(spark, base_dir).withColumn("approval_state", F.when(
        F.col("approvals") < 0, "unavailable").when(F.col("approvals") == 0, "unapproved").otherwise("approved")) \
        .persist()
    merged = data.where(F.col("hours").isNotNull())
    train, test = merged.randomSplit([1 - holdout_share, holdout_share], seed=11)
    cells, overall = _fit_merge_medians(train, min_count)
    errors = _predict_merge(test, cells, overall).agg(
        F.avg(F.abs(F.col("hours") - F.col("predicted_hours"))).alias("mae"),
        F.avg(F.abs(F.col("hours") - F.lit(overall))).alias("baseline")).first()
    cells, overall = _fit_merge_medians(merged, min_count)
    opened = data.where(F.col("state") == "opened")
    return _predict_merge(opened, cells, overall).select(
        "project", "iid", "approval_state", "predicted_hours",
        F.lit(errors["mae"]).cast("double").alias("holdout_mae_hours"),
        F.lit(errors["baseline"]).cast("double").alias("baseline_mae_hours"))


# ---------------------------------------------------------------- similar servers

def _signatures(sets: DataFrame, hashes: int) -> DataFrame:
    """MinHash signature per server: for each of ``hashes`` salted hashes, the minimum over its tokens."""
    return sets.groupBy("server").agg(*[
        F.min(F.xxhash64(F.lit(i), F.col("token"))).alias(f"h{i}") for i in range(hashes)])


def similar_groups(sets: DataFrame, bands: int = 20, rows: int = 6, min_similarity: float = 0.8) -> DataFrame:
    """Group servers (``server, token`` rows) that nearly identical token sets link, directly or in a chain.

    Servers with equal sets count as one while links are sought, however many
    there are. MinHash signatures are cut into ``bands`` bands of ``rows``
    hashes, and sets sharing a band value are candidates: each is compared
    with the first of its bucket, and those unlike it with all others there.
    Links are exact Jaccard similarities of ``min_similarity`` or more; 0.2 %
    of the pairs at exactly 0.8 share no bucket. Returns ``server,
    representative, similarity, group_size, tokens`` for groups of two or
    more; the representative is the smallest key, and ``similarity`` to it may
    be lower in a chain.
    """
    servers = settled(sets.groupBy("server").agg(F.sort_array(F.collect_set("token")).alias("members")))
    distinct = settled(servers.select("members").distinct().withColumn("node", F.monotonically_increasing_id()))
    sig = _signatures(distinct.select(F.col("node").alias("server"), F.explode("members").alias("token")), bands * rows)
    buckets = settled(sig.select(F.col("server").alias("node"), F.posexplode(F.array(*[
        F.xxhash64(*[F.col(f"h{b * rows + r}") for r in range(rows)]) for b in range(bands)])).alias("band", "key")))

    firsts = buckets.groupBy("band", "key").agg(F.min("node").alias("first"), F.max("node").alias("last")) \
        .where(F.col("first") < F.col("last")).drop("last")
    placed = buckets.join(firsts, ["band", "key"]).where(F.col("node") != F.col("first"))
    compared = settled(_with_similarity(placed.select(F.col("first").alias("a"), F.col("node").alias("b")), distinct))
    unlike = placed.join(compared.where(F.col("similarity") < min_similarity),
                         (F.col("first") == F.col("a")) & (F.col("node") == F.col("b"))).select("band", "key", "node")
    others = unlike.join(buckets.withColumnRenamed("node", "other"), ["band", "key"]).where(
        F.col("node") != F.col("other")).select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b"))
    links = compared.unionByName(_with_similarity(others, distinct)).where(F.col("similarity") >= min_similarity)

    labelled = servers.join(distinct, "members").join(connected_components(links), "node", "left").select(
        "server", "members", F.coalesce("component", "node").alias("label"))
    # Group sizes by aggregation (combined map-side), not a window: a clone group may be huge.
    groups = labelled.groupBy("label").agg(F.min("server").alias("representative"), F.count(F.lit(1)).alias("group_size")) \
        .where(F.col("group_size") > 1)
    groups = groups.join(servers.select(F.col("server").alias("representative"), F.col("members").alias("first_members")),
                         "representative")
    return labelled.join(groups, "label").select(
        "server", "representative", _jaccard("members", "first_members").alias("similarity"), "group_size",
        F.size("members").cast("bigint").alias("tokens"))


def _jaccard(a: str, b: str) -> Column:
    shared = F.size(F.array_intersect(a, b))
    return shared / (F.size(a) + F.size(b) - shared)


def _with_similarity(pairs: DataFrame, distinct: DataFrame) -> DataFrame:
    """``a, b, similarity``: exact Jaccard similarity of each different pair of nodes."""
    left = distinct.select(F.col("node").alias("a"), F.col("members").alias("members_a"))
    right = distinct.select(F.col("node").alias("b"), F.col("members").alias("members_b"))
    return pairs.distinct().join(left, "a").join(right, "b").select(
        "a", "b", _jaccard("members_a", "members_b").alias("similarity"))


def similar_servers(spark: SparkSession, base_dir: str, day=None, min_similarity: float = 0.8) -> DataFrame:
    """Hosts of one snapshot (default the newest) whose package-name sets are nearly identical.

    A host is a uuid with a host name, so cloned images that share one uuid
    are compared as the separate machines they are.
    """
    snaps = snapshots(spark, base_dir)
    d = resolve_day(snaps, day)
    records = records_of_day(snaps, d, dedup=False).withColumn(
        "server", F.concat_ws("/", F.coalesce("uuid", F.lit("")), F.coalesce("naam", F.lit(""))))
    hosts = latest_by(records.select("server", "received_at", "source_file", "record_no", "extraPackages"),
                      ["server"], ["received_at", "source_file", "record_no"])
    sets = hosts.select("server", F.explode("extraPackages.name").alias("token")).where(F.col("token").isNotNull())
    groups = similar_groups(sets, min_similarity=min_similarity)
    return groups.withColumn("snapshot_date", F.lit(d))


# ---------------------------------------------------------------- forecasts

def trend_forecast(daily: DataFrame, key: str, weeks: int = 4, holdout_days: int = 7) -> DataFrame:
    """Least-squares daily trend per ``key`` over ``(key, day, y)`` rows, projected ``weeks`` ahead.

    The fit per key uses five running sums (n, Σx, Σy, Σxy, Σx²), so it is one
    aggregation however long the history. It is checked by refitting without
    the last ``holdout_days`` days: ``holdout_mae`` is the refit's mean absolute
    error on those days and ``naive_mae`` that of repeating each key's last
    fitted value.
    """
    last_day = daily.agg(F.max("day")).first()[0]
    if last_day is None:
        raise ValueError("no history to forecast from")
    daily = daily.withColumn("x", F.datediff("day", F.lit(last_day)).cast("double"))

    def fit(rows: DataFrame) -> DataFrame:
        sums = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
                                     F.sum(F.col("x") * F.col("y")).alias("sxy"),
                                     F.sum(F.col("x") * F.col("x")).alias("sxx"))
        denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
        slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(0.0)
        return sums.select(key, slope.alias("slope"),
                           ((F.col("sy") - slope * F.col("sx")) / F.col("n")).alias("intercept"))

    cutoff = -float(holdout_days)
    early = daily.where(F.col("x") <= cutoff)
    last_fit = early.groupBy(key).agg(F.max_by("y", "x").alias("last_y"))
    check = daily.where(F.col("x") > cutoff).join(fit(early), key, "left").join(last_fit, key, "left")
    errors = check.agg(
        F.avg(F.abs(F.col("y") - (F.col("intercept") + F.col("slope") * F.col("x")))).alias("holdout_mae"),
        F.avg(F.abs(F.col("y") - F.col("last_y"))).alias("naive_mae")).first()
    ahead = fit(daily).select(key, "slope", "intercept", F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("week"))
    x = (F.col("week") * 7).cast("double")
    return ahead.select(
        key, F.date_add(F.lit(last_day), (F.col("week") * 7).cast("int")).alias("week_end"),
        F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * x).alias("forecast_entries"),
        F.col("slope").alias("daily_trend"),
        F.lit(errors["holdout_mae"]).cast("double").alias("holdout_mae"),
        F.lit(errors["naive_mae"]).cast("double").alias("naive_mae"))


def package_count_forecast(spark: SparkSession, base_dir: str, weeks: int = 4, holdout_days: int = 7) -> DataFrame:
    """Forecast package entries per owner for the coming weeks from the daily rollup history."""
    daily = rollup_history(spark, base_dir).groupBy("owner", utc_date(F.col("run_timestamp")).alias("day")).agg(
        F.sum("package_count").cast("double").alias("y"))
    return trend_forecast(daily, "owner", weeks, holdout_days)


__all__ = ["predict_server_missing", "predict_time_to_merge", "similar_groups", "similar_servers",
           "trend_forecast", "package_count_forecast"]
