"""Learned views of the ledger: a scam-address scorer, behaviour clusters
and a daily transfer forecast.

Features are aggregated by Spark from the transfers (two aggregation levels,
so distinct counterparts are counted without a distinct aggregate per row);
models are Spark ML estimators trained on those feature rows, so both the
features and the training scale out with the ledger.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.address import normalize_address, pack_address, unpack_address
from ledgerlens.functions.time import SECONDS_PER_DAY, epoch_day_number
from ledgerlens.operators.joins import broadcast_if_bounded
from ledgerlens.session import reliable_checkpoint

ETHER = 10 ** 18


# Addresses on at least this share of all transfers are summed in this many parts.
BUSY_SHARE = 0.002
BUSY_PARTS = 64


def _side_totals(tx: DataFrame, address: str, other: str, busy: list[int]) -> DataFrame:
    """Totals of the transfers on one side of each ``address``, with the number
    of its distinct counterparts; one row per address, a few if it is busy.

    Every transfer is shuffled once, as few bytes, to where its address is
    summed.  Summing pairs of addresses before the shuffle would hold nearly
    all transfers in memory and save little, as most pairs meet once.
    Counterparts are told apart by a 64-bit hash; ``busy`` lists the hashes of
    busy addresses.
    """
    other_id = F.when(F.col(other).isNotNull(), F.xxhash64(other))
    part = F.when(F.xxhash64(address).isin(busy), F.pmod(other_id, F.lit(BUSY_PARTS))).otherwise(0)
    transfers = tx.where(F.col(address).isNotNull()).select(
        pack_address(address).alias(address), part.alias("part"), other_id.alias("other"),
        (F.col("value").cast("double") / ETHER).alias("ether"), F.col("gas_price").cast("double").alias("gas_price"),
        "block_timestamp").repartition(address, "part")
    per_other = transfers.groupBy(address, "part", "other").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("ether").alias("ether"),
        F.count_if(F.col("ether") == 0).alias("zero"),
        F.sum("gas_price").alias("gp_sum"),
        F.count("gas_price").alias("gp_n"),
        F.min("block_timestamp").alias("first_ts"),
        F.max("block_timestamp").alias("last_ts"))
    return per_other.groupBy(F.col(address).alias("address"), "part").agg(
        *[F.sum(c).alias(c) for c in ("n", "ether", "zero", "gp_sum", "gp_n")], F.count("other").alias("others"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))


def address_features(tx: DataFrame) -> DataFrame:
    """Behaviour of every address from its transfers, both roles.

    Columns: ``address``, counts and Wei in and out, distinct counterparts
    each way, share of zero-value incoming transfers, mean incoming gas
    price, and the first and last time seen.
    """
    hashes = tx.select(F.xxhash64("from_address").alias("sender"), F.xxhash64("to_address").alias("recipient"))
    senders, recipients = hashes.stat.freqItems(["sender", "recipient"], BUSY_SHARE).first()
    received = _side_totals(tx, "to_address", "from_address", recipients).select(
        "address", F.col("n").alias("in_count"), F.col("ether").alias("in_ether"), F.col("others").alias("senders"),
        F.col("zero").alias("in_zero"), F.col("gp_sum").alias("in_gp_sum"), F.col("gp_n").alias("in_gp_n"),
        "first_ts", "last_ts")
    sent = _side_totals(tx, "from_address", "to_address", senders).select(
        "address", F.col("n").alias("out_count"), F.col("ether").alias("out_ether"), F.col("others").alias("recipients"),
        "first_ts", "last_ts")
    none = F.lit(0)
    return received.unionByName(sent, allowMissingColumns=True).groupBy("address").agg(
        F.coalesce(F.sum("in_count"), none).alias("in_count"),
        F.coalesce(F.sum("out_count"), none).alias("out_count"),
        F.coalesce(F.sum("in_ether"), F.lit(0.0)).alias("in_ether"),
        F.coalesce(F.sum("out_ether"), F.lit(0.0)).alias("out_ether"),
        F.coalesce(F.sum("senders"), none).alias("senders"),
        F.coalesce(F.sum("recipients"), none).alias("recipients"),
        F.coalesce(F.sum("in_zero"), none).alias("in_zero"),
        F.sum("in_gp_sum").alias("in_gp_sum"),
        F.sum("in_gp_n").alias("in_gp_n"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts")).withColumn("address", unpack_address("address"))


FEATURE_COLUMNS = [
    "log_in_count", "log_out_count", "log_in_ether", "log_out_ether", "log_senders",
    "log_recipients", "zero_share", "log_gas_price", "log_active_days", "out_in_ratio",
    "senders_per_transfer",
]


def feature_vector_columns(feats: DataFrame) -> DataFrame:
    """Scale-free numeric features (logs and ratios) of :func:`address_features`."""
    days = (F.col("last_ts") - F.col("first_ts")).cast("double") / SECONDS_PER_DAY
    return feats.select(
        "*",
        F.log1p("in_count").alias("log_in_count"),
        F.log1p("out_count").alias("log_out_count"),
        F.log1p("in_ether").alias("log_in_ether"),
        F.log1p("out_ether").alias("log_out_ether"),
        F.log1p("senders").alias("log_senders"),
        F.log1p("recipients").alias("log_recipients"),
        F.coalesce(F.try_divide("in_zero", "in_count"), F.lit(0.0)).alias("zero_share"),
        F.coalesce(F.log1p(F.try_divide("in_gp_sum", "in_gp_n") / 1e9), F.lit(0.0)).alias("log_gas_price"),
        F.coalesce(F.log1p(days), F.lit(0.0)).alias("log_active_days"),
        (F.log1p("out_ether") - F.log1p("in_ether")).alias("out_in_ratio"),
        F.coalesce(F.try_divide("senders", "in_count"), F.lit(0.0)).alias("senders_per_transfer"))


HELD_OUT_LAST_CHARS = ("a", "b", "c", "d")


def scam_address_classifier(tx: DataFrame, scams: DataFrame, min_transfers: int = 5,
                            seed: int = 7) -> DataFrame:
    """Score recipients in [0, 1] by how much they behave like reported scam
    addresses.

    Candidates are recipients with at least ``min_transfers`` transfers;
    ``label`` is 1 for addresses on the watch list (trimmed, lower-cased).
    Addresses ending in a, b, c or d are held out: the model (gradient
    boosted trees on behaviour features) never sees their labels, so the
    held-out scores measure how well it generalises.
    """
    flagged = (scams.select(normalize_address("index").alias("address"))
               .where(F.col("address").isNotNull()).distinct())
    feats = feature_vector_columns(address_features(tx)).where(F.col("in_count") >= min_transfers)
    # Materialised once: training reads it several times and scoring once more.
    labelled = reliable_checkpoint(
        feats.join(broadcast_if_bounded(flagged.withColumn("flag", F.lit(1))), "address", "left")
        .withColumn("label", F.coalesce("flag", F.lit(0)).cast("int"))
        .withColumn("held_out", F.substring("address", -1, 1).isin(*HELD_OUT_LAST_CHARS))
        .select("address", "label", "held_out", *FEATURE_COLUMNS))
    assembler = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features")
    train = labelled.where(~F.col("held_out"))
    positives = train.agg(F.sum("label").alias("p"), F.count(F.lit(1)).alias("n")).first()
    pos = positives["p"] or 0
    weight = (positives["n"] - pos) / pos if pos else 1.0
    weighted = train.withColumn("w", F.when(F.col("label") == 1, F.lit(float(weight))).otherwise(1.0))
    model = Pipeline(stages=[
        assembler,
        GBTClassifier(featuresCol="features", labelCol="label", weightCol="w", maxDepth=3,
                      maxIter=40, stepSize=0.1, seed=seed),
    ]).fit(weighted)
    scored = model.transform(labelled)
    return scored.select("address", "label", "held_out",
                         vector_to_array("probability")[1].alias("score"))


def name_clusters(profiles: list[dict]) -> dict[int, str]:
    """Names for k-means clusters from their mean features (one dict per
    cluster): the cluster mining most blocks is 'miner' (if it mines at all),
    then the one with most counterparts is 'exchange', the least active of
    the rest is 'idle', and any others are 'trader'."""
    names: dict[int, str] = {}
    left = {p["cluster"]: p for p in profiles}
    if left:
        miner = max(left.values(), key=lambda p: p["mined"])
        if miner["mined"] > 0:
            names[miner["cluster"]] = "miner"
            left.pop(miner["cluster"])
    if left:
        hub = max(left.values(), key=lambda p: p["counterparts"])
        names[hub["cluster"]] = "exchange"
        left.pop(hub["cluster"])
    if left:
        idle = min(left.values(), key=lambda p: p["activity"])
        names[idle["cluster"]] = "idle"
        left.pop(idle["cluster"])
    for c in left:
        names[c] = "trader"
    return names


def address_behaviour_clusters(tx: DataFrame, blocks: DataFrame, k: int = 4,
                               seed: int = 7) -> DataFrame:
    """Group addresses into ``k`` behaviour clusters (k-means on standardised
    volume, counterpart, timing and mining features) and name them miner,
    exchange, idle or trader from the clusters' mean features.

    Columns: ``address``, ``cluster``, ``profile`` and the raw features that
    describe the address.  Only the k cluster means reach the driver.
    """
    feats = feature_vector_columns(address_features(tx))
    mined = blocks.groupBy(F.col("miner").alias("address")).agg(F.count(F.lit(1)).alias("blocks_mined"))
    with_mined = (feats.join(mined, "address", "full")
                  .fillna(0, subset=["in_count", "out_count", "senders", "recipients", "blocks_mined"])
                  .fillna(0.0))
    cols = FEATURE_COLUMNS + ["log_blocks_mined"]
    # Materialised once: k-means reads it every iteration and scoring once more.
    data = reliable_checkpoint(with_mined.withColumn("log_blocks_mined", F.log1p("blocks_mined")))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
    ]).fit(data)
    out = model.transform(data).withColumn("cluster", F.col("cluster").cast("int"))
    profiles = out.groupBy("cluster").agg(
        F.avg("log_blocks_mined").alias("mined"),
        F.avg(F.col("log_senders") + F.col("log_recipients")).alias("counterparts"),
        F.avg(F.col("log_in_count") + F.col("log_out_count")).alias("activity")).collect()
    names = name_clusters([r.asDict() for r in profiles])
    spark = tx.sparkSession
    lookup = spark.createDataFrame(sorted(names.items()), "cluster int, profile string")
    return out.join(F.broadcast(lookup), "cluster", "left").select(
        "address", "cluster", "profile", "in_count", "out_count", "in_ether", "out_ether",
        "senders", "recipients", F.col("blocks_mined").cast("bigint"),
        ((F.col("last_ts") - F.col("first_ts")) / SECONDS_PER_DAY).alias("active_days"))


def daily_transaction_forecast(tx: DataFrame, horizon_days: int = 28,
                               half_life_days: float = 120) -> DataFrame:
    """Forecast daily transfer counts for ``horizon_days`` after the last day.

    Fits, with Spark ML linear regression, the daily count on a linear trend
    and weekday effects over the whole calendar since the first day with
    transfers (empty days count 0).  A day weighs half as much as one
    ``half_life_days`` later, so the trend follows recent months.  Returns the
    forecast with a band of two residual standard deviations, clipped at 0.  Columns: ``day``, ``forecast``,
    ``lower``, ``upper``.
    """
    daily = (tx.where(F.col("block_timestamp").isNotNull())
             .groupBy(epoch_day_number("block_timestamp").alias("d"))
             .agg(F.count(F.lit(1)).alias("n")))
    bounds = daily.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("d"),
                             F.pow(F.lit(0.5), (F.col("hi") - F.col("d")) / half_life_days).alias("w"))
    hist = calendar.join(daily, "d", "left").select(
        "d", "w", F.coalesce("n", F.lit(0)).cast("double").alias("y"))
    future = bounds.select(F.explode(F.sequence(F.col("hi") + 1, F.col("hi") + horizon_days)).alias("d"))

    def design(df: DataFrame) -> DataFrame:
        wd = F.weekday(F.date_from_unix_date("d"))
        return df.select("*", *[(wd == i).cast("double").alias(f"wd{i}") for i in range(6)],
                         F.col("d").cast("double").alias("t"))

    assembler = VectorAssembler(inputCols=["t"] + [f"wd{i}" for i in range(6)], outputCol="features")
    model = Pipeline(stages=[assembler, LinearRegression(featuresCol="features", labelCol="y", weightCol="w")]).fit(design(hist))
    sigma = float(model.stages[-1].summary.rootMeanSquaredError)
    pred = model.transform(design(future))
    p = F.col("prediction")
    zero = F.lit(0.0)
    return pred.select(
        F.date_format(F.date_from_unix_date("d"), "yyyy-MM-dd").alias("day"),
        F.greatest(p, zero).alias("forecast"),
        F.greatest(p - 2 * sigma, zero).alias("lower"),
        F.greatest(p + 2 * sigma, zero).alias("upper"))
