"""Propose new client types for clients that the standard rules assign to a catch-all type.

Many of these clients have placeholder names, so they are first clustered by purchasing behaviour.
Their names are then searched for words that predict a segment, which become candidate keywords.
Candidates are validated on holdout clients, using the same substring matching as the rules.
"""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions.client_types import CATCH_ALL_TYPES
from shelfcast.functions.text import distinct_words
from shelfcast.operators.joins import lookup_join, null_safe_join
from shelfcast.operators.ranking import category_rank, category_share, descending_order
from shelfcast.plans.prepare.dimensions import build_clients
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.stored import Outputs
from shelfcast.workspace import materialize

N_SEGMENTS = 8
CLUSTERING_SEED = 42
NO_SALES_SEGMENT = -1

# Behaviour features used for clustering, log-transformed to compress their long tails.
BEHAVIOUR_TRANSFORMS = {
    "mean_demand": "ln(1 + greatest(mean_demand, 0))",
    "sales_per_week": "ln(sales_per_week)",
    "return_pct": "ln(1 + greatest(return_pct, 0))",
}

# Features are scaled so that this many standard deviations equal 1, the weight of the sales channel.
# A different channel therefore adds more distance than any typical difference in volume.
DEVIATIONS_PER_UNIT = 5

# A word is a candidate keyword if it occurs in enough of a segment's client names, most clients with
# the word are in that segment, and this precision is significantly above the segment's base rate.
MIN_KEYWORD_CLIENTS = 5
MIN_KEYWORD_PRECISION = 0.5
MIN_KEYWORD_Z_SCORE = 5.0

# One third of the clients is held out of keyword discovery and used for validation.
HOLDOUT_CONDITION = "pmod(xxhash64(client_id), 3) = 0"

# Type labels for a feature value below, near or above the median of the catch-all clients.
BEHAVIOUR_LABELS = {
    "mean_demand": ("small drops", "medium drops", "large drops"),
    "sales_per_week": ("seldom", "regular", "frequent"),
    "return_pct": ("few returns", "usual returns", "many returns"),
}
BEHAVIOUR_RATIO_THRESHOLD = 1.25


def build_behaviour_features(sales: DataFrame) -> DataFrame:
    """Compute each client's mean demand, sales frequency, return rate and `main_channel`."""
    channel_totals = sales.groupBy("client_id", "channel_id").agg(
        F.expr("count(*) AS n_sales"),
        F.expr("count(demand) AS n_known"),
        F.expr("sum(demand) AS demand"),
        F.expr("sum(sold_units) AS sold"),
        F.expr("sum(returned_units) AS returned"),
        F.expr("min(week) AS first_week"),
        F.expr("max(week) AS last_week"),
    )
    return channel_totals.groupBy("client_id").agg(
        F.expr("try_divide(sum(demand), sum(n_known)) AS mean_demand"),
        F.expr(
            "sum(n_sales) / coalesce(1L + max(last_week) - min(first_week), 1) AS sales_per_week"
        ),
        F.expr("100 * try_divide(sum(returned), sum(sold)) AS return_pct"),
        F.expr("max_by(channel_id, struct(n_sales, channel_id)) AS main_channel"),
    )


def segment_clients(
    clients: DataFrame, behaviour_features: DataFrame, n_segments: int
) -> DataFrame:
    """Add behaviour features, a `vague` flag for catch-all types, and a `segment` to each client.

    K-means is fitted on the catch-all clients only. Classified clients are also assigned a segment,
    to show which standard type each segment resembles.
    """
    flagged = clients.withColumn("vague", F.col("client_type").isin(*CATCH_ALL_TYPES))
    enriched = materialize(null_safe_join(flagged, behaviour_features, ["client_id"]))
    active_clients = enriched.filter("sales_per_week IS NOT NULL")
    inactive_clients = enriched.filter("sales_per_week IS NULL").withColumn(
        "segment", F.lit(NO_SALES_SEGMENT)
    )
    stddev_exprs = [f"stddev_pop({expr})" for expr in BEHAVIOUR_TRANSFORMS.values()]
    n_catch_all, *stddevs = (
        active_clients.filter("vague").selectExpr("count(*)", *stddev_exprs).first()
    )
    if not n_catch_all:
        return inactive_clients

    scaled_columns = {
        f"_{feature}": F.expr(expr) / (DEVIATIONS_PER_UNIT * (stddev or 1.0))
        for (feature, expr), stddev in zip(
            BEHAVIOUR_TRANSFORMS.items(), stddevs, strict=True
        )
    }
    scaled = active_clients.withColumns(scaled_columns)
    hasher = FeatureHasher(
        inputCols=[*scaled_columns, "main_channel"],
        categoricalCols=["main_channel"],
        outputCol="features",
        numFeatures=4096,
    )
    # MLlib's block solver fails when there are fewer distinct points than segments.
    k_means = KMeans(
        k=n_segments,
        predictionCol="segment",
        solver="row",
        tol=1e-3,
        seed=CLUSTERING_SEED,
    )
    clustered = (
        Pipeline(stages=[hasher, k_means]).fit(scaled.filter("vague")).transform(scaled)
    )
    return materialize(
        clustered.select(*inactive_clients.columns).unionByName(inactive_clients)
    )


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Profile each segment of catch-all clients: `proposed_type`, size, behaviour and closest type."""
    profiles = (
        segmented.filter("vague")
        .groupBy("segment")
        .agg(
            F.count("*").alias("n_clients"),
            F.mode("main_channel", deterministic=True).alias("main_channel"),
            *(
                F.percentile_approx(feature, 0.5).alias(feature)
                for feature in BEHAVIOUR_TRANSFORMS
            ),
        )
    )
    classified = segmented.filter(f"NOT vague AND segment != {NO_SALES_SEGMENT}")
    dominant_types = (
        classified.groupBy("segment", "client_type")
        .count()
        .groupBy("segment")
        .agg(F.expr("max_by(client_type, struct(`count`, client_type)) AS resembles"))
    )
    medians = (
        segmented.filter("vague")
        .select(*(F.percentile_approx(c, 0.5) for c in BEHAVIOUR_LABELS))
        .first()
    )
    behaviour_labels = map(_behaviour_label, BEHAVIOUR_LABELS, medians)
    description = F.concat_ws(
        ", ", F.expr("'channel ' || main_channel"), *behaviour_labels
    )
    label = F.when(F.col("segment") == NO_SALES_SEGMENT, "no sales").otherwise(
        description
    )
    duplicate_no = F.row_number().over(
        Window.partitionBy(label).orderBy(*descending_order("n_clients", "segment"))
    )
    label = F.when(duplicate_no == 1, label).otherwise(
        F.format_string("%s (%d)", label, duplicate_no)
    )
    return profiles.join(dominant_types, "segment", "left").select(
        "segment",
        label.alias("proposed_type"),
        "resembles",
        "n_clients",
        category_share("n_clients").alias("pct"),
        "main_channel",
        *BEHAVIOUR_TRANSFORMS,
    )


def _behaviour_label(habit: str, usual: float | None) -> Column:
    low, medium, high = BEHAVIOUR_LABELS[habit]
    ratio = (1 + F.col(habit)) / (1 + max(usual or 0, 0))
    return (
        F.when(ratio < 1 / BEHAVIOUR_RATIO_THRESHOLD, low)
        .when(ratio > BEHAVIOUR_RATIO_THRESHOLD, high)
        .otherwise(medium)
    )


def find_segment_keywords(clients: DataFrame, segments: DataFrame) -> DataFrame:
    """Return one `keyword` row per word that is overrepresented in a segment's client names."""
    words = clients.select(
        "segment", F.explode(distinct_words(F.col("client_name"))).alias("keyword")
    )
    counts = (
        words.groupBy("segment", "keyword")
        .agg(F.count("*").alias("keyword_clients"))
        .withColumn(
            "carriers", F.sum("keyword_clients").over(Window.partitionBy("keyword"))
        )
    )
    base_rates = segments.selectExpr("segment", "pct / 100 AS share")
    scored = lookup_join(counts, base_rates, ["segment"]).selectExpr(
        "segment",
        "keyword",
        "keyword_clients",
        "keyword_clients / carriers AS keyword_precision",
        "try_divide(keyword_clients - carriers * share, sqrt(carriers * share * (1 - share))) AS z",
    )
    candidates = scored.filter(
        (F.col("keyword_clients") >= MIN_KEYWORD_CLIENTS)
        & (F.col("keyword_precision") > MIN_KEYWORD_PRECISION)
        & (F.col("z") >= MIN_KEYWORD_Z_SCORE)
    )
    return candidates.select("segment", "keyword")


def validate_keywords(keywords: DataFrame, clients: DataFrame) -> DataFrame:
    """Keep the keywords above the precision threshold on `clients`, ranked by in-segment matches.

    Rules also match within words, so keywords are evaluated as substrings. Each name is exploded into
    character n-grams of the keyword lengths, which turns the substring search into an equi-join.
    """
    lengths = F.lit(
        keywords.select(F.collect_set(F.length("keyword"))).first()[0]
    ).cast("array<int>")
    words = distinct_words(F.col("client_name"))
    ngrams_expr = """explode(array_distinct(flatten(transform(words, word -> flatten(transform(
        filter(lengths, n -> n <= length(word)),
        n -> transform(sequence(1, length(word) - n + 1), at -> substr(word, at, n)))))))) AS keyword"""
    name_counts = (
        clients.groupBy("segment", "client_name")
        .count()
        .withColumns({"words": words, "lengths": lengths})
    )
    ngrams = name_counts.selectExpr(
        "segment AS found_in", "client_name", "`count`", ngrams_expr
    )
    matches = lookup_join(
        ngrams, keywords, ["keyword"], "inner", spread_by="client_name"
    )
    metrics = matches.groupBy("segment", "keyword").agg(
        F.expr("sum(if(found_in = segment, `count`, 0)) AS keyword_clients"),
        F.expr(
            "sum(if(found_in = segment, `count`, 0)) / sum(`count`) AS keyword_precision"
        ),
    )
    keyword_no = category_rank(
        descending_order("keyword_clients", "keyword"), ["segment"]
    )
    validated = metrics.filter(F.col("keyword_precision") > MIN_KEYWORD_PRECISION)
    return validated.select(keyword_no.alias("keyword_no"), "*")


def build_draft_rules(proposals: DataFrame) -> DataFrame:
    """Convert the proposed keywords to a rule table that the jobs in `rules` can evaluate."""
    by_type = proposals.dropna(subset="keyword").groupBy(
        F.col("proposed_type").alias("type_label")
    )
    return by_type.agg(F.expr("sort_array(collect_list(keyword)) AS keywords")).select(
        category_rank([F.col("type_label")]).cast("bigint").alias("rule_no"),
        "type_label",
        "keywords",
        F.lit(True).alias("counts_as_known"),
    )


def client_type_discovery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_segments: int = N_SEGMENTS,
) -> DataFrame:
    """Segment the catch-all clients by purchasing behaviour and propose keywords for each segment.

    Returns one row per proposed type and keyword, with a null keyword for types that have no validated
    keywords. Types are labelled from their median feature values, and keyword metrics are computed on
    the holdout clients. Also writes each catch-all client's proposed type and a draft rule table.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    clients = build_clients(inputs.client_list)
    segmented = segment_clients(
        clients, build_behaviour_features(inputs.sales), n_segments
    )
    segments = materialize(describe_segments(segmented))
    unclassified = segmented.filter("vague")
    # Each rule runs on the previous rule's output, so a keyword contained in a label would overwrite it.
    labels = F.lit(" ".join(row.proposed_type for row in segments.collect()))
    candidates = find_segment_keywords(
        unclassified.filter(f"NOT {HOLDOUT_CONDITION}"), segments
    ).filter(~labels.contains(F.col("keyword")))
    keywords = validate_keywords(
        materialize(candidates), unclassified.filter(HOLDOUT_CONDITION)
    )
    with_keywords = segments.join(keywords, "segment", "left")
    proposals = outputs.publish("proposed_types", with_keywords.drop("segment"))

    segment_labels = segments.select("segment", "proposed_type")
    members = lookup_join(unclassified, segment_labels, ["segment"])
    outputs.publish(
        "proposed_members", members.select("client_id", "client_type", "proposed_type")
    )
    outputs.publish("proposed_rules", build_draft_rules(proposals))
    return proposals
