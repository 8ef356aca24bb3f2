"""Weight documents so that a corpus mixes domains in given shares.

A table of labelled documents trains a classifier, which gives every document
a probability for each domain. Projected-gradient least squares then finds a
nonnegative rate for every document (how often to read it, on average) such
that the expected tokens of each domain match the target shares. Membership is
soft: a document between two domains counts towards both. A domain with a
target of 0 is unwanted: documents that most likely belong to it get rate 0,
since soft shares alone can leave them a small positive one. Everything runs
as DataFrame expressions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import corpus
from candlewick.session import reliable

DOMAINS = ["clean", "poor", "toxic"]
# Shares of the tokens that training should read from each domain.
TARGETS = {"clean": 0.96, "poor": 0.04, "toxic": 0.0}

FEATURES = 1 << 14
# Bound of the labelled sample that the classifier learns from.
SAMPLE_ROWS = 4000
LEAST_DOCS = 10  # words in fewer documents of the sample say nothing
STEPS = 30
TOLERANCE = 0.002


def labelled_domain() -> Column:
    """The domain that a row of labels (quality, toxic) stands for; null if they are missing."""
    return F.when(F.col("toxic") == 1, F.lit("toxic")).when(F.col("quality") == 0, F.lit("poor")).when(
        F.col("quality") == 1, F.lit("clean"))


def tokens(text: Column) -> Column:
    """Lower-case words and runs of symbols of a text, none for null."""
    spaced = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"([^\p{L}\p{N}\s]+)", " $1 ")
    return F.filter(F.split(spaced, r"\s+"), lambda w: w != "")


def train(docs: DataFrame, labels: DataFrame, domains: list[str], rows: int = SAMPLE_ROWS) -> PipelineModel | None:
    """A classifier of documents from about ``rows`` of the labelled ones; None if no text is labelled.

    ``labels`` has doc_id and domain. The sample is chosen by a hash of the id.
    """
    known = labels.where(F.col("domain").isin(domains)).select("doc_id", "domain")
    share = rows / max(known.count(), 1)
    if share < 1:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    number = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    sample = reliable(docs.where("text is not null").join(F.broadcast(known), "doc_id")
                      .select(tokens(F.col("text")).alias("tokens"), number.cast("double").alias("label")))
    if sample.isEmpty():
        return None
    return Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="present", numFeatures=FEATURES, binary=True),
        IDF(inputCol="present", outputCol="weighted", minDocFreq=LEAST_DOCS),
        Normalizer(inputCol="weighted", outputCol="features"),
        LogisticRegression(maxIter=40, regParam=1e-5, family="multinomial", standardization=False)]).fit(sample)


def memberships(docs: DataFrame, model: PipelineModel | None, domains: list[str]) -> DataFrame:
    """``docs`` with n_tokens and share, the probability of each domain in order.

    Without a model, and for texts without tokens, all domains are equally likely.
    """
    rows = docs.withColumn("tokens", tokens(F.col("text"))).withColumn("n_tokens", F.size("tokens").cast("long"))
    even = F.array(*[F.lit(1.0 / len(domains))] * len(domains))
    if model is None:
        return rows.withColumn("share", even).drop("tokens")
    scored = vector_to_array("probability")
    # A class that the sample lacks at the end of the list has no probability.
    given = F.transform(F.array(*map(F.lit, range(len(domains)))), lambda k: F.coalesce(F.get(scored, k), F.lit(0.0)))
    return (model.transform(rows).withColumn("share", F.when(F.col("n_tokens") > 0, given).otherwise(even))
            .drop("tokens", "present", "weighted", "features", "rawPrediction", "probability", "prediction"))


def unwanted(share: Column, targets: list[float]) -> Column:
    """Whether a domain with target 0 is likelier than every other. Equal shares, as of empty texts, are not."""
    def most(ks: list[int]) -> Column:
        return F.array_max(F.array(F.lit(0.0), *[F.get(share, F.lit(k)) for k in ks]))
    return most([k for k, t in enumerate(targets) if not t]) > most([k for k, t in enumerate(targets) if t])


def rate(share: Column, steps: list[list[float]], targets: list[float]) -> Column:
    """A document's rate after these gradient steps from 1, never below 0, and 0 for unwanted documents."""
    value = F.lit(1.0)
    for step in steps:
        pull = F.lit(0.0)
        for k, size in enumerate(step):
            pull = pull + F.get(share, F.lit(k)) * F.lit(size)
        value = F.greatest(F.lit(0.0), value - pull)
    return F.when(unwanted(share, targets), 0.0).otherwise(value)


def fit_rates(members: DataFrame, targets: list[float]) -> list[list[float]]:
    """The gradient steps that bring the domains' expected tokens to their target shares.

    ``members`` has n_tokens and share. All documents take part in every step;
    only one sum for each domain comes back. A document's rate follows from the
    steps and its own shares, so nothing is stored between steps. Domains
    without any tokens cannot be raised and are left out of the match.
    Unwanted documents count towards the size of the corpus only, so the others
    are read more often in their place.
    """
    def totals(steps: list[list[float]]) -> list[float]:
        weighted = members.select("n_tokens", "share", (
            F.col("n_tokens") * rate(F.col("share"), steps, targets)).alias("weight"))
        row = weighted.agg(*[F.sum(F.col("weight") * F.get("share", F.lit(k))) for k in range(len(targets))],
                           F.sum("n_tokens")).first()
        return [float(v or 0) for v in row]

    *start, everything = totals([])
    if not everything:
        return []
    steps: list[list[float]] = []
    now = start
    while len(steps) < STEPS:
        gaps = [a - t * everything if s else 0.0 for a, s, t in zip(now, start, targets, strict=True)]
        if max(map(abs, gaps)) <= TOLERANCE * everything:
            break
        # Scaled by the domain's own size, a full step is never too long.
        steps.append([g / s if s else 0.0 for g, s in zip(gaps, start, strict=True)])
        *now, _ = totals(steps)
    return steps


def mix(docs: DataFrame, labels: DataFrame, targets: dict[str, float] | None = None) -> DataFrame:
    """doc_id, n_tokens, share (by domain, in the order of ``targets``) and rate of every document.

    ``labels`` has doc_id and domain. One row per input row. A null or empty
    text has no tokens; its rate follows from equal shares and changes no total.
    """
    targets = targets or TARGETS
    domains = list(targets)
    rows = docs.select("doc_id", "text")
    members = reliable(memberships(rows, train(rows, labels, domains), domains).drop("text"))
    shares = list(targets.values())
    steps = fit_rates(members, shares)
    return members.select("doc_id", "n_tokens", "share", rate(F.col("share"), steps, shares).alias("rate"))


def with_rates(docs: DataFrame, labels: DataFrame, targets: dict[str, float] | None = None) -> DataFrame:
    """The rows of ``docs`` that the mix uses, with their ``rate``; documents with rate 0 are left out.

    All columns are kept as they are, but a column named rate is replaced.
    """
    targets = targets or TARGETS
    domains = list(targets)
    rows = docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "rate"]).alias("row"))
    model = train(rows.select("doc_id", "text"), labels, domains)
    members = reliable(memberships(rows, model, domains).select("row", "n_tokens", "share"))
    shares = list(targets.values())
    steps = fit_rates(members, shares)
    return members.select("row.*", rate(F.col("share"), steps, shares).alias("rate")).where("rate > 0")


def document_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rate of every document for a corpus of mostly clean text without toxic text."""
    labels = corpus.table(spark, base_dir, "labels").select("doc_id", labelled_domain().alias("domain"))
    return mix(corpus.table(spark, base_dir, "documents"), labels)
