"""URL filtering: apply allow/block rules, and train a model on the matched URLs to classify the unmatched ones.

The model is the likelihood ratio of two character-level language models, for allowed and for blocked URLs
(see :mod:`~shardfit.llm.markov`). Its length-normalized log-likelihood difference is calibrated on held-out URLs.
All steps are DataFrame operations, and each distinct URL is classified once.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    least,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    when,
)

from shardfit.llm.calibration import Calibration
from shardfit.llm.documents import ascii_lower
from shardfit.llm.markov import MarkovLikelihoodRatio
from shardfit.llm.staging import self_cleaning, staged, uniform
from shardfit.operators.lookups import broadcast_if_small, small_table

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_HOLDOUT_FRACTION = 0.2
_SETTINGS_SCHEMA = "longest_context int, slope double, shift double"


@dataclass(frozen=True)
class UrlModel:
    ratio: MarkovLikelihoodRatio
    calibration: Calibration

    def rate(self, urls: DataFrame) -> DataFrame:
        """Return each ``url``'s ``score`` and block ``probability`` by ``url_id``. The input must be materialized."""
        scores = self.ratio.scores(urls.select("url_id", col("url").alias("text")))
        return scores.withColumn(
            "probability", self.calibration.probability(col("score"))
        )

    def save(self, path: str) -> None:
        """Write Parquet tables to a new directory. Settings are written last, so a partial save cannot be loaded."""
        self.ratio.grams.write.parquet(f"{path}/grams")
        self.ratio.contexts.write.parquet(f"{path}/contexts")
        settings = [(self.ratio.order, *astuple(self.calibration))]
        small_table(
            self.ratio.grams.sparkSession, settings, _SETTINGS_SCHEMA
        ).write.parquet(f"{path}/settings")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> UrlModel:
        order, *calibration_params = spark.read.parquet(f"{path}/settings").first()
        counts = (
            spark.read.parquet(f"{path}/{name}") for name in ("grams", "contexts")
        )
        return cls(
            MarkovLikelihoodRatio(order, *counts), Calibration(*calibration_params)
        )


def fit_url_model(labeled_df: DataFrame, order: int = 5) -> UrlModel | None:
    """Fit a model on all distinct ``url`` and ``verdict`` pairs. Return ``None`` unless both verdicts are present.

    Calibration uses a 20% holdout set, scored by a model trained on the rest. The final model is trained on all URLs.

    :param order: the maximum context length, in characters.
    """
    if order < 0:
        raise ValueError(f"order must not be negative, got {order}")
    valid_df = labeled_df.where(
        col("url").isNotNull() & col("verdict").isin(ALLOW, BLOCK)
    )
    examples = _with_url_id(
        valid_df.select("url", col("verdict") == BLOCK)
        .toDF("text", "is_rejected")
        .distinct()
    )
    is_holdout = uniform("text") < _HOLDOUT_FRACTION
    split_label_pairs = set(
        map(tuple, examples.select(is_holdout, "is_rejected").distinct().collect())
    )
    if len({is_rejected for _, is_rejected in split_label_pairs}) < 2:
        return None
    calibration = Calibration()
    if len(split_label_pairs) == 4:
        scores = MarkovLikelihoodRatio.of(examples.where(~is_holdout), order).scores(
            examples.where(is_holdout)
        )
        calibration = Calibration.of(scores, col("score"), col("is_rejected"))
    return UrlModel(MarkovLikelihoodRatio.of(examples, order), calibration)


def build_url_rules(
    spark: SparkSession, allow: Iterable[str] = (), block: Iterable[str] = ()
) -> DataFrame:
    """Build a rules table from strings such as ``example.org/news/``: a host with an optional path prefix."""
    parsed = [
        (rule.partition("/"), verdict)
        for verdict, rules in ((ALLOW, allow), (BLOCK, block))
        for rule in rules
    ]
    rows = [(host, slash + path, verdict) for (host, slash, path), verdict in parsed]
    return small_table(spark, rows, "host string, path string, verdict string")


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    order: int = 5,
    block_above: float = 0.5,
    model: UrlModel | None = None,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, its matching ``rule``, and a ``verdict`` of allow or block.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lowercased, and the path runs
    from there to ``?`` or ``#``. ``rules`` has ``host``, ``path`` and ``verdict`` columns, and may be of any size. A
    rule matches its host and all subdomains by path prefix, and the longest match takes precedence. Unmatched URLs get
    a ``score`` from a model trained on the matched ones, and are blocked if ``probability`` exceeds ``block_above``.

    Ties on rule length prefer the longer host, then block. Rules with a null host or an unknown verdict are ignored,
    and a null rule path is treated as empty. A null URL is treated as empty; without ``://``, host and path are empty.
    URLs are scored without truncation. If the rules do not yield both verdicts, unmatched URLs are allowed with a null
    score. Duplicate URLs share a verdict and count once. Other columns pass through, and empty input stays empty.

    :param model: classifies unmatched URLs instead of a model trained on the rule matches. It may come from
        :func:`fit_url_model` on reviewed URLs, or from :meth:`UrlModel.load`.
    """
    url = coalesce(col("url").cast("string"), lit("")).alias("url")
    verdicts = _assign_verdicts(pages.select(url), rules, order, block_above, model)
    new_cols = verdicts.columns[1:]
    return (
        pages.drop(*new_cols)
        .select(url, struct("*").alias("row"))
        .join(verdicts, "url")
        .select("row.*", *new_cols)
    )


def filter_allowed_urls(
    pages: DataFrame,
    rules: DataFrame,
    order: int = 5,
    block_above: float = 0.5,
    model: UrlModel | None = None,
) -> DataFrame:
    """Return the rows that :func:`classify_urls` allows, with their columns unchanged."""
    classified_df = classify_urls(
        pages.select("url", struct("*").alias("page")), rules, order, block_above, model
    )
    return classified_df.where(col("verdict") == ALLOW).select("page.*")


@self_cleaning
def _assign_verdicts(
    urls: DataFrame,
    rules: DataFrame,
    order: int,
    block_above: float,
    model: UrlModel | None,
) -> DataFrame:
    host, path = (
        regexp_extract("url", _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    parsed_df = _with_url_id(
        urls.distinct().select(
            "url", ascii_lower(host).alias("host"), path.alias("path")
        )
    )
    labeled_df = staged(
        parsed_df.join(_match_rules(parsed_df, rules), "url_id", "left")
    )
    if model := model or fit_url_model(labeled_df, order):
        scored_df = labeled_df.join(
            model.rate(labeled_df.where(col("rule").isNull())), "url_id", "left"
        )
    else:
        scored_df = labeled_df.withColumns(
            dict.fromkeys(["score", "probability"], lit(None).cast("double"))
        )
    predicted_verdict = when(col("probability") > block_above, BLOCK).otherwise(ALLOW)
    return scored_df.withColumn("verdict", coalesce("verdict", predicted_verdict)).drop(
        "url_id"
    )


def _with_url_id(df: DataFrame) -> DataFrame:
    """Materialize the rows with a surrogate key ``url_id``, so per-character rows need not carry the full URL."""
    return staged(df.withColumn("url_id", monotonically_increasing_id()))


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Find each URL's best rule by joining on its domains, then on path prefixes of the lengths their rules use.

    Both are equi-joins, which avoids a cross product between a host's rules and its URLs.
    """
    rules = rules.where(col("host").isNotNull() & col("verdict").isin(ALLOW, BLOCK))
    rules = rules.select(ascii_lower(col("host")), coalesce("path", lit("")), "verdict")
    rules = staged(rules.toDF("domain", "prefix", "verdict").distinct())
    rule = concat("domain", "prefix")
    domain_depth = size(split("domain", r"\."))
    rule_stats = rules.agg(
        count("*"), F.max(octet_length(rule)), F.max(domain_depth)
    ).first()
    n_rules, max_bytes, max_depth = (value or 1 for value in rule_stats)
    prefix_lengths = staged(
        rules.groupBy("domain").agg(collect_set(length("prefix")).alias("lengths"))
    )
    depths = sequence(lit(1), least(size(split("host", r"\.")), lit(max_depth)))
    domains = urls.withColumn("depth", explode(depths))
    domains = domains.selectExpr(
        "url_id", "path", "substring_index(host, '.', -depth) AS domain"
    )
    candidates = domains.join(
        broadcast_if_small(prefix_lengths, max_bytes // 8 + 4, n_rules), "domain"
    )
    candidates = candidates.withColumn("length", explode("lengths")).where(
        col("length") <= length("path")
    )
    prefixes = candidates.select(
        "url_id", "domain", left("path", "length").alias("prefix")
    )
    matches = prefixes.join(
        broadcast_if_small(rules, max_bytes // 8 + 4, n_rules), ["domain", "prefix"]
    )
    best_match = F.max(
        struct(length(rule), length("domain"), "verdict", rule.alias("rule"))
    )
    return matches.groupBy("url_id").agg(
        best_match["rule"].alias("rule"), best_match["verdict"].alias("verdict")
    )
