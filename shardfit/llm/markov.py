"""Likelihood-ratio scoring with two character-level language models stored as DataFrames.

Each is a variable-order Markov model with interpolated Witten-Bell smoothing: frequent contexts with few distinct
successors get most of the weight, others back off to the context one character shorter, and unseen contexts back off
entirely. Counts cover all examples and stay in Spark, so model size is not limited by driver memory.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    left,
    lit,
    log,
    posexplode,
    regexp_extract_all,
    right,
    rint,
    sort_array,
    struct,
    when,
)

from shardfit.llm.staging import staged
from shardfit.operators.lookups import broadcast_if_small

_CLASSES = ("accepted", "rejected")

# Start-of-text and end-of-text control characters, used as padding so that text boundaries are modelled too.
_START, _END = "\x02", "\x03"

# Base probability of a character before interpolating with any context, including the empty one.
_UNIFORM_PROBABILITY = 1 / 256

# Backoff pseudo-count per distinct successor (Carpenter, 2005). With the standard value of 1,
# coincidental repeats of numbers and identifiers outweigh the signal from words.
_SMOOTHING_STRENGTH = 8


@dataclass(frozen=True)
class MarkovLikelihoodRatio:
    """Language models of accepted and rejected strings, with contexts of up to ``order`` characters.

    :param grams: per-class counts of each ``gram`` (a context followed by its next character).
    :param contexts: total count and number of distinct successors for each ``context`` and class.
    """

    order: int
    grams: DataFrame
    contexts: DataFrame

    @classmethod
    def of(cls, examples: DataFrame, order: int) -> MarkovLikelihoodRatio:
        """Fit on a materialized DataFrame of ``text`` and ``is_rejected``, which must contain both classes.

        Majority-class counts are scaled down to the size of the minority class. Otherwise the majority model would
        penalize unseen characters more heavily, biasing them towards the minority class.
        """
        class_filters = ~col("is_rejected"), col("is_rejected")
        class_sizes = examples.agg(*map(count_if, class_filters)).first()
        max_order_ngrams = examples.select(
            "is_rejected", explode(_char_ngrams(order)).alias("gram")
        )
        max_order_ngrams = (
            max_order_ngrams.groupBy("gram")
            .agg(*map(count_if, class_filters))
            .toDF("gram", *_CLASSES)
        )
        scaled_counts = (
            (F.sum(name) * (min(class_sizes) / size)).alias(name)
            for name, size in zip(_CLASSES, class_sizes, strict=True)
        )
        ngrams = staged(
            max_order_ngrams.withColumn("gram", explode(_ngram_suffixes(order)))
            .groupBy("gram")
            .agg(*scaled_counts)
        )
        totals = (F.sum(name).alias(f"{name}_total") for name in _CLASSES)
        distinct_counts = (
            count_if(col(name) > 0).alias(f"{name}_kinds") for name in _CLASSES
        )
        return cls(
            order,
            ngrams,
            staged(
                ngrams.groupBy(_ngram_context().alias("context")).agg(
                    *totals, *distinct_counts
                )
            ),
        )

    def scores(self, texts: DataFrame) -> DataFrame:
        """Replace ``text`` with its ``score``. The input must be materialized, and its other columns form a short key.

        The score is the log-likelihood ratio per character, in nats. It is positive if the text is more likely under
        the rejected model. The ratio is computed once per distinct n-gram and summed in fixed point, so scores do not
        depend on row order.
        """
        key_cols = texts.drop("text").columns
        occurrences = texts.select(
            *key_cols, explode(_char_ngrams(self.order)).alias("gram")
        )
        log_ratios = staged(self._log_ratios(occurrences.select("gram").distinct()))
        scored = occurrences.join(
            broadcast_if_small(log_ratios, 2 + self.order), "gram"
        )
        return scored.groupBy(key_cols).agg(
            (F.sum("nanonats") / F.count("*") / 1e9).alias("score")
        )

    def _log_ratios(self, ngrams: DataFrame) -> DataFrame:
        levels = ngrams.select(
            col("gram").alias("whole"),
            posexplode(_ngram_suffixes(self.order)).alias("level", "gram"),
        )
        levels = levels.withColumn("context", _ngram_context())
        levels = levels.join(
            broadcast_if_small(self.contexts, 5 + self.order), "context"
        )
        levels = levels.join(
            broadcast_if_small(self.grams, 3 + self.order), "gram", "left"
        ).fillna(0.0, list(_CLASSES))
        level_stats = sort_array(
            collect_list(struct("level", *_CLASSES, *self.contexts.columns[1:]))
        )

        def log_probability(name: str) -> Column:
            def interpolate(backoff_prob: Column, level: Column) -> Column:
                count = level[name]
                total = level[f"{name}_total"]
                pseudo_count = _SMOOTHING_STRENGTH * level[f"{name}_kinds"]
                return when(
                    pseudo_count > 0,
                    (count + pseudo_count * backoff_prob) / (total + pseudo_count),
                ).otherwise(backoff_prob)

            return log(aggregate("evidence", lit(_UNIFORM_PROBABILITY), interpolate))

        ngram_stats = levels.groupBy(col("whole").alias("gram")).agg(
            level_stats.alias("evidence")
        )
        log_ratio = log_probability("rejected") - log_probability("accepted")
        return ngram_stats.select(
            "gram", rint(1e9 * log_ratio).cast("long").alias("nanonats")
        )


def _char_ngrams(order: int) -> Column:
    """Return each character of ``text``, and the end marker, with the preceding ``order`` characters."""
    padded = concat(lit(_START * order), "text", lit(_END))
    return regexp_extract_all(padded, lit(rf"(?s)(?=(.{{{order + 1}}}))."), 1)


def _ngram_suffixes(order: int) -> Column:
    """Return the suffixes of ``gram``, from shortest to longest."""
    return array(*(right("gram", lit(length)) for length in range(1, order + 2)))


def _ngram_context() -> Column:
    return left("gram", F.length("gram") - 1)
