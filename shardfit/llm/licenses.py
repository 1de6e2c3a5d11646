"""Licence detection with a trained paragraph classifier, using only DataFrame operations.

Each paragraph is split into windows: sentences, or overlapping chunks of long sentences. A sparse one-vs-rest logistic
regression on hashed unigrams and bigrams scores each window for every licence family and for ``unknown``. The model is
trained on synthetic notices with varied wording, inserted into sentences from the corpus, and is calibrated on a
held-out split. A prediction is confirmed only if the window is also similar to a template of the predicted family.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, Interaction
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_if,
    exists,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from shardfit.functions.losses import sigmoid
from shardfit.llm.calibration import Calibration
from shardfit.llm.documents import (
    KEY_COLUMNS,
    left_join_by_key,
    doc_key_exprs,
    text_or_empty,
)
from shardfit.llm.license_templates import (
    NOTICE_SUFFIXES,
    CONJUNCTIONS,
    HARD_NEGATIVES,
    NOTICE_PREFIXES,
    PROPRIETARY_LABEL,
    TEMPLATES,
)
from shardfit.llm.staging import nested_literal, require_positive, staged, uniform

UNKNOWN = "unknown"

# A line break after the end of a sentence, or a blank line. Other line breaks are treated as line wrapping.
_PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\r?\n)|[ \t\r]*\n)"
_SENTENCE_BREAK = r"[.!?]\s"

# Stem variants such as "licence" and "licensed", and strip "version", "v." or "v" before a number.
_SPELLING_VARIANTS_PATTERN = r"(licen)[cs][a-z]*|v(?:ersion\s+|\.?\s?)(?=[0-9])"

# Versions "2.0" and "2" share their first token, while "2.1" is a distinct token.
_WORD_PATTERN = r"\p{L}+|[0-9]+(?:\.[1-9][0-9]*)?"

# Window stride in words. A window spans at most two strides.
_WINDOW_STEP = 24

_MIN_CONTAINMENT = 0.75
_EXAMPLES_PER_PHRASE = 24
_CONSTANT = "constant"

type Templates = Mapping[str, Sequence[str]]

# Bigram hashes, indexed by family and then by template.
type TemplatePairs = list[list[list[int]]]


@dataclass(frozen=True)
class LicenseClassifier:
    """Linear classifier with per-class ``weights`` by n-gram hash (0 if absent). Class 0 is ``unknown``.

    :param min_resemblance: minimum fraction of a template's bigrams that a window must contain to confirm its family.
    """

    templates: Templates
    template_pairs: TemplatePairs
    weights: Mapping[int, list[float]]
    intercepts: list[float]
    min_probability: float = 0.5
    min_resemblance: float = _MIN_CONTAINMENT

    @property
    def classes(self) -> list[str]:
        return [UNKNOWN, *self.templates]

    def notices(self, docs: DataFrame) -> DataFrame:
        """Return one row per paragraph and family that is confirmed, or is a candidate where ``unknown`` is unlikely.

        The columns are the document key, ``doc_id``, the ``paragraph`` index, ``family``, ``probability``,
        ``resemblance`` to the family's closest template, and ``confirmed`` (both scores meet their thresholds). Scores
        come from the paragraph's best window. A proprietary notice is dropped if its paragraph has a confirmed licence.
        """
        texts = docs.select(*doc_key_exprs(), "doc_id", text_or_empty().alias("text"))
        windows = _with_column_no_inline(
            _with_ngrams(_split_into_windows(texts)), "logits", self._logits()
        )
        min_logit = math.log(self.min_probability / (1 - self.min_probability))
        logit = col("logit")
        is_notice = -col("logits")[0] >= min_logit
        family_logits = F.slice("logits", 2, len(self.templates))
        threshold = when(
            is_notice, least(array_max(family_logits), lit(min_logit))
        ).otherwise(min_logit)
        candidates = windows.where(array_max(family_logits) >= threshold).select(
            "*", posexplode(family_logits).alias("at", "logit")
        )
        containment = _max_containment(get(_bigrams_literal(self.template_pairs), "at"))
        prediction = struct(
            ((logit >= min_logit) & (col("resemblance") >= self.min_resemblance)).alias(
                "confirmed"
            ),
            sigmoid(logit).alias("probability"),
            "resemblance",
            get(nested_literal(list(self.templates), "array<string>"), "at").alias(
                "family"
            ),
        )
        paragraph_key = [*KEY_COLUMNS, "doc_id", "paragraph"]
        scored = _with_column_no_inline(
            candidates.where(logit >= threshold), "resemblance", containment
        )
        by_family = scored.where(is_notice | prediction["confirmed"]).groupBy(
            *paragraph_key, "at"
        )
        paragraph_notices = (
            by_family.agg(F.max(prediction).alias("best"))
            .groupBy(paragraph_key)
            .agg(collect_list("best").alias("all"))
        )
        has_license = exists(
            "all",
            lambda notice: notice["confirmed"]
            & (notice["family"] != PROPRIETARY_LABEL),
        )
        filtered_notices = F.filter(
            "all", lambda notice: (notice["family"] != PROPRIETARY_LABEL) | ~has_license
        )
        return paragraph_notices.select(*paragraph_key, inline(filtered_notices))

    def scan(self, docs: DataFrame) -> DataFrame:
        """Add the sorted confirmed ``licenses``, the most likely ``license``, its ``probability``, and notice counts.

        ``n_notices`` counts confirmed :meth:`notices`, and ``n_unconfirmed`` counts those that need manual review.
        Documents with no confirmed notice, including null or empty ones, are ``unknown`` with a null probability. Ties
        go to the alphabetically last family. Rows with null or duplicate ids are classified by their own text.
        Other columns pass through, and empty input gives empty output.
        """
        confirmed = col("confirmed")
        top_notice = F.max(when(confirmed, struct("probability", "family")))
        doc_summary = self.notices(docs).groupBy(KEY_COLUMNS)
        doc_summary = doc_summary.agg(
            top_notice["family"].alias("license"),
            top_notice["probability"].alias("probability"),
            sort_array(collect_set(when(confirmed, col("family")))).alias("licenses"),
            count_if(confirmed).alias("n_notices"),
            count_if(~confirmed).alias("n_unconfirmed"),
        )
        defaults = {
            "license": lit(UNKNOWN),
            "licenses": array(),
            "n_notices": lit(0),
            "n_unconfirmed": lit(0),
        }
        return left_join_by_key(docs, staged(doc_summary)).withColumns(
            {name: coalesce(name, value) for name, value in defaults.items()}
        )

    def _logits(self) -> Column:
        """Compute per-class logits from ``grams``. Weights are a literal hash table, which avoids a join or shuffle."""
        buckets: list[list[dict] | None] = [None] * (16 * len(self.weights) + 1)
        for ngram, weights in self.weights.items():
            buckets[ngram % len(buckets)] = [
                *(buckets[ngram % len(buckets)] or []),
                {"gram": ngram, "weights": weights},
            ]
        hash_table = nested_literal(
            buckets, "array<array<struct<gram: long, weights: array<double>>>>"
        )

        def get_bucket(ngram: Column) -> Column:
            return get(hash_table, pmod(ngram, lit(len(buckets))).cast("int"))

        def add_weights(logits: Column, ngram: Column) -> Column:
            weights = F.filter(get_bucket(ngram), lambda entry: entry["gram"] == ngram)[
                0
            ]["weights"]
            return zip_with(logits, weights, lambda logit, weight: logit + weight)

        known_ngrams = array_distinct(
            F.filter(
                "grams", lambda ngram: array_contains(get_bucket(ngram)["gram"], ngram)
            )
        )
        return aggregate(
            known_ngrams, nested_literal(self.intercepts, "array<double>"), add_weights
        )


def fit_license_classifier(
    docs: DataFrame, templates: Templates = TEMPLATES, sample_paragraphs: int = 2000
) -> LicenseClassifier:
    """Train on ``templates`` (at least two words each) and up to ``sample_paragraphs`` windows from ``docs``."""
    require_positive(sample_paragraphs=sample_paragraphs)
    template_bigrams = _collect_template_bigrams(docs.sparkSession, templates)
    if not template_bigrams or not all(
        family and all(family) for family in template_bigrams
    ):
        raise ValueError("every family must have templates, each of at least two words")
    examples = _examples(docs, templates, template_bigrams, sample_paragraphs)
    is_holdout = uniform("grams") < 0.2
    uncalibrated = LicenseClassifier(
        templates,
        template_bigrams,
        *_fit_one_vs_rest(examples.where(~is_holdout), len(templates) + 1),
    )
    holdout_logits = staged(
        examples.where(is_holdout).select(
            "labels", posexplode(uncalibrated._logits()).alias("class", "logit")
        )
    )
    is_unknown = col("class") == 0
    label = _has_class_label()
    unknown_calibration, family_calibration = (
        Calibration.of(holdout_logits.where(condition), col("logit"), label)
        for condition in (is_unknown, ~is_unknown)
    )
    curves = [unknown_calibration, *[family_calibration] * len(templates)]
    return replace(
        uncalibrated,
        weights={
            ngram: [curve.slope * value for curve, value in zip(curves, ngram_weights)]
            for ngram, ngram_weights in uncalibrated.weights.items()
        },
        intercepts=[
            curve.slope * value + curve.shift
            for curve, value in zip(curves, uncalibrated.intercepts)
        ],
    )


def _fit_one_vs_rest(
    examples: DataFrame, num_classes: int
) -> tuple[dict[int, list[float]], list[float]]:
    """Return weights and intercepts for all classes from a single binary fit on class-by-n-gram feature crosses."""
    feature_names_df = examples.select(
        "labels",
        array_append(col("grams").cast("array<string>"), _CONSTANT).alias("names"),
    )
    vectorizer = CountVectorizer(
        inputCol="names", outputCol="vector", binary=True, minDF=6
    ).fit(feature_names_df)
    class_metadata = {"ml_attr": {"type": "nominal", "num_vals": num_classes}}
    exploded = vectorizer.transform(feature_names_df).withColumn(
        "class", explode(sequence(lit(0), lit(num_classes - 1)))
    )
    exploded = exploded.withMetadata("class", class_metadata).withColumn(
        "label", _has_class_label().cast("double")
    )
    train_df = Interaction(
        inputCols=["class", "vector"], outputCol="features"
    ).transform(exploded)
    # Clear the metadata, or every training job would carry the generated names of all features.
    train_df = staged(train_df.select("label", "features").withMetadata("features", {}))
    model = LogisticRegression(
        regParam=2e-6, elasticNetParam=0.9, standardization=False, maxIter=50
    ).fit(train_df)
    weights = dict(
        zip(
            vectorizer.vocabulary,
            model.coefficients.toArray().reshape(num_classes, -1).T.tolist(),
        )
    )
    intercepts = [model.intercept + weight for weight in weights.pop(_CONSTANT)]
    return {
        int(name): ngram_weights
        for name, ngram_weights in weights.items()
        if any(ngram_weights)
    }, intercepts


def _has_class_label() -> Column:
    return array_contains("labels", col("class"))


def _examples(
    docs: DataFrame,
    templates: Templates,
    template_bigrams: TemplatePairs,
    max_windows: int,
    seed: int = 0,
) -> DataFrame:
    """Build ``labels`` and ``grams`` for negative windows and synthetic notices, standalone or inserted in a window."""
    negatives = staged(
        _sample_negative_windows(docs, template_bigrams, max_windows).withColumn(
            "host", monotonically_increasing_id()
        )
    )
    window_id = pmod(xxhash64("id", lit("host")), lit(negatives.count() * 3 // 2 + 1))
    notices = _generate_synthetic_notices(
        docs.sparkSession, templates, seed
    ).withColumn("host", window_id)
    notices = notices.join(
        negatives.withColumnRenamed("words", "around"), "host", "left"
    )
    insert_pos = pmod(xxhash64("id", lit("cut")), array_size("around") + 1).cast("int")
    augmented_words = concat(
        F.slice("around", 1, insert_pos),
        "words",
        F.slice("around", insert_pos + 1, 2 * _WINDOW_STEP),
    )
    examples = notices.select(
        "labels", coalesce(augmented_words, "words").alias("words")
    )
    examples = _with_ngrams(examples.union(negatives.select(array(lit(0)), "words")))
    # The dataset size is bounded, and fixed partitioning and ordering make training reproducible on any cluster.
    return staged(
        examples.repartition(4, "grams").sortWithinPartitions("grams", "labels")
    )


def _generate_synthetic_notices(
    spark: SparkSession, templates: Templates, seed: int
) -> DataFrame:
    """Add random prefixes and suffixes to each template and hard negative. One in five also gets a second phrase."""
    texts_by_class = [HARD_NEGATIVES * 2, *templates.values()]
    phrases = [
        {"label": label, "text": text}
        for label, texts in enumerate(texts_by_class)
        for text in texts
    ]
    num_examples = _EXAMPLES_PER_PHRASE * len(phrases)
    schema = "array<struct<label: int, text: string>>"

    def random_choice(
        salt: str,
        choices: Sequence,
        data_type: str = "array<string>",
        fraction: float = 1.0,
    ) -> Column:
        """Pick one of ``choices`` by hash for a ``fraction`` of the rows, and return null for the rest."""
        return get(
            nested_literal(choices, data_type),
            (uniform("id", lit(salt)) * len(choices) / fraction).cast("int"),
        )

    first_phrase = get(
        nested_literal(phrases, schema), (col("id") % len(phrases)).cast("int")
    )
    second_phrase = random_choice("second", phrases, schema, fraction=0.2)
    second_clause = concat(
        random_choice("conjunction", CONJUNCTIONS), lit(" "), second_phrase["text"]
    )
    parts = (
        random_choice("opening", NOTICE_PREFIXES, fraction=0.6),
        first_phrase["text"],
        second_clause,
        random_choice("closing", NOTICE_SUFFIXES, fraction=0.5),
    )
    families = array_remove(
        array_compact(array(first_phrase["label"], second_phrase["label"])), 0
    )
    labels = when(size(families) > 0, families).otherwise(array(lit(0))).alias("labels")
    ids_df = spark.range(
        seed * num_examples, (seed + 1) * num_examples, numPartitions=1
    )
    return ids_df.select(
        "id",
        labels,
        _extract_words(_normalize_text(concat_ws(" ", *parts))).alias("words"),
    )


def _sample_negative_windows(
    docs: DataFrame, template_bigrams: TemplatePairs, max_windows: int
) -> DataFrame:
    """Return the ``words`` of hash-sampled corpus windows in one partition, excluding any that match a template."""
    sampled_docs = docs.select(text_or_empty().alias("text")).where(
        uniform("text") < max_windows / 8 / max(docs.count(), 1)
    )
    windows = (
        _split_into_windows(sampled_docs)
        .select("words")
        .distinct()
        .orderBy(xxhash64("words"))
        .limit(max_windows)
    )
    matches_template = exists(
        _bigrams_literal(template_bigrams),
        lambda family: _max_containment(family) >= _MIN_CONTAINMENT,
    )
    return (
        _with_column_no_inline(windows, "grams", _ngram_hashes())
        .where(~matches_template)
        .select("words")
    )


def _collect_template_bigrams(
    spark: SparkSession, templates: Templates
) -> TemplatePairs:
    def extract_bigrams(texts: Column) -> Column:
        return transform(
            texts,
            lambda text: array_distinct(
                _bigram_hashes(_extract_words(_normalize_text(text)))
            ),
        )

    texts_by_family = nested_literal(
        [list(texts) for texts in templates.values()], "array<array<string>>"
    )
    return (
        spark.range(1, numPartitions=1)
        .select(transform(texts_by_family, extract_bigrams))
        .first()[0]
    )


def _bigrams_literal(template_bigrams: TemplatePairs) -> Column:
    return nested_literal(template_bigrams, "array<array<array<long>>>")


def _max_containment(templates: Column) -> Column:
    return array_max(
        transform(
            templates,
            lambda bigrams: size(array_intersect(bigrams, "grams")) / size(bigrams),
        )
    )


def _split_into_windows(texts: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per window, with its ``paragraph`` index and ``words``."""
    other_cols = texts.drop("text").columns
    paragraphs = texts.select(
        *other_cols,
        posexplode(split("text", _PARAGRAPH_BREAK)).alias("paragraph", "text"),
    )
    sentences = transform(
        split(_normalize_text(col("text")), _SENTENCE_BREAK), _extract_words
    )

    def sliding_windows(words: Column) -> Column:
        starts = sequence(
            lit(1), greatest(size(words) - _WINDOW_STEP, lit(1)), lit(_WINDOW_STEP)
        )
        return transform(starts, lambda start: F.slice(words, start, 2 * _WINDOW_STEP))

    return paragraphs.select(
        *other_cols,
        "paragraph",
        explode(flatten(transform(sentences, sliding_windows))).alias("words"),
    )


def _normalize_text(text: Column) -> Column:
    return regexp_replace(lower(text), _SPELLING_VARIANTS_PATTERN, "$1 ")


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def _bigram_hashes(words: Column) -> Column:
    return transform(
        F.slice(words, 2, size(words)),
        lambda word, index: xxhash64(get(words, index), word),
    )


def _ngram_hashes() -> Column:
    return concat(
        transform("words", lambda word: xxhash64(word)), _bigram_hashes(col("words"))
    )


def _with_ngrams(windows: DataFrame) -> DataFrame:
    return _with_column_no_inline(windows, "grams", _ngram_hashes()).drop("words")


def _with_column_no_inline(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column evaluated once per row. A plain column may be inlined into the filters and lambdas that use it."""
    return df.withColumn(name, explode(array(expr)))
