"""Licence notice detection using a paragraph classifier and template matching.

A multinomial logistic regression over sparse word unigrams and bigrams classifies each paragraph as
a licence family or `unknown`. It is trained on notices augmented with word dropout and on negative
examples from the corpus. Its temperature and the `unknown` bias are then calibrated on held-out
examples. A prediction is confirmed only if the paragraph contains most of a template of its family.

Scanning uses only built-in Spark functions and broadcast joins. The broadcast tables have one row
per notice or per notice n-gram, regardless of corpus size.
"""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runsheet.functions.arrays import let
from runsheet.llm.documents import document_key, with_lookup_columns
from runsheet.llm.licence_notices import NOTICES, UNKNOWN
from runsheet.session import materialise_parquet

# Words too common to help identify a licence.
STOP_WORDS = "a an and are as at be by for from in is it of on or that the this to was with".split()
# Paragraphs matching this pattern may be notices, so they are excluded from the negative examples.
NOTICE_CUES = (
    "licen|right|permission|prohibited|proprietary|redistrib|domain|gpl|cc.?(by|0)"
)
VARIANTS_PER_NOTICE = 24
WORD_DROPOUT_PERCENT = 12
TEMPERATURES = [0.5, 0.65, 0.8, 1.0, 1.25, 1.6, 2.0]
UNKNOWN_BIASES = [-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0]


@dataclass(frozen=True)
class LicenceModel:
    """JSON-serialisable parameters of a fitted classifier. Class 0 is `unknown`."""

    families: list[str]
    templates: list[dict]
    weights: dict[str, list[float]]
    intercepts: list[float]
    temperature: float = 1.0
    unknown_bias: float = 0.0


def train_licence_model(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    *,
    sample_size: int = 2000,
) -> LicenceModel:
    """Fit and calibrate the classifier on `notices` and on negative examples from `docs`.

    Samples about `sample_size` documents by hash and takes at most `sample_size` distinct
    paragraphs from them as negative examples. The corpus may be empty.
    """
    spark = docs.sparkSession
    families = [UNKNOWN, *sorted(notices.keys() - {UNKNOWN})]
    template_rows = [
        {"label": label, "template": text}
        for label, family in enumerate(families)
        for text in notices.get(family, [])
    ]
    templates = _literal_dataframe(spark, template_rows, "label int, template string")
    tokenised = templates.withColumn(
        "grams", let(_words(F.col("template")), _word_ngrams)
    ).collect()
    vocabulary = sorted({gram for template in tokenised for gram in template["grams"]})

    negatives = _sample_negative_examples(docs, vocabulary, sample_size)
    # The training set is small, so use one sorted partition to make the weights deterministic.
    examples = _augment_with_dropout(templates).unionByName(negatives).repartition(1)
    examples = materialise_parquet(
        examples.sortWithinPartitions("label", "grams"), "licence-examples"
    )
    vectoriser = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    )
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=30
    )
    fitted = estimator.fit(vectoriser.transform(examples.filter(~F.col("held_out"))))
    model = LicenceModel(
        families,
        [template.asDict() for template in tokenised if template["label"]],
        dict(zip(vocabulary, fitted.coefficientMatrix.toArray().T.round(4).tolist())),
        fitted.interceptVector.toArray().round(4).tolist(),
    )
    return _calibrate(model, examples.filter("held_out"))


def scan_licences(
    docs: DataFrame,
    model: LicenceModel,
    *,
    paragraph_break: str = "\n",
    min_probability: float = 0.5,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Scan each document's full `text` and add the detected `notices` and `licences`.

    `notices` lists, in order, each `paragraph` (zero-based) classified as a `family` with at least
    `min_probability`. Each entry has the family's closest `template` and a `similarity`, the
    fraction of that template's bigrams found in the paragraph. An entry is `confirmed` if its
    similarity is at least `min_similarity`.

    `licences` holds the confirmed families, sorted. `licence` is the most probable one, with ties
    going to the earliest, and `confidence` is its probability. Documents with no confirmed notice,
    including null or empty texts, are `unknown` with a null confidence. IDs may be null or repeated.
    """
    paragraphs = (
        docs.select(document_key().alias("key"), "text")
        .select(
            "key",
            F.posexplode(F.split("text", paragraph_break)).alias("paragraph", "text"),
        )
        .select("key", "paragraph", _features(F.col("text"), list(model.weights)))
        .distinct()
    )
    probabilities = _softmax(
        F.col("logits"), F.lit(model.temperature), F.lit(model.unknown_bias)
    )
    max_prob = F.array_max("probabilities")
    predictions = (
        _with_logits(paragraphs, model)
        .withColumn("probabilities", probabilities)
        .withColumns(
            {
                "probability": max_prob,
                "label": F.array_position("probabilities", max_prob) - 1,
            }
        )
        .filter(F.col("probability") >= min_probability)
    )
    notice = F.struct(
        "paragraph",
        F.get(F.lit(model.families), F.col("label").cast("int")).alias("family"),
        "probability",
        "closest.template",
        "closest.similarity",
        (F.col("closest.similarity") >= min_similarity).alias("confirmed"),
    )
    matches_by_doc = _with_closest_template(predictions, model).groupBy("key")
    doc_notices = matches_by_doc.agg(
        F.sort_array(F.collect_list(notice)).alias("notices")
    )
    return with_lookup_columns(docs, document_key(), doc_notices, _licence_columns)


def _literal_dataframe(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Build a small DataFrame from a literal in the query plan, so no Python worker is needed."""
    records = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(0, 1, 1, 1).select(F.inline(records))


def _words(text: Column) -> Column:
    normalised = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    return F.filter(
        F.split(normalised, r"[^\p{L}0-9]"), lambda word: ~word.isin("", *STOP_WORDS)
    )


def _word_ngrams(words: Column) -> Column:
    """Return the distinct unigrams and bigrams, skipping any with a null (masked) word."""
    bigrams = F.transform(
        words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
    )
    return F.array_distinct(F.array_compact(F.concat(words, bigrams)))


def _features(text: Column, vocabulary: list[str]) -> Column:
    """Generate one row of `grams` per paragraph, or none if no word is in the vocabulary."""
    unigrams = [gram for gram in vocabulary if " " not in gram]
    masked = F.transform(_words(text), lambda word: F.when(word.isin(unigrams), word))

    def ngrams_or_null(words: Column) -> Column:
        return F.when(F.array_max(words).isNotNull(), F.array(_word_ngrams(words)))

    return F.explode(let(masked, ngrams_or_null)).alias("grams")


def _augment_with_dropout(templates: DataFrame) -> DataFrame:
    """Generate variants of each template using word dropout, holding out every fourth one."""
    variant = F.col("variant")

    def keep_word(_: Column, i: Column) -> Column:
        return (
            F.pmod(F.xxhash64("template", variant, i), F.lit(100))
            >= WORD_DROPOUT_PERCENT
        )

    return templates.withColumn(
        "variant", F.explode(F.lit(list(range(VARIANTS_PER_NOTICE))))
    ).select(
        "label",
        let(F.filter(_words(F.col("template")), keep_word), _word_ngrams).alias(
            "grams"
        ),
        (variant % 4 == 0).alias("held_out"),
    )


def _sample_negative_examples(
    docs: DataFrame, vocabulary: list[str], sample_size: int
) -> DataFrame:
    sample_modulus = max(math.ceil(docs.count() / sample_size), 1)
    grams_hash = F.xxhash64("grams")
    return (
        docs.filter(F.pmod(F.xxhash64("text"), F.lit(sample_modulus)) == 0)
        .select(F.explode(F.split("text", "\n")).alias("text"))
        .filter(~F.lower("text").rlike(NOTICE_CUES))
        .select(_features(F.col("text"), vocabulary))
        .distinct()
        .orderBy(grams_hash)
        .limit(sample_size)
        .select(
            F.lit(0).alias("label"), "grams", (grams_hash % 4 == 0).alias("held_out")
        )
    )


def _with_logits(df: DataFrame, model: LicenceModel) -> DataFrame:
    """Add `logits` from `grams` as a sparse dot product (join and sum). Rows must be distinct."""
    weight_rows = [
        {"gram": gram, "weights": weights} for gram, weights in model.weights.items()
    ]
    weights = _literal_dataframe(
        df.sparkSession, weight_rows, "gram string, weights array<double>"
    )
    logits = [
        F.zeroifnull(F.sum(F.col("weights")[label])) + intercept
        for label, intercept in enumerate(model.intercepts)
    ]
    return (
        df.withColumn("gram", F.explode_outer("grams"))
        .join(F.broadcast(weights), "gram", "left")
        .groupBy(df.columns)
        .agg(F.array(*logits).alias("logits"))
    )


def _softmax(logits: Column, temperature: Column, unknown_bias: Column) -> Column:
    def scaled_exp(logit: Column, label: Column) -> Column:
        return F.exp(
            (logit + F.when(label == 0, unknown_bias).otherwise(0)) / temperature
        )

    def normalise(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
        return let(
            total, lambda total: F.transform(values, lambda value: value / total)
        )

    return let(F.transform(logits, scaled_exp), normalise)


def _calibrate(model: LicenceModel, examples: DataFrame) -> LicenceModel:
    """Return the model with the grid-searched temperature and bias that minimise log loss."""
    probabilities = _softmax(
        F.col("logits"), F.col("temperature"), F.col("unknown_bias")
    )
    loss = -F.sum(F.col("count") * F.log(F.get(probabilities, "label")))
    best = (
        _with_logits(examples.coalesce(1).groupBy("label", "grams").count(), model)
        .withColumn("temperature", F.explode(F.lit(TEMPERATURES)))
        .withColumn("unknown_bias", F.explode(F.lit(UNKNOWN_BIASES)))
        .groupBy("temperature", "unknown_bias")
        .agg(loss.alias("loss"))
        .orderBy("loss", "temperature", "unknown_bias")
        .first()
    )
    return replace(
        model, temperature=best["temperature"], unknown_bias=best["unknown_bias"]
    )


def _with_closest_template(predictions: DataFrame, model: LicenceModel) -> DataFrame:
    """Add the predicted family's `closest` template. `unknown` rows have none and are dropped."""
    schema = "label int, template string, grams array<string>"
    bigrams = F.filter(
        "grams", lambda gram: gram.contains(" ") | (F.size("grams") == 1)
    )
    family_templates = (
        _literal_dataframe(predictions.sparkSession, model.templates, schema)
        .groupBy("label")
        .agg(
            F.collect_list(F.struct("template", bigrams.alias("pairs"))).alias(
                "templates"
            )
        )
    )

    def score_template(template: Column) -> Column:
        overlap = F.size(F.array_intersect(template["pairs"], "grams"))
        similarity = F.try_divide(overlap, F.size(template["pairs"])).alias(
            "similarity"
        )
        return F.struct(
            similarity, overlap.alias("common"), template["template"].alias("template")
        )

    closest = F.array_max(F.transform("templates", score_template))
    return predictions.join(F.broadcast(family_templates), "label").withColumn(
        "closest", closest
    )


def _licence_columns(found: Column) -> dict[str, Column]:
    notices = F.coalesce(found["notices"], F.array())
    confirmed = F.filter(notices, lambda notice: notice["confirmed"])
    confidence = F.array_max(confirmed["probability"])
    best_index = F.array_position(confirmed["probability"], confidence).cast("int") - 1
    return {
        "licence": F.coalesce(F.get(confirmed["family"], best_index), F.lit(UNKNOWN)),
        "confidence": confidence,
        "licences": F.sort_array(F.array_distinct(confirmed["family"])),
        "notices": notices,
    }
