"""Score documents for toxicity, with per-language thresholds.

The `text_cnn` model is trained on a bounded sample and broadcast to the executors, which score each text in
full without a shuffle. Scores depend only on the text; the language only determines the threshold.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.corpus import text_or_empty
from skyledger.llm.text_cnn import TextCnnConfig, TextCnn
from skyledger.llm.training import sample_labelled_texts, resolve_majority_labels
from skyledger.operators.joins import null_safe_join
from skyledger.sources.scratch import materialize

DEFAULT_THRESHOLD = 0.5
THRESHOLD_STEPS = 100


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8_000,
    max_bytes: int = 32 << 20,
    settings: TextCnnConfig = TextCnnConfig(),
) -> TextCnn:
    """Train on full texts labelled 0 or 1 in `labels` (`doc_id`, `label`), up to `max_rows` and `max_bytes` in total.

    Duplicate labels are resolved by majority vote; ties and nulls are skipped. With no labels, every score is 0.25.
    """
    sample = sample_labelled_texts(docs, labels, max_rows, max_bytes)
    return TextCnn.fit(sample["text"], sample["label"].to_numpy(), settings)


def score_toxicity(docs: DataFrame, model: TextCnn) -> DataFrame:
    """Return `doc_id`, `lang` and `score`, the probability that the text is toxic, for each input row.

    Null texts are scored as empty strings. Each row is scored independently and without truncation, so null ids
    and duplicate rows pass through, and empty input gives an empty result. The model's size is determined by
    its settings (16 MB by default). Other columns are ignored.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.predict(texts))

    return docs.select(
        "doc_id", "lang", predict_toxicity(text_or_empty()).alias("score")
    )


def tune_language_thresholds(
    scored: DataFrame, labels: DataFrame, min_examples: int = 5
) -> DataFrame:
    """Return, for each `lang`, the `threshold` that maximises F1 over all of its labelled rows in `scored`.

    Thresholds are multiples of 0.01. Ties go to the one closest to `DEFAULT_THRESHOLD`, then to the lower one.
    Null languages form their own group. Languages with fewer than `min_examples` rows of either label are omitted.
    """
    is_toxic = F.col("label") == 1
    step = F.col("step")
    histogram = (
        scored.join(resolve_majority_labels(labels), "doc_id")
        .groupBy("lang", F.floor(F.col("score") * THRESHOLD_STEPS).alias("bin"))
        .agg(F.count_if(is_toxic).alias("toxic"), F.count_if(~is_toxic).alias("clean"))
    )
    flagged = (F.col("bin") >= step).cast("long")
    true_positives = F.sum(flagged * F.col("toxic"))
    false_positives = F.sum(flagged * F.col("clean"))
    distance = F.abs(step - DEFAULT_THRESHOLD * THRESHOLD_STEPS)
    return (
        histogram.withColumn(
            "step", F.explode(F.sequence(F.lit(1), F.lit(THRESHOLD_STEPS - 1)))
        )
        .groupBy("lang", "step")
        .agg(
            F.try_divide(
                2 * true_positives, F.sum("toxic") + true_positives + false_positives
            ).alias("f1"),
            F.least(F.sum("toxic"), F.sum("clean")).alias("examples"),
        )
        .where(F.col("examples") >= min_examples)
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy("lang").orderBy(F.desc("f1"), distance, step)
            ),
        )
        .where(F.col("place") == 1)
        .select("lang", (step / THRESHOLD_STEPS).alias("threshold"))
    )


def flag_toxic(docs: DataFrame, model: TextCnn, labels: DataFrame) -> DataFrame:
    """Return the `score_toxicity` rows with a per-language `threshold` tuned on `labels` and a `flagged` column.

    Scores at or above the threshold are flagged. Languages with too few labels fall back to
    `DEFAULT_THRESHOLD`.
    """
    scored = materialize(score_toxicity(docs, model))
    return (
        null_safe_join(
            scored,
            materialize(tune_language_thresholds(scored, labels)),
            ["lang"],
            "left",
        )
        .withColumn("threshold", F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD)))
        .withColumn("flagged", F.col("score") >= F.col("threshold"))
    )
