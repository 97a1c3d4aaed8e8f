"""Classification of free-text requests that contain no SSR code into request categories."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from rampwise.flights.requests import CATEGORY_FLAGS, flag_requests
from rampwise.functions.columns import sum_columns
from rampwise.operators.joins import union
from rampwise.schema import REQUEST_TEXT
from rampwise.sources.store import Store

CATEGORY_MODEL = "request_category_model"
PREDICTED = "predicted_category"
# Labels whose ID is a multiple of this are held out for evaluation.
HOLD_OUT_EVERY = 5


def fit_categories(labels: DataFrame) -> PipelineModel:
    """Fit Naive Bayes on character n-grams, which are robust to typos and abbreviations."""
    indexer = StringIndexer(
        inputCol="category", outputCol="label", stringOrderType="alphabetAsc"
    )
    indexer_model = indexer.fit(labels)
    stages = [
        HashingTF(
            inputCol="fragments", outputCol="features", numFeatures=2**14, binary=True
        ),
        NaiveBayes(smoothing=0.1),
        IndexToString(
            inputCol="prediction", outputCol=PREDICTED, labels=indexer_model.labels
        ),
    ]
    return Pipeline(stages=stages).fit(
        _with_char_ngrams(indexer_model.transform(labels))
    )


def predict_categories(model: PipelineModel | None, texts: DataFrame) -> DataFrame:
    """Add `predicted_category`, which is null if there is no model."""
    if model is None:
        return texts.withColumn(PREDICTED, lit(None).cast("string"))
    return model.transform(_with_char_ngrams(texts)).select(*texts.columns, PREDICTED)


def categorize_uncoded(
    remarks: DataFrame, labels: DataFrame, store: Store
) -> DataFrame:
    """Train and save the model, then classify each distinct uncoded or held-out text once."""
    valid_labels = labels.dropna(subset=[REQUEST_TEXT, "category"])
    is_held_out = col("label_id") % HOLD_OUT_EVERY == 0
    train_df = valid_labels.filter(~is_held_out)
    model = None
    if not train_df.isEmpty():
        with store.commit() as commit:
            commit.write_with(CATEGORY_MODEL, fit_categories(train_df).save)
        model = PipelineModel.load(store.paths(CATEGORY_MODEL)[0])

    uncoded = flag_requests(remarks).filter(
        f"is_request AND NOT ({' OR '.join(CATEGORY_FLAGS)})"
    )
    occurrences = union(
        uncoded.select(REQUEST_TEXT, lit(1).alias("remark_rows")),
        valid_labels.filter(is_held_out).select(
            REQUEST_TEXT, lit(1).alias("held_out_rows")
        ),
    )
    texts = occurrences.groupBy(REQUEST_TEXT).agg(
        *sum_columns(["remark_rows", "held_out_rows"])
    )
    return predict_categories(model, texts)


def _with_char_ngrams(texts: DataFrame) -> DataFrame:
    """Add overlapping character 4-grams, after lowercasing and collapsing non-letters to spaces."""
    normalized = (
        rf"regexp_replace(concat(' ', lower({REQUEST_TEXT}), ' '), r'\P{{L}}+', ' ')"
    )
    return texts.withColumn(
        "fragments", expr(f"regexp_extract_all({normalized}, '(?=(....))', 1)")
    )
