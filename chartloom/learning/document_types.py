"""Document type classification from text, using Spark ML naive Bayes."""

import logging

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.dates import moment
from chartloom.functions.text import letter_words
from chartloom.learning import TRAINING_CUTOFF
from chartloom.operators.documents import with_text
from chartloom.sources.store import Store

log = logging.getLogger(__name__)

# Feature hashing keeps the model size fixed regardless of vocabulary size.
_NUM_HASH_FEATURES = 1 << 15
_SMOOTHING = 0.1


def _with_features(docs: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
        inputCol="words",
        outputCol="features",
    )
    return hashing_tf.transform(docs.withColumn("words", letter_words("text")))


def fit(store: Store, docs: DataFrame) -> None:
    """Train a ``doc_type`` classifier on ``text`` and commit it with its class labels."""
    indexer = StringIndexer(
        inputCol="doc_type", outputCol="label", stringOrderType="alphabetAsc"
    )
    encoder = indexer.fit(docs.select("doc_type"))
    with store.transaction(types=encoder.labels) as txn:
        if encoder.labels:
            model = NaiveBayes(smoothing=_SMOOTHING).fit(
                encoder.transform(_with_features(docs))
            )
            model.save(txn.new_folder("model"))


def predict(store: Store, docs: DataFrame) -> DataFrame:
    """Add ``predicted_type`` and ``confidence``; both are null if the store has no class labels."""
    labels = store.properties["types"]
    if not labels:
        dtypes = {"predicted_type": "string", "confidence": "double"}
        return docs.withColumns(
            {name: F.lit(None).cast(dtype) for name, dtype in dtypes.items()}
        )
    scored = NaiveBayesModel.load(store.folder("model")).transform(_with_features(docs))
    return scored.select(
        *docs.columns,
        F.lit(labels)[F.col("prediction").cast("int")].alias("predicted_type"),
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )


def train_document_type_model(
    store: Store, current_docs: DataFrame, cutoff: str = TRAINING_CUTOFF
) -> DataFrame:
    """Train on labeled documents filed before the cutoff, and predict the type of the rest."""
    docs = with_text(current_docs)
    is_training = F.col("doc_type").isNotNull() & (F.col("filed_at") < moment(cutoff))
    fit(store, docs.filter(is_training))
    predictions = predict(store, docs.filter(~is_training)).select(
        "document_id", "doc_type", "predicted_type", "confidence"
    )
    is_correct = (F.col("doc_type") == F.col("predicted_type")).cast("int")
    with store.transaction() as txn:
        stored = txn.replace("predictions", predictions)
        metrics = stored.agg(
            F.count("doc_type").alias("labels"), F.avg(is_correct).alias("model")
        )
        txn.properties["held_out"] = metrics.first().asDict()
    log.info("Held-out accuracy of document types: %s", store.properties["held_out"])
    return stored
