"""Document quality by hashed word n-gram logistic regression."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_analytics.llm.features import SLOT_BITS, ngram_slots
from catalog_analytics.llm.linear import LinearModel, train

#: Labelled documents a model is fitted on, at most.
TRAINING_DOCUMENTS = 8192
#: Scores from here on count as good.
ACCEPTED_FROM = 0.7


def training_sample(labelled: DataFrame, most: int, docs: DataFrame | None = None) -> DataFrame:
    """At most ``most`` rows of a table with ``text`` and ``label``, those with the smallest text hashes.

    That is as good as random and the same in every run. A text repeated with
    its label is taken once, so copies cannot fill the sample. Counting the
    different texts first lets a filter leave out most others before the sort.

    With ``docs``, a table with ``doc_id`` and ``text``, ``labelled`` has
    ``doc_id`` in place of ``text``. The rows are then chosen by hashes alone,
    and no other text is shuffled.
    """
    rows = labelled.filter("label is not null")
    if docs is None:
        rows = rows.select("text", "label", F.xxhash64("text").alias("hash"))
    else:
        hashed = docs.select("doc_id", F.xxhash64("text").alias("hash"))
        rows = hashed.join(rows.select("doc_id", "label"), "doc_id")
    different = rows.agg(F.approx_count_distinct("hash")).first()[0]
    share = min(1.0, 2 * most / max(1, different))
    near = rows.filter(F.pmod("hash", F.lit(1 << 30)) <= int(share * (1 << 30))).dropDuplicates(["hash", "label"])
    order = [F.pmod("hash", F.lit(1 << 30)), "hash", "label"]
    chosen = near.orderBy(*order).limit(most)
    if docs is not None:
        # A document may come twice, so its text is taken once more.
        texts = docs.select("doc_id", "text", F.xxhash64("text").alias("hash"))
        chosen = texts.join(F.broadcast(chosen), ["doc_id", "hash"]).dropDuplicates(["hash", "label"]).orderBy(*order).limit(most)
    return chosen.select("text", "label")


def fit_models(
    labelled: DataFrame, classes: Sequence, most: int = TRAINING_DOCUMENTS, docs: DataFrame | None = None
) -> dict[object, LinearModel]:
    """For each class a model that tells its texts from all others.

    ``labelled`` has columns ``text`` and ``label``, or ``doc_id`` and ``label``
    if ``docs`` has the texts; rows without a label are left out. Training takes a bounded sample (``training_sample``) in one
    task, and only weights other than zero come back. With no labelled row
    every text gets 0.5.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, labels = [], []
        for batch in batches:
            slots += [np.unique(ngram_slots(text.as_py())) for text in batch.column("text")]
            labels += batch.column("label").to_pylist()
        for place, name in enumerate(classes):
            model = train([(found, int(label == name)) for found, label in zip(slots, labels, strict=True)])
            used = np.flatnonzero(model.weights)
            yield pa.RecordBatch.from_pydict(
                {
                    "model": np.full(len(used) + 1, place),
                    "slot": np.append(used, -1),  # -1 holds the bias
                    "weight": np.append(model.weights[used].astype(float), model.bias),
                }
            )

    fitted = training_sample(labelled, most, docs).coalesce(1).mapInArrow(fit, "model long, slot long, weight double").toArrow()
    model, slot, weight = (fitted.column(name).to_numpy() for name in fitted.column_names)
    models = {}
    for place, name in enumerate(classes):
        own = (model == place) & (slot >= 0)
        weights = np.zeros(1 << SLOT_BITS, np.float32)
        weights[slot[own]] = weight[own]
        models[name] = LinearModel(weights, float(weight[(model == place) & (slot < 0)].sum()))
    return models


def fit_binary_model(labelled: DataFrame, most: int = TRAINING_DOCUMENTS, docs: DataFrame | None = None) -> LinearModel:
    """A model of the probability that ``label`` is 1 rather than 0; see ``fit_models``."""
    return fit_models(labelled, [1], most, docs)[1]


def probability(text: Column, model: LinearModel) -> Column:
    """The model's probability of label 1 for each whole text."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: model.probability(np.unique(ngram_slots(text)))).astype("float64")

    return scored(text)


def score_quality(docs: DataFrame, model: LinearModel, text_column: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ACCEPTED_FROM on).

    Null, empty and blank texts get the score of the model's bias alone.
    Existing columns of those two names are replaced; all rows stay.
    """
    scored = docs.withColumn("score", probability(F.col(text_column), model))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED_FROM).cast("int"))
