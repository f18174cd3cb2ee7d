"""Predicting labels from the words of a product description, learnt from labelled products."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hashed features of a description; the size of a model, whatever it learns from.
FEATURES = 1 << 16


def terms(text: Column) -> Column:
    """What a description is judged by: its distinct words, and its first word apart from them.

    The first word mostly names the kind of product. Digits, which tell sizes, are left out.
    """
    words = F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), F.lit(0))
    first = F.transform(F.slice(words, 1, 1), lambda word: F.concat(F.lit("1 "), word))
    return F.array_union(words, first)


def with_predicted_label(products: DataFrame, labelled: DataFrame, label: str,
                         domain: list[str]) -> DataFrame:
    """``products`` with the likeliest value of ``label`` and its probability, ``<label>_confidence``.

    ``products`` has a column ``terms``, ``labelled`` also ``label``. Only values of ``domain`` are learnt. Of
    a description without a known word the commonest label is predicted; with nothing to learn from it is
    the first of the domain, at the odds of a blind guess.
    """
    known = labelled.where(F.col(label).isin(domain)).select("terms", label)
    # At most as many rows as the domain has values.
    seen = sorted(r[0] for r in known.select(label).distinct().collect())
    confidence = f"{label}_confidence"
    if not seen:
        return products.withColumn(label, F.lit(domain[0])).withColumn(
            confidence, F.lit(1.0 / len(domain)))
    hashed = HashingTF(numFeatures=FEATURES, binary=True, inputCol="terms", outputCol="__features")
    names = F.array(*[F.lit(value) for value in seen])
    learner = NaiveBayes(featuresCol="__features", labelCol="__label", smoothing=0.1,
                         probabilityCol="__probability", predictionCol="__prediction",
                         rawPredictionCol="__raw")
    model = learner.fit(hashed.transform(known).withColumn(
        "__label", (F.array_position(names, F.col(label)) - 1).cast("double")))
    predicted = model.transform(hashed.transform(products))
    return predicted.select(
        *products.columns, F.get(names, F.col("__prediction").cast("int")).alias(label),
        F.array_max(vector_to_array("__probability")).alias(confidence))
