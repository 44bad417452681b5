"""Feature hashing for the text models: word arrays to sparse vectors, without a vocabulary."""

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import HashingTF, VarianceThresholdSelector
from pyspark.sql import DataFrame

# Words are hashed into this many features, which bounds the model size.
NUM_HASH_FEATURES = 2**16


def fit_hasher(
    documents: DataFrame, input_col: str, binary: bool = False
) -> Transformer:
    """Fit a transformer that hashes ``input_col`` into ``features``, dropping zero-variance ones.

    Most of those are always zero. They carry no information, and would only slow down training and
    distort its smoothing.
    """
    hasher = HashingTF(
        numFeatures=NUM_HASH_FEATURES,
        binary=binary,
        inputCol=input_col,
        outputCol="slots",
    )
    selector = VarianceThresholdSelector(featuresCol="slots", outputCol="features")
    selector_model = selector.fit(hasher.transform(documents))
    if not selector_model.selectedFeatures:
        return hasher.setOutputCol("features")
    return PipelineModel([hasher, selector_model])
