"""The trained text classifier as a stage of Spark ML pipelines, saved and loaded with them."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param.shared import HasInputCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession

from brandtrace.classify import embeddings
from brandtrace.functions import labels as L


class MerchantClassifier(Transformer, HasInputCol, HasPredictionCol, MLReadable, MLWritable):
    """Adds the likeliest merchant of the narratives in ``inputCol`` as ``predictionCol``."""

    @keyword_only
    def __init__(self, *, models: embeddings.TextModels | None = None, inputCol: str = "input", predictionCol: str = "merchant"):
        super().__init__()
        self.models = models
        self._set(inputCol=inputCol, predictionCol=predictionCol)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        columns, text = dataset.columns, self.getInputCol()
        found = embeddings.classify(self.models, dataset, text)
        merchant = L.decode_label("prediction", self.models.settings[0]["label"])
        return found.select(*columns, merchant.alias(self.getPredictionCol()))

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader()


class _Writer(MLWriter):
    def __init__(self, stage: MerchantClassifier):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.stage, path, self.sparkSession)
        self.stage.models.save(f"{path}/model")


class _Reader(MLReader):
    def load(self, path: str) -> MerchantClassifier:
        spark = SparkSession.active()
        metadata = DefaultParamsReader.loadMetadata(path, spark)
        stage = MerchantClassifier(models=embeddings.load(spark, f"{path}/model"))
        stage._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(stage, metadata)
        return stage
