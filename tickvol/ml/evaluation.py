"""RMSPE as an MLlib ``Evaluator``, so tuning tools such as ``CrossValidator`` can use it."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param.shared import HasLabelCol, HasPredictionCol, HasWeightCol
from pyspark.sql import DataFrame

from tickvol.functions.metrics import rmspe


class RmspeEvaluator(Evaluator, HasLabelCol, HasPredictionCol, HasWeightCol):
    """Root mean squared percentage error, as a fraction; lower is better.

    Terms with label 0 and prediction 0 are skipped; a label 0 with a non-zero
    prediction makes the score infinite. An optional weight column counts a
    row as that many identical rows. One distributed aggregate per call.
    """

    @keyword_only
    def __init__(self, labelCol: str = "target", predictionCol: str = "prediction", weightCol: str | None = None):
        super().__init__()
        self._setDefault(labelCol="target", predictionCol="prediction")
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def _evaluate(self, dataset: DataFrame) -> float:
        weight = self.getOrDefault(self.weightCol) if self.isDefined(self.weightCol) else None
        value = dataset.agg(rmspe(self.getLabelCol(), self.getPredictionCol(), weight)).first()[0]
        return float("nan") if value is None else float(value)

    def isLargerBetter(self) -> bool:
        return False
