"""Random Fourier features: a radial-kernel regressor as a linear model (Rahimi and Recht, 2007).

An exact kernel machine needs all pairs of training rows. Mapping each row
to cos(Wx + b) with Gaussian W turns the radial kernel into an inner
product, so a distributed linear regression fits it in one pass. The map
runs per Arrow batch with NumPy.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


class RandomFourierFeatures:
    """Fits the random projection for the radial kernel exp(-gamma * |x - y|^2)."""

    def __init__(self, inputCol: str = "features", outputCol: str = "rff", components: int = 300,
                 gamma: float | None = None, seed: int = 42):
        self.inputCol, self.outputCol = inputCol, outputCol
        self.components, self.gamma, self.seed = components, gamma, seed

    def fit(self, df: DataFrame) -> "RandomFourierModel":
        dim = len(df.select(self.inputCol).first()[0])
        gamma = self.gamma if self.gamma is not None else 1.0 / dim
        rng = np.random.default_rng(self.seed)
        w = rng.normal(0.0, np.sqrt(2.0 * gamma), size=(dim, self.components))
        b = rng.uniform(0.0, 2.0 * np.pi, size=self.components)
        return RandomFourierModel(self.inputCol, self.outputCol, w, b)


class RandomFourierModel:
    def __init__(self, inputCol: str, outputCol: str, w: np.ndarray, b: np.ndarray):
        self.inputCol, self.outputCol, self.w, self.b = inputCol, outputCol, w, b

    def transform(self, df: DataFrame) -> DataFrame:
        w, b = self.w, self.b
        scale = np.sqrt(2.0 / w.shape[1])

        @pandas_udf("array<double>")
        def project(x: pd.Series) -> pd.Series:
            m = np.vstack(x.to_numpy()) if len(x) else np.zeros((0, w.shape[0]))
            z = scale * np.cos(m @ w + b)
            return pd.Series(list(z))

        return df.withColumn(self.outputCol, array_to_vector(project(vector_to_array(F.col(self.inputCol)))))
