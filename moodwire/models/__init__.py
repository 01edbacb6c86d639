"""Star-rating (1-5) text classifiers. Any `Scorer` can be used with any text labelling job."""

from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame


class Scorer(Protocol):
    """A model that outputs five logits per text, one for each rating from one to five stars."""

    def add_logits(self, df: DataFrame, text: Column, name: str) -> DataFrame:
        """Add the `array<double>` column `name`, row by row, for a text that is never NULL."""


def to_arrow_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
