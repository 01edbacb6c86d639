"""A linear model stored as a table: a text's logits are the mean weights of its tokens."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from moodwire.models import to_arrow_list_array
from moodwire.models.wordpiece import BatchTokenizer, Vocabulary, collect_vocabulary
from moodwire.schemas import STARS

BATCH_SIZE = 10_000


@dataclass(frozen=True)
class TokenWeightsModel:
    """Scores texts in batches of `batch_size` within each partition, without a shuffle.

    Like BERT, it truncates each text to 510 tokens, unless `whole_texts` is set.
    """

    vocabulary: Vocabulary
    weights: np.ndarray
    batch_size: int = BATCH_SIZE
    whole_texts: bool = False

    def __post_init__(self) -> None:
        if self.batch_size < 1:
            raise ValueError("the batch size must be positive")

    @classmethod
    def from_table(
        cls, table: DataFrame, batch_size: int = BATCH_SIZE, whole_texts: bool = False
    ) -> "TokenWeightsModel":
        """Load a table with `token_id`, `token` and five `weights` per token."""
        arrow_table = collect_vocabulary(table.select("token_id", "token", "weights"))
        vocabulary = Vocabulary.from_arrow(arrow_table)
        weights = pc.list_flatten(arrow_table["weights"]).to_numpy()
        lengths = pc.list_value_length(arrow_table["weights"]).unique().to_pylist()
        if lengths != [len(STARS)] or not np.isfinite(weights).all():
            raise ValueError("every token needs five finite weights")
        return cls(vocabulary, weights.reshape(-1, len(STARS)), batch_size, whole_texts)

    def add_logits(self, df: DataFrame, text: Column, name: str) -> DataFrame:
        @arrow_udf("array<double>")
        def mean_token_weights(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokenizer = BatchTokenizer(self.vocabulary)
            weights_by_star = np.ascontiguousarray(self.weights.T, np.float64)
            for batch in batches:
                for start in range(0, len(batch), self.batch_size):
                    texts = batch.slice(start, self.batch_size)
                    offsets, indices, _ = windows = tokenizer.model_input(
                        texts, self.whole_texts
                    )
                    sums = [
                        np.add.reduceat(weights[indices], offsets[:-1])
                        for weights in weights_by_star
                    ]
                    means = np.column_stack(sums) / np.diff(offsets)[:, None]
                    yield to_arrow_list_array(windows.per_text(means))

        return df.withColumn(name, mean_token_weights(text))
