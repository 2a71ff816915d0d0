"""An MLlib text classification pipeline: n-grams, hashed TF, IDF and logistic regression.

All stages are built into Spark, so a saved model can score raw `sentence_text` on any cluster,
without this library or a Python worker. Gradients are summed over all examples, so the fit is
independent of partitioning.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import IDF, HashingTF, NGram, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct

from notesift.functions.columns import text_literal
from notesift.functions.text import TOKEN_PATTERN
from notesift.models.regression import fit_logistic_regression
from notesift.sources.readers import create_local_df
from notesift.sources.workspace import checkpoint

TERM_SLOTS = 1 << 14

# Each label gets one empty placeholder example with this weight, so that the model covers every
# label and has finite intercepts even if some or all labels have no training examples.
_ANCHOR_WEIGHT = 1e-6


class GridPoint(NamedTuple):
    """One hyperparameter combination: the maximum n-gram size and the L2 penalty."""

    max_ngram: int
    penalty: float


@dataclass(frozen=True)
class TermModel:
    """A fitted pipeline that maps `sentence_text` to one logit per label."""

    pipeline: PipelineModel
    labels: tuple[str, ...]

    def with_logits(self, df: DataFrame, name: str = "intent_logits") -> DataFrame:
        """Add the logits column. For enrichment, pass this model as `intent` to `TextModels`."""
        input_df = df.drop(name).select(struct("*").alias("row"), "sentence_text")
        logits = vector_to_array("rawPrediction", "float32").alias(name)
        return self.pipeline.transform(input_df).select("row.*", logits)


class TermTable:
    """Term counts for examples with `split` and `label_id`, computed once and reused across fits.

    Document frequencies and model weights are learned from the 'train' split only.
    """

    def __init__(
        self,
        examples: DataFrame,
        labels: Sequence[str],
        max_ngrams: Collection[int],
        max_length: int | None = None,
        num_features: int = TERM_SLOTS,
    ):
        self._labels = tuple(labels)
        self._max_length = max_length
        self._slots = num_features
        placeholders = create_local_df(
            examples.sparkSession,
            [
                ("", "anchor", label_id, _ANCHOR_WEIGHT)
                for label_id in range(len(labels))
            ],
            "sentence_text string, split string, label_id int, weight double",
        )
        df = examples.select(
            "sentence_text", "split", "label_id", lit(1.0).alias("weight")
        )
        counts_df = PipelineModel(self._counting(max_ngrams)).transform(
            df.union(placeholders)
        )
        output_cols = [*df.columns[1:], *(f"counts_{n}" for n in max_ngrams)]
        self._counted = checkpoint(counts_df.select(*output_cols).hint("rebalance"))
        self._train = train_df = self._counted.filter("split IN ('train', 'anchor')")
        self._weighting = {
            n: IDF(inputCol=f"counts_{n}", outputCol="features").fit(train_df)
            for n in max_ngrams
        }

    def fit(self, params: GridPoint) -> TermModel:
        """Fit a model with the given hyperparameters. This method is thread-safe."""
        idf_model = self._weighting[params.max_ngram]
        counts_col = idf_model.getInputCol()
        idf_weights = idf_model.idf.toArray()
        lr_model = fit_logistic_regression(
            self._train, counts_col, idf_weights, params.penalty
        )
        stages = [*self._counting([params.max_ngram]), idf_model, lr_model]
        return TermModel(PipelineModel(stages), self._labels)

    def scored(self, model: TermModel) -> DataFrame:
        """Return (split, label_id, logits) from the stored counts, for a model from `fit`."""
        scorer = PipelineModel(model.pipeline.stages[-2:])
        scored = scorer.transform(self._counted.filter("split != 'anchor'"))
        return scored.select(
            "split", "label_id", vector_to_array("rawPrediction").alias("logits")
        )

    def _counting(self, max_ngrams: Collection[int]) -> list[Transformer]:
        """Build the pipeline stages that add a `counts_<n>` column for each n in `max_ngrams`."""
        tokens_sql = f"regexp_extract_all(lower(sentence_text), {text_literal(TOKEN_PATTERN)}, 0)"
        if self._max_length is not None:
            tokens_sql = f"slice({tokens_sql}, 1, {self._max_length})"
        stages = [
            _add_column_transformer(f"coalesce({tokens_sql}, array()) AS grams_1")
        ]
        for n in range(2, max(max_ngrams) + 1):
            stages.append(NGram(n=n, inputCol="grams_1", outputCol=f"grams_{n}"))
        for n in max_ngrams:
            ngram_cols = ", ".join(f"grams_{i}" for i in range(1, n + 1))
            terms_col = f"terms_{n}"
            tf = HashingTF(
                numFeatures=self._slots, inputCol=terms_col, outputCol=f"counts_{n}"
            )
            stages += [
                _add_column_transformer(f"concat({ngram_cols}) AS {terms_col}"),
                tf,
            ]
        return stages


def _add_column_transformer(column: str) -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT *, {column} FROM __THIS__")
