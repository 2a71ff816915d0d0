"""A linear text classifier over hashed unigrams and bigrams, and a store for named models."""

from collections.abc import Sequence
from dataclasses import dataclass
from io import BytesIO

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    pmod,
    transform,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import ArrayType, FloatType, StructType

from notesift.functions.columns import let
from notesift.functions.matrices import (
    list_parent_indices,
    sum_rows_by_group,
    to_lists,
    to_matrix,
)
from notesift.functions.scores import labelled_scores, softmax
from notesift.functions.text import tokens
from notesift.models.term_pipeline import TermModel
from notesift.sources.files import StorageFolder
from notesift.sources.tables import Commit, Table
from notesift.sources.workspace import checkpoint

# Feature id present in every text; its weights are the intercepts.
BIAS_FEATURE = 0

_WEIGHTS_FILE = "weights.parquet"


@dataclass(frozen=True)
class FeatureConfig:
    """Feature hashing settings. `size` bounds the model size regardless of corpus size."""

    size: int = 1 << 16
    token_pairs: bool = True
    max_length: int | None = None

    def of(self, text: Column) -> Column:
        """Return the distinct feature ids of a text, ignoring case."""
        words = coalesce(tokens(text), array())
        if self.max_length is not None:
            words = F.slice(words, 1, self.max_length)
        ids = transform(let(words, self._hashes), lambda h: pmod(h, self.size - 1) + 1)
        return array_union(array(lit(BIAS_FEATURE)), ids)

    def table(self, examples: DataFrame, *keep_cols: str) -> DataFrame:
        """Return `keep_cols` and the `features` of `sentence_text`, checkpointed for reuse."""
        return checkpoint(
            examples.select(*keep_cols, self.of(col("sentence_text")).alias("features"))
        )

    def _hashes(self, words: Column) -> Column:
        unigrams = transform(words, lambda word: F.hash(word))
        if not self.token_pairs:
            return unigrams
        padding = array(lit(""))
        bigrams = zip_with(
            concat(padding, words), concat(words, padding), lambda a, b: F.hash(a, b)
        )
        return concat(unigrams, bigrams)


@dataclass(frozen=True, eq=False)
class TextClassifier:
    """Softmax regression. `weights` has one row per feature and one column per label."""

    spark: SparkSession
    labels: tuple[str, ...]
    features: FeatureConfig
    weights: np.ndarray

    def logits(self, text: Column) -> Column:
        """Return one logit per label. Usable as the intent model of `TextModels`."""
        return self.logits_of_features(self.features.of(text))

    def scores(self, text: Column) -> Column:
        """Return (label, probability) entries. Usable as the sentiment model of `TextModels`."""
        return labelled_scores(softmax(self.logits(text)), self.labels)

    def logits_of_features(self, feature_ids: Column) -> Column:
        broadcast_weights = self.spark.sparkContext.broadcast(self.weights)

        def logits_batch(ids: pa.Array) -> pa.Array:
            return to_lists(
                compute_logits(broadcast_weights.value, ids).astype(np.float32)
            )

        return arrow_udf(logits_batch, ArrayType(FloatType()))(feature_ids)


def compute_logits(weights: np.ndarray, feature_ids: pa.Array) -> np.ndarray:
    """Compute the logits for a batch of texts from their feature ids."""
    ids = feature_ids.flatten().to_numpy()
    return sum_rows_by_group(
        weights, ids, list_parent_indices(feature_ids), len(feature_ids)
    )


class ModelStore:
    """Stores classifiers by name under one folder. Loading returns the latest version."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def save(self, name: str, model: TextClassifier) -> None:
        """Write the weights as one small file. Their size is bounded, so no Spark job is needed."""
        nonzero_ids = np.flatnonzero(model.weights.any(axis=1))
        table = self._table(name)
        buffer = BytesIO()
        rows = pa.table(
            {"feature": nonzero_ids, "weights": to_lists(model.weights[nonzero_ids])}
        )
        pq.write_table(rows, buffer)
        folder = StorageFolder(self.spark, table.new_folder())
        folder.create_file(_WEIGHTS_FILE, buffer.getvalue())
        schema = from_arrow_schema(rows.schema)
        table.adopt(
            folder.path, schema, labels=model.labels, features=vars(model.features)
        )

    def save_pipeline(self, name: str, model: TermModel) -> None:
        """Write all stages before committing, so an interrupted save keeps the previous model."""
        table = self._table(name)
        folder = table.new_folder()
        model.pipeline.save(folder)
        table.adopt(folder, StructType(), labels=model.labels)

    def is_pipeline(self, name: str) -> bool:
        return "features" not in self._saved(name).properties

    def load_pipeline(
        self, name: str, expected_labels: Sequence[str] | None = None
    ) -> TermModel:
        commit = self._saved(name, expected_labels)
        return TermModel(
            PipelineModel.load(commit.folder), tuple(commit.properties["labels"])
        )

    def load(
        self, name: str, expected_labels: Sequence[str] | None = None
    ) -> TextClassifier:
        commit = self._saved(name, expected_labels)
        rows = pq.read_table(
            BytesIO(StorageFolder(self.spark, commit.folder).read_bytes(_WEIGHTS_FILE))
        )
        labels = tuple(commit.properties["labels"])
        feature_config = FeatureConfig(**commit.properties["features"])
        weights = np.zeros((feature_config.size, len(labels)), np.float32)
        _, stored_weights = to_matrix(rows["weights"].combine_chunks(), len(labels))
        weights[rows["feature"].to_numpy()] = stored_weights
        return TextClassifier(self.spark, labels, feature_config, weights)

    def _saved(self, name: str, expected_labels: Sequence[str] | None = None) -> Commit:
        commit = self._table(name).head()
        if commit.version == 0:
            raise FileNotFoundError(
                f"no model {name!r} has been saved in {self.folder}"
            )
        labels = commit.properties["labels"]
        if expected_labels is not None and labels != list(expected_labels):
            raise ValueError(
                f"the model {name!r} is for other labels: {', '.join(labels)}"
            )
        return commit

    def _table(self, name: str) -> Table:
        return Table(self.spark, f"{self.folder}/{name}")
