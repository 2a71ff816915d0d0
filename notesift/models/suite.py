"""The three text models used for enrichment, and adapters for pretrained models."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type

from notesift.functions.columns import with_materialized_column
from notesift.functions.matrices import softmax_rows
from notesift.models.grammar import shallow_parse
from notesift.models.lexicon import cue_word_intent, lexicon_sentiment
from notesift.models.term_pipeline import TermModel
from notesift.schemas import PARSED, SENTIMENTS

TextModel = Callable[[Column], Column]

RAW_OUTPUT_COLUMNS = ("sentiment_scores", "intent_logits", "tokens")


class TextModels:
    """Models that map sentence text to the raw output columns defined in `schemas.PARSED`."""

    def __init__(
        self,
        sentiment: TextModel = lexicon_sentiment,
        intent: TextModel | TermModel = cue_word_intent,
        parser: TextModel = shallow_parse,
    ):
        self.sentiment = sentiment
        self.intent = intent
        self.parser = parser
        self._models = dict(
            zip(RAW_OUTPUT_COLUMNS, (sentiment, intent, parser), strict=True)
        )
        self._outputs: dict[str, Column] = {}

    def with_missing_outputs(self, sentences: DataFrame) -> DataFrame:
        """Add any missing raw output columns. Column expressions are cached across batches."""
        for name, model in self._models.items():
            if name in sentences.columns:
                continue
            if isinstance(model, TermModel):
                sentences = model.with_logits(sentences, name)
                continue
            if name not in self._outputs:
                self._outputs[name] = model(col("sentence_text"))
            sentences = with_materialized_column(sentences, name, self._outputs[name])
        return sentences


def make_pretrained_model(
    output_col: str,
    load_model: Callable[[], Callable[[list[str]], Sequence]],
    batch_size: int = 128,
) -> TextModel:
    """Wrap a Python model in an Arrow UDF for batch inference on the executors.

    `output_col` is 'sentiment_scores', 'intent_logits' or 'tokens'. `load_model` is called once per
    task and returns a function that takes up to `batch_size` texts and returns one value of that
    column per text.
    """
    column_type = PARSED[output_col].dataType
    arrow_type = to_arrow_type(column_type)

    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model()
        for batch in batches:
            texts, predictions = batch.to_pylist(), []
            for start in range(0, len(texts), batch_size):
                predictions.extend(model(texts[start : start + batch_size]))
            yield pa.array(predictions, arrow_type)

    return arrow_udf(predict_batches, column_type)


def make_zero_shot_model(
    load_model: Callable[[], Callable[[list[tuple[str, str]]], Sequence[float]]],
    labels: Sequence[str] = SENTIMENTS,
    template: str = "This example is {}.",
) -> TextModel:
    """Build a zero-shot sentiment model from a pretrained entailment (NLI) model.

    `load_model` returns a function that maps (premise, hypothesis) pairs to entailment logits. Each
    label is formatted into one hypothesis, and the scores are the softmax over the labels' logits.
    """
    hypotheses = [template.format(label) for label in labels]

    def load_scorer() -> Callable[[list[str]], list]:
        nli_model = load_model()

        def score(texts: list[str]) -> list:
            pairs = [(text, hypothesis) for text in texts for hypothesis in hypotheses]
            logits = np.reshape(nli_model(pairs), (len(texts), len(hypotheses)))
            return [
                list(zip(labels, row, strict=True))
                for row in softmax_rows(logits).tolist()
            ]

        return score

    return make_pretrained_model("sentiment_scores", load_scorer)
