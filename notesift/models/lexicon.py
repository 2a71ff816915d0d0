"""Lexicon-based sentiment and intent baselines that need no training or downloads."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    get,
    greatest,
    least,
    lit,
    lower,
    transform,
    when,
    zeroifnull,
)

from notesift.functions.columns import any_of, let
from notesift.functions.scores import labelled_scores, softmax
from notesift.functions.text import tokens
from notesift.schemas import INTENTS, SENTIMENTS

# The value of each sentiment label on the word polarity scale.
SENTIMENT_SCORES = {
    "very negative": -2,
    "negative": -1,
    "neutral": 0,
    "positive": 1,
    "very positive": 2,
}

# English words by polarity.
WORDS_BY_POLARITY = {
    -2: """angry awful desperate devastated disaster disastrous dreadful furious hate hated hopeless
        horrible impossible miserable nightmare panic terrible unbearable worst""".split(),
    -1: """afraid anxious bad behind confused confusing difficult disappointed fail failed
        frustrated hard late overwhelmed problem sad slow sorry stressed struggling stuck tired
        tiring trouble unclear unhappy unsure upset worried wrong""".split(),
    1: """appreciate better calm clear confident easy enjoy fine glad good happy helpful hopeful
        nice passed pleased progress proud ready smooth thank thanks useful""".split(),
    2: """amazing awesome brilliant congratulations delighted ecstatic excellent fantastic great
        love loved outstanding overjoyed perfect superb thrilled wonderful""".split(),
}

# Tokenizing "n't" produces the token "t".
NEGATORS = ("not", "no", "never", "cannot", "hardly", "t")
_NEGATION_WINDOW = 2

# Each intent's regex, matched against lowercased text, and the logit assigned on a match. Sentence
# splitting drops question marks, so questions are detected by their opening words.
_SENTENCE_START = r"(?:^|[.!?] )"
INTENT_CUES = {
    "statement": ("", 2),
    "request": (r"\b(?:i|we)(?: would like|'d like| need| want| request)\b", 4),
    "action-request": (
        rf"\b(?:please|kindly)\b|{_SENTENCE_START}(?:can|could|would|will) you\b",
        7,
    ),
    "information-request": (
        rf"{_SENTENCE_START}(?:what|when|where|who|why|how|which|tell me)\b",
        6,
    ),
    "yes-no-question": (
        rf"{_SENTENCE_START}(?:is|are|am|was|do|does|did|can|may|will|should|has)\b",
        5,
    ),
}


def lexicon_sentiment(
    text: Column, polarities: Mapping[int, Sequence[str]] = WORDS_BY_POLARITY
) -> Column:
    """Return a (label, score) entry for each sentiment, with scores that sum to 1.

    Word polarities are summed, with the sign flipped for words shortly after a negator, and the
    total is clamped to [-2, 2]. Labels closer to that total score higher.
    """
    total_polarity = zeroifnull(
        let(tokens(text), lambda words: _sum_polarity(words, polarities))
    )
    logits = let(
        greatest(least(total_polarity, lit(2)), lit(-2)),
        lambda polarity: array(
            *(-F.abs(polarity - SENTIMENT_SCORES[label]) for label in SENTIMENTS)
        ),
    )
    return labelled_scores(softmax(logits), SENTIMENTS)


def cue_word_intent(text: Column) -> Column:
    """Return one logit per intent, in class id order. Text with no cue defaults to a statement."""

    def build_logits(lower_text: Column) -> Column:
        cues = [INTENT_CUES[intent] for intent in INTENTS]
        return array(
            *(
                when(lower_text.rlike(pattern), logit).otherwise(0)
                for pattern, logit in cues
            )
        )

    return let(lower(text), build_logits).cast("array<float>")


def _sum_polarity(words: Column, polarities: Mapping[int, Sequence[str]]) -> Column:
    def word_polarity(word: Column, index: Column) -> Column:
        polarity = coalesce(
            *(when(word.isin(*terms), p) for p, terms in polarities.items())
        )
        preceding_words = [
            get(words, index - offset) for offset in range(1, _NEGATION_WINDOW + 1)
        ]
        return polarity * when(
            any_of([w.isin(*NEGATORS) for w in preceding_words]), -1
        ).otherwise(1)

    values = array_compact(transform(words, word_polarity))
    return aggregate(values, lit(0), lambda acc, x: acc + x)
