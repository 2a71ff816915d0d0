"""Label sets, key columns and table schemas shared by all jobs."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MENTOR = "MENTOR"
ENROLLMENT = "ENROLLMENT"
EMAIL = "EMAIL"

# Maps the source names used in rules to the stored source codes.
SOURCE_CODES = {"mentor note": MENTOR, "enrollment note": ENROLLMENT, "email": EMAIL}

# Sentiment labels in tie-break order, and intent labels in class ID order.
SENTIMENTS = ("very negative", "very positive", "neutral", "positive", "negative")
NEGATIVE_SENTIMENTS = ("negative", "very negative")
INTENTS = (
    "statement",
    "request",
    "action-request",
    "information-request",
    "yes-no-question",
)

# Semantic role columns.
ROLES = ("agent", "lemma", "theme", "goal", "beneficiary", "entities_related_to_lemma")

ADDRESS_COLUMNS = tuple(f"email_{number}" for number in range(1, 7))
EMBEDDING_DIM = 384

# Composite keys, because an ID is unique only within its source.
DOCUMENT_KEY = ["source", "source_id"]
SENTENCE_KEY = [*DOCUMENT_KEY, "sentence_pos"]

# Partition columns for sentence tables. They are not in the row schema, but filters can use them.
MONTH, CELL = "created_month", "cell"

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_TIME = TimestampNTZType()
_TEXTS = ArrayType(StringType())
_FLOATS = ArrayType(FloatType())


def _build_schema(*base_fields: StructField, **extra_fields: DataType) -> StructType:
    return StructType(
        [
            *base_fields,
            *(StructField(name, dtype) for name, dtype in extra_fields.items()),
        ]
    )


PEOPLE = _build_schema(pidm=_LONG, **dict.fromkeys(ADDRESS_COLUMNS, _TEXT))
EMAILS = _build_schema(
    id=_TEXT, created=_TIME, html=_TEXT, incoming=_INT, sender=_TEXT, recipient=_TEXT
)
MENTOR_NOTES = _build_schema(
    id=_TEXT, created=_TIME, pidm=_TEXT, type=_TEXT, text=_TEXT
)
ENROLLMENT_NOTES = _build_schema(
    id=_TEXT, created=_TIME, modified=_TIME, pidm=_TEXT, text=_TEXT
)
PLAIN_DOCUMENTS = _build_schema(doc_id=_LONG, text=_TEXT)

_DOCUMENT_METADATA = _build_schema(
    source_id=_TEXT, source=_TEXT, createdatetime=_TIME, pidm=_LONG, type=_TEXT
)
SENTENCE = _build_schema(*_DOCUMENT_METADATA, sentence_text=_TEXT, sentence_pos=_INT)

TOKEN = _build_schema(
    i=_INT,
    text=_TEXT,
    lemma=_TEXT,
    pos=_TEXT,
    dep=_TEXT,
    head=_INT,
    is_punct=BooleanType(),
)
PARSED = _build_schema(
    *SENTENCE,
    sentiment_scores=ArrayType(_build_schema(label=_TEXT, score=DoubleType())),
    intent_logits=_FLOATS,
    tokens=ArrayType(TOKEN),
)
ENRICHED = _build_schema(
    *SENTENCE,
    sentiment=_TEXT,
    intent_type=_TEXT,
    intent_score=FloatType(),
    **dict.fromkeys(ROLES, _TEXTS),
    embedding=_FLOATS,
)
TAGGED = _build_schema(*ENRICHED, topics=_TEXTS)
SERVING = _build_schema(*(field for field in ENRICHED if field.name != "intent_score"))
QUARANTINE = _build_schema(*SERVING, status=_TEXT)

RULESETS = _build_schema(
    id=_TEXT,
    owner_id=_TEXT,
    name=_TEXT,
    last_update=_TIME,
    expression=_TEXT,
    schema_version=_TEXT,
    is_active=BooleanType(),
)
WORD_VECTORS = _build_schema(word=_TEXT, embedding=_FLOATS)
RAW_INTENTS = _build_schema(id=_TEXT, intent_type=_TEXT, sentence_text=_TEXT)
HELDOUT_LOGITS = _build_schema(
    example_id=_LONG, epoch=_INT, sentence_text=_TEXT, label=_TEXT, logits=_FLOATS
)

INPUT_TABLES = {
    "people": PEOPLE,
    "emails": EMAILS,
    "mentor_notes": MENTOR_NOTES,
    "enrollment_notes": ENROLLMENT_NOTES,
    "documents": PLAIN_DOCUMENTS,
    "parsed_sentences": PARSED,
    "sentence_batch": ENRICHED,
    "sentence_history": TAGGED,
    "rulesets": RULESETS,
    "word_vectors": WORD_VECTORS,
    "raw_intents": RAW_INTENTS,
    "heldout_logits": HELDOUT_LOGITS,
}
