import pytest

from notesift.inputs import InputTables
from notesift.operators import documents
from notesift.operators.text import clean_plain_text, segment_text
from notesift.rules.compose import every, make_leaf
from notesift.schemas import SENTENCE_KEY, TAGGED
from tests.support import at, get_data_dir, make_df, rows, sentence

TUITION_RULE = every(make_leaf("Regex", "match", "tuition"))


@pytest.fixture(scope="module")
def stored(spark):
    return make_df(
        spark,
        TAGGED,
        [
            sentence("m1", 9, "tuition again", createdatetime=at("2024-01-02")),
            sentence("m1", 4, "I owe tuition", createdatetime=at("2024-01-09")),
            sentence("m1", 0, "", createdatetime=at("2024-01-01")),
            sentence("m1", 0, "Same id in another source", source="EMAIL"),
            sentence("m2", 0, "tuition", createdatetime=at("2024-01-02")),
        ],
    )


def test_preview_highlights_first_match_despite_position_gaps(stored):
    (hit,) = documents.preview_topic(stored, TUITION_RULE, limit=1).collect()
    assert hit[:5] == (1, "MENTOR", "m1", 4, at("2024-01-02"))
    assert hit.full_text == ["", "I owe tuition", "tuition again"]
    assert hit.highlighted == ". [[I owe tuition]]. tuition again."


def test_attach_context_returns_same_rows_with_and_without_max_hits(stored):
    hits_df = documents.get_first_matches(stored, TUITION_RULE).select(*SENTENCE_KEY)
    unbounded_rows = rows(documents.attach_context(hits_df, stored))
    assert len(unbounded_rows) == 2
    assert unbounded_rows == rows(documents.attach_context(hits_df, stored, max_hits=2))


def test_pagination_preserves_all_sentences(stored):
    pages_df = documents.assemble_documents(stored, page_size=5).filter(
        "source = 'MENTOR'"
    )
    assert rows(pages_df, "source_id", "page", "full_text") == [
        ("m1", 0, ["", "I owe tuition"]),
        ("m1", 1, ["tuition again"]),
        ("m2", 0, ["tuition"]),
    ]


@pytest.mark.parametrize(
    ("scale", "sentence_count", "matching"),
    [("sf0.001", 3_493, 22), ("sf0.01", 17_339, 148)],
)
def test_end_to_end_from_long_documents_to_preview(
    spark, scale, sentence_count, matching
):
    documents_df = InputTables(spark, get_data_dir(scale)).table("documents")
    records_df = documents_df.selectExpr(
        "string(doc_id) AS source_id",
        "array('ENROLLMENT', 'MENTOR', 'EMAIL')[doc_id % 3] AS source",
        "TIMESTAMP_NTZ '2024-01-01' AS createdatetime",
        "text",
    )
    sentences_df = segment_text(clean_plain_text(records_df, "text"), "text")
    rule = every(
        make_leaf("Source", "in", ["mentor note", "email"]),
        make_leaf("Regex", "match", "(^| )of the( |$)"),
    )
    assert sentences_df.count() == sentence_count
    assert documents.get_first_matches(sentences_df, rule).count() == matching
    assert documents.preview_topic(sentences_df, rule).count() == min(matching, 50)
