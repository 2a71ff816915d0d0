"""Convert HTML to plain text."""

import html
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, regexp_replace, when
from pyspark.sql.types import StringType

_LONG_DECIMAL_ENTITY = re.compile(r"&#([0-9]{9,})")


def without_tags(text: Column) -> Column:
    """Replace each span from '<' to the next '>' with a space. Script and style bodies are kept.

    An unclosed '<' is kept, along with the rest of the text and one trailing space. Consuming that
    remainder in a single match avoids quadratic time on text with many unclosed '<'.
    """
    return regexp_replace(text, r"<[^>]*+>|(<[^>]*+)", "$1 ")


def decode_html_entities(text: Column) -> Column:
    """Decode named and numeric HTML5 entities once. Only texts with an '&' are sent to Python."""
    decode_udf = arrow_udf(_decode_batch, StringType())
    return coalesce(decode_udf(when(text.contains("&"), text)), text)


def _decode_batch(texts: pa.Array) -> pa.Array:
    return pa.array(
        [text and _unescape_html(text) for text in texts.to_pylist()], texts.type
    )


def _unescape_html(text: str) -> str:
    # Python limits the length of parsed integers. Truncating to eight significant digits is safe
    # because the value is still outside the Unicode range.
    text = _LONG_DECIMAL_ENTITY.sub(
        lambda match: "&#0" + match[1].lstrip("0")[:8], text
    )
    return html.unescape(text)
