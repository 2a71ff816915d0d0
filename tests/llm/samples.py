"""Small test corpora and helpers. All words, addresses and numbers are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from notesift.sources.readers import create_local_df

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "words",
    "bucket",
    "start",
    "end",
    "found",
    "range",
    "path",
    "a.b",
)
NO_BROADCAST_SETTINGS = {
    "spark.notesift.llm.maxBroadcastBytes": "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_SYLLABLES = "ka lo mi ne su ta ré vo ßi du an el or ip ya zu".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate `num_words` random words of one to three syllables."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def edited(text: str, seed: int, edits: int = 1) -> str:
    """Return `text` with `edits` randomly chosen words replaced."""
    words, rng = text.split(" "), random.Random(seed)
    for i in rng.sample(range(len(words)), edits):
        words[i] = f"other{seed}"
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank and long texts; null, extreme and duplicate ids; a duplicate row."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "one"),
        (9005, "Two WORDS É İ😀 \x00"),
        (9006, "\n".join(generate_text(9100 + line, 400) for line in range(150))),
        (None, generate_text(9007, 90)),
        (None, generate_text(9008, 90)),
        (None, None),
        (9009, generate_text(9009, 90)),
        (9009, generate_text(9010, 90)),
        (9011, generate_text(9011, 120)),
        (9011, generate_text(9011, 120)),
        (-(2**63), generate_text(9012, 30)),
        (2**63 - 1, generate_text(9013, 30)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) rows, adding `CONFLICTING_COLUMNS`."""
    padded_rows = [(*row, None)[:3] for row in rows]
    return (
        create_local_df(spark, padded_rows, "doc_id long, text string, source string")
        .withColumn("n_chars", length("text").cast("long"))
        .withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})
        .coalesce(partitions)
    )


def rows_of(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_equals_sql(df: DataFrame, sql: str, data_dir: str, table: str) -> None:
    """Assert that `df` has the same columns and rows as `sql` run in DuckDB against `table`."""
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(sql)
        assert df.columns == expected.columns
        assert Counter(map(tuple, df.collect())) == Counter(expected.fetchall())


def assert_preserves_input_rows(
    result: Sequence[dict], input_rows: Sequence[Sequence]
) -> None:
    """Assert that all input rows, including duplicates, and passthrough columns are preserved."""
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(
        r[:2] for r in input_rows
    )
    assert all(row[name] == name for row in result for name in CONFLICTING_COLUMNS)


def find_connected_components(nodes: Iterable, has_edge) -> dict:
    """Map each node to its connected component, using brute-force pairwise comparison."""
    components: list[set] = []
    for node in nodes:
        adjacent = [
            component
            for component in components
            if any(has_edge(node, other) for other in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ]
        components.append({node}.union(*adjacent))
    return {node: component for component in components for node in component}
