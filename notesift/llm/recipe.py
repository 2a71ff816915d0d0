"""Production settings shared by the corpus pipeline and the predefined reports."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import crc32

from notesift.llm.corpus import read_labels
from notesift.llm.mixing import assign_cyclic_weights
from notesift.llm.packing import pack_pieces
from notesift.llm.quality import fit_log_ratios, select_trusted_documents
from notesift.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
SOURCE_WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
TOKENIZER_FILENAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 0
SEQUENCE_TOKENS = 2048


def fit_quality_model(docs: DataFrame, data_dir: str) -> np.ndarray:
    """Fit log ratios between the documents marked good in the `labels` table and all of `docs`."""
    return fit_log_ratios(
        select_trusted_documents(docs, read_labels(docs.sparkSession, data_dir)), docs
    )


def source_weights(docs: DataFrame) -> DataFrame:
    return assign_cyclic_weights(docs, SOURCE_WEIGHTS)


def tokenize_documents(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces and add a CRC32 checksum of each piece's token IDs."""
    pieces = tokenize_into_pieces(
        docs,
        resolve_tokenizer_path(TOKENIZER_FILENAME),
        SEQUENCE_TOKENS,
        EOS_TOKEN_ID,
        word_by_word=True,
    )
    return pieces.withColumn("ids_crc32", crc32("token_ids"))


def pack(pieces: DataFrame) -> DataFrame:
    return pack_pieces(pieces, SEQUENCE_TOKENS).pieces
