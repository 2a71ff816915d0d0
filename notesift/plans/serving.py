"""Jobs that populate the serving table used by previews."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from notesift.operators.sampling import DEFAULT_SEED, is_sampled_document
from notesift.operators.serving import LOADED, with_load_status
from notesift.schemas import EMBEDDING_DIM, QUARANTINE, SERVING
from notesift.sources.files import StorageFolder
from notesift.sources.readers import scan_table
from notesift.sources.tables import Table

log = logging.getLogger(__name__)


def run_sample(
    sentences: DataFrame, target: Table, fraction: float = 0.1, seed: int = DEFAULT_SEED
) -> None:
    """Overwrite `target` with the serving columns of about `fraction` of the documents.

    Sampling is per document, so all sentences of a sampled document are included.
    """
    target.replace(
        sentences.filter(is_sampled_document(fraction, seed)).select(*SERVING.names)
    )


def export_serving(
    sentences: DataFrame,
    target: Table,
    quarantine: Table,
    dim: int = EMBEDDING_DIM,
    unique_keys: bool = False,
) -> bool:
    """Overwrite `target` with the rows that meet its constraints and `quarantine` with the rest.

    Rejected rows are stored in full, with the `status` assigned by `with_load_status`. Input with
    `unique_keys`, such as the history table, is validated in a single scan. If the input is empty,
    leave both tables unchanged and return False.
    """
    status_df = with_load_status(sentences, dim, unique_keys)
    staging = StorageFolder(target.spark, target.new_folder())
    status_df.write.parquet(staging.path, partitionBy="status")
    partitions = staging.matching("status=*")
    valid_partitions = staging.matching(f"status={LOADED}")
    if not partitions:
        log.warning("no sentences to load; %s is unchanged", target.path)
        return False
    # Write rejected rows to separate files so they outlive this version of the target table.
    if partitions == valid_partitions:
        quarantine.truncate(QUARANTINE)
    else:
        staged_df = scan_table(target.spark, staging.path, QUARANTINE)
        quarantine.replace(staged_df.filter(col("status") != LOADED))
    if valid_partitions:
        target.adopt(*valid_partitions, SERVING)
    else:
        target.truncate(SERVING)
    return True
