"""PII masking for unprivileged readers and permanent erasure of data subjects on request."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame

from larder.functions.identity import mask_mailbox, mask_middle
from larder.governance.contracts import Contract
from larder.session import create_local_df, persisted
from larder.sources.tables import Table

log = logging.getLogger(__name__)

# Masking function for each PII type that a contract can declare.
MASKS = {
    "email": mask_mailbox,
    "number": mask_middle,
    "name": partial(mask_middle, head=1, tail=0),
}
ALREADY_MASKED = "masked"


def mask_for_group(df: DataFrame, contract: Contract, group: str) -> DataFrame:
    """Mask the contract's PII columns unless it lists ``group`` as privileged.

    Masking is applied on read; stored values are not modified.
    """
    if group in contract.privileged_groups:
        return df
    unmasked_pii = {
        name: pii_type
        for name, pii_type in contract.personal_data.items()
        if pii_type != ALREADY_MASKED
    }
    return df.withColumns(
        {
            name: MASKS[pii_type](name)
            for name, pii_type in unmasked_pii.items()
            if name in df.columns
        }
    )


def erase_subjects(table: Table, requests_df: DataFrame, key: str) -> DataFrame:
    """Purge data subjects whose ``key`` is in ``requests_df`` from the files of every table version.

    Deleting them from the current version alone would leave them readable in the history. Returns
    ``erased_rows`` per ``version``, null for expired versions. The operation is idempotent, and
    duplicate requests and unknown subjects are ignored.
    """
    with persisted(requests_df.select(key).dropna().distinct()) as subjects_df:
        erased_counts = table.purge(subjects_df)
    log.info("rows erased from %s, by version: %s", table.path, erased_counts)
    return create_local_df(
        table.spark, list(erased_counts.items()), "version int, erased_rows bigint"
    )
