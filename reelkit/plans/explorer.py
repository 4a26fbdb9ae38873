"""Load explorer pages from a stored table of titles."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from reelkit import tables
from reelkit.operators import explorer
from reelkit.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)


def load_page(
    warehouse: Warehouse,
    table: Table = tables.PREDICTIONS,
    requests: DataFrame | None = None,
    literal: bool = False,
) -> DataFrame:
    """Build the page for ``requests`` or the default selection. Log a warning and return no rows if the table is empty."""
    base_df = explorer.build_explorer_base(warehouse.read(table))
    if base_df.isEmpty():
        log.warning(
            "%s holds no titles; run the playlists flow first", warehouse.path(table)
        )
        base_df = base_df.limit(0)
    return explorer.build_page(
        base_df,
        explorer.build_selection(warehouse.spark) if requests is None else requests,
        literal,
    )
