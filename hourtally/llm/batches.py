"""Rows on their way through Python workers."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd


def in_parts(batches: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    """The batches in shorter pieces, so that few texts and what is made of them are held at once."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.iloc[at : at + rows]
