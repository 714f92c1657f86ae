"""Carried state of the alert stream, as a small helper for ``applyInPandasWithState``.

It receives one device's narrow rows of a micro-batch. Streams must deliver each device's rows in rising ``seq``
across micro-batches; copies of the last row may come later.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import types as T

# The last row's number and level.
ALERT_STATE = T.StructType().add("seq", T.LongType()).add("level", T.DoubleType())


def alert_state_update(low: float = 20.0):
    """The ``applyInPandasWithState`` function that reports when a device's ``level`` falls below ``low``."""

    def update(key, pdfs, state):
        last_seq, last_level = state.get if state.exists else (None, None)
        rows = pd.concat(list(pdfs), ignore_index=True).drop_duplicates("seq").sort_values("seq")
        if last_seq is not None:
            rows = rows[rows["seq"] > last_seq]  # what is left out are copies
        if len(rows):
            rows = rows.assign(previous_level=rows["level"].shift(fill_value=np.nan if last_level is None else last_level))
            state.update((int(rows["seq"].iloc[-1]), float(rows["level"].iloc[-1])))
            # Before the first row there is no level, which is not below any limit.
            alerts = rows[(rows["level"] < low) & ~(rows["previous_level"] < low)]
            if len(alerts):
                yield alerts

    return update
