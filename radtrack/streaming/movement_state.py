"""Device-days kept in Spark's state store while readings arrive.

``DeviceLabels`` holds the summarised days of one device and gives every day
whose values or label change, since a late reading can alter the labels of days
around its own.  It only sees days, so a device that sends a large share of all
readings is not a large share of its work.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from radtrack.functions.geodesy import geodesic_metres
from radtrack.operators.movement import HEIGHT_M, MOVE_M, MOVING, STATIONARY
from radtrack.schemas import DEVICE_DAYS

SUMMARY = T.StructType(DEVICE_DAYS.fields[:-1])
VALUES = [f.name for f in SUMMARY.fields[2:]]

# The days of one device in one entry: a list for each column.
_DAYS = T.StructType([T.StructField(f.name, T.ArrayType(f.dataType)) for f in DEVICE_DAYS.fields[1:]])


def _known(x):
    """NULL for pandas' NaN and for None."""
    return None if x is None or x != x else x


def label_days(latitude: np.ndarray, longitude: np.ndarray, height: np.ndarray) -> list[str]:
    """Smoothed labels of one device's days in order; NaN is an unknown value."""
    moving = np.zeros(len(height), bool)
    step = geodesic_metres(latitude[:-1], longitude[:-1], latitude[1:], longitude[1:])
    moving[1:] = (step > MOVE_M) | (np.abs(np.diff(height)) > HEIGHT_M)
    labels = [MOVING if m else STATIONARY for m in moving]
    for i in range(1, len(labels) - 1):
        if labels[i - 1] == labels[i + 1]:
            labels[i] = labels[i - 1]
    return labels


class DeviceLabels(StatefulProcessor):
    """Changed day summaries, by device, to the labelled days that change; of one day's, the latest batch counts."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.days = handle.getValueState("days", _DAYS)

    def handleInputRows(self, key, rows: Iterable[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        stored = self.days.get() if self.days.exists() else ()
        before = {day: tuple(value) for day, *value in zip(*stored)}
        days = {day: value[:-1] for day, value in before.items()}
        for _, day, *values in sorted(row for frame in rows for row in frame[
                ["batch_id", "measurement_day", *VALUES]].itertuples(index=False, name=None)):
            days[day] = tuple(map(_known, values))
        order = sorted(days)
        place = lambda c: np.array([days[d][VALUES.index(c)] for d in order], float)
        labels = label_days(place("latitude"), place("longitude"), place("height"))
        after = [(day, *days[day], label) for day, label in zip(order, labels)]
        changed = [(*key, *row) for row in after if before.get(row[0]) != row[1:]]
        if changed:
            self.days.update(tuple(map(list, zip(*after))))
            yield pd.DataFrame(changed, columns=DEVICE_DAYS.names)

    def close(self) -> None:
        pass
