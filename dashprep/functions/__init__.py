"""Column expressions shared by the operators and jobs."""

from dashprep.functions.money import parse_fare
from dashprep.functions.text import (clean_label, fold_accents, nfc, nfd, norm_category,
                                     squish, strip_ws)
from dashprep.functions.timecols import (duration_seconds, hour_start, month_start,
                                         weekday_mon0)

__all__ = [
    "parse_fare", "clean_label", "fold_accents", "nfc", "nfd", "norm_category", "squish",
    "strip_ws", "duration_seconds", "hour_start", "month_start", "weekday_mon0",
]
