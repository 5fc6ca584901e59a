"""Value lists and defaults shared by the jobs."""

from __future__ import annotations

# Accepted payment formats at the source, exact text.
PAYMENT_FORMATS = ["Reinvestment", "Credit Card", "Cash", "Bitcoin", "Cheque", "ACH", "Wire"]

# Accepted raw laundering labels.
LABELS = ["0", "1"]

# Laundering pattern types named by the attempt headers.
PATTERN_TYPES = [
    "SCATTER-GATHER", "FAN-IN", "BIPARTITE", "CYCLE", "GATHER-SCATTER",
    "RANDOM", "STACK", "FAN-OUT",
]

# Dimension member for transfers that belong to no labelled attempt.
UNCLASSIFIED_ID = -1
UNCLASSIFIED_TYPE = "Unclassified"

# Calendar dimensions: first day and length (minute calendar 31 days, day
# calendar 30 days).
CALENDAR_START = "2022-08-30"
MINUTE_CALENDAR_DAYS = 31
DAY_CALENDAR_DAYS = 30

# Event time text: year/month/day hour:minute, fields padded or not.
EVENT_TIME_FORMAT = "y/M/d H:m"

# The day a daily job loads when the caller names none.
DEFAULT_RUN_DATE = "2022-09-02"
