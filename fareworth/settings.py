"""Default parameters shared by the jobs.

The dates are local wall-clock times without time zone, as stored in the
booking tables. Every job takes them as arguments; these are only defaults.
"""

import datetime as _dt

# Reporting window: start inclusive, end exclusive.
REPORT_START = _dt.date(2018, 6, 1)
REPORT_END = _dt.date(2020, 3, 16)

# Training cutoff of the lifetime-value jobs and the length of their horizon.
TRAIN_CUTOFF = _dt.date(2019, 12, 1)
HORIZON_MONTHS = 3
DAYS_PER_MONTH = 30

# One-dimensional k-means used by the RFM scores.
RFM_CLUSTERS = 5

# Customer split: seed and share of training customers.
SPLIT_SEED = 0
TRAIN_SHARE = 0.8

# Competitor apps audited by the app reports: report column -> package name.
COMPETITOR_PACKAGES = {
    "ticketfox": "com.ticketfox.lite",
    "railmate": "org.railmate.pro",
    "trainspy": "in.trainspy.app",
    "berthbuddy": "com.berthbuddy.mobile",
}

# Value segments by RFM score (inclusive upper bounds).
SEGMENT_BOUNDS = [(4, "Low-Value"), (8, "Mid-Value"), (12, "High-Value")]

# Churn risk bands: risk level for prob_alive at or below each bound.
RISK_BOUNDS = [(0.5, 1), (0.4, 2), (0.3, 3), (0.2, 4), (0.1, 5)]

# Length of a year in days used for ages (the Gregorian mean year).
DAYS_PER_YEAR = 365.2425
