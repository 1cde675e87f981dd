"""fareworth: customer-value analytics for a train-ticket booking app, on Spark.

From bookings, saved passengers, accounts, stations and device app lists the
library computes recency / frequency / revenue segments, churn risk, account
holder profiles, competitor-app conversion reports and customer lifetime value,
both from probabilistic models (BG/NBD, Gamma-Gamma) and from MLlib regressors.

Every operator takes and returns Spark DataFrames; nothing per customer is
collected to the driver. Only fitted parameters, partial sums and bounded
summaries (a histogram of distinct values, a per-day curve) cross to the driver.
"""

__version__ = "0.1.0"
