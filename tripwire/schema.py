"""Names shared across the library: the case table's columns and the topics."""

# The 21 feature columns of a case, in table order, followed by the label.
FEATURES = [f"dim_{i}" for i in range(21)]
LABEL = "class"
CASE_COLUMNS = FEATURES + [LABEL]

# Profiling covers the label as well, read as a number.
PROFILE_COLUMNS = CASE_COLUMNS

# Topic names used by the routing jobs and by the message feed.
FEED_TOPIC = "generated"
ANOMALY_TOPIC = "anomalies"
NORMAL_TOPIC = "normal_data"

# Routing thresholds: a score above HIGH is an anomaly, at most LOW is normal.
HIGH_THRESHOLD = 0.8
LOW_THRESHOLD = 0.2
# A score strictly above this threshold predicts class 1.
CLASS_THRESHOLD = 0.5

# Seed of every keyed random draw unless a caller passes another.
DEFAULT_SEED = 1234
