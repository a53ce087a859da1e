"""Default reporting dates and cutoffs for the queries."""

from datetime import date, datetime, timezone

AS_OF = datetime(2025, 4, 1, 2, 30, tzinfo=timezone.utc)
TRACKING_START = datetime(2025, 2, 15, tzinfo=timezone.utc)

# Last delivery date included in the initial load of the incremental tables.
FIRST_LOAD_THROUGH = date(2025, 3, 15)

# Train/test split: models are trained on data before these cutoffs and evaluated on the rest.
BEHAVIOUR_CUTOFF = datetime(2025, 3, 18, tzinfo=timezone.utc)
RISK_CUTOFF = datetime(2025, 3, 1, tzinfo=timezone.utc)
FORECAST_START = date(2025, 3, 25)
