"""Default parameter values shared across jobs."""

from datetime import date

# Jobs never read the system clock, so runs are reproducible. Scheduled runs pass their own date.
RUN_DATE = date(2026, 7, 1)

# A trainee who has been inactive for more than this many days needs a follow-up.
IDLE_DAYS = 30

# Models train on data before this date. The quarter leading up to the run date is held out for evaluation.
HOLDOUT_START = date(2026, 4, 1)
