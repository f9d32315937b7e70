"""Default dates and timestamps for jobs.

Jobs never read the system clock, so their output is reproducible. The CLI passes the current time
unless ``--as-of`` is given.
"""

from datetime import date, datetime

SEASON_START = date(2024, 6, 1)

# Load time of the raw tables, and end time of the subsequent crawl.
TABLES_AS_OF = datetime(2025, 1, 18, 12)
CRAWL_AS_OF = datetime(2025, 2, 8, 12)

# Models are trained on matches before this date and evaluated on the rest.
HOLDOUT_START = date(2024, 12, 15)
