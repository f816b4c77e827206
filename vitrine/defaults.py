"""Default parameters for the predefined queries. Jobs never read the wall clock."""

from datetime import date

# Reporting date.
AS_OF = date(2026, 6, 15)

# Inactive listings that ended before this date may be permanently deleted.
RETENTION_CUTOFF = date(2026, 1, 1)

# Last date included in the rank forecast's training data.
FORECAST_CUTOFF = date(2026, 6, 8)

# Maximum number of pages per ranking list in a crawl.
PAGE_LIMIT = 10

# Base URL used to build `detail_url`.
SITE_URL = "https://tickets.example"
