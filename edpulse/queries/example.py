"""Dates and sites of the example dataset, used as defaults when a query is called with only a folder.

Override them for any other dataset. The CLI never uses these defaults and requires explicit values instead.
"""

from datetime import datetime

from edpulse.settings import ReportScope

# Export timestamps of the journal and the warehouse history, used as the end time for open stays.
JOURNAL_AS_OF = datetime(2025, 1, 15, 15)
WAREHOUSE_AS_OF = datetime(2024, 9, 1)

# Cutoffs between the models' training and prediction periods.
SCORED_FROM = datetime(2024, 12, 1)
FORECAST_FROM = datetime(2024, 8, 1)

SPRING_REPORT = ReportScope(
    "week", ["SITE_001", "SITE_003"], datetime(2024, 3, 15, 12), datetime(2024, 6, 1)
)
PRESENCE_WINDOW = ReportScope(start=datetime(2024, 3, 15), end=datetime(2024, 7, 1))
