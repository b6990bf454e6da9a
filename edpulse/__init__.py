"""Patient-flow analytics for hospital emergency departments, on Apache Spark."""

from edpulse.settings import EventCodes, EventColumns, JournalSettings, ReportScope

__all__ = ["EventCodes", "EventColumns", "JournalSettings", "ReportScope"]
