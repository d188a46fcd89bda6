"""Structured Streaming jobs that incrementally update stored tables as files arrive in a landing folder."""

from jobtally.streaming.base import StreamJob, read_landing
from jobtally.streaming.extracts import NewestExtracts
from jobtally.streaming.reports import CountyPayroll, DisclosureWatch, ReportIntake
from jobtally.streaming.series import LatestSeries

STREAMS = {
    job.name: job
    for job in (
        CountyPayroll,
        ReportIntake,
        DisclosureWatch,
        LatestSeries,
        NewestExtracts,
    )
}

__all__ = [
    "STREAMS",
    "CountyPayroll",
    "DisclosureWatch",
    "LatestSeries",
    "NewestExtracts",
    "ReportIntake",
    "StreamJob",
    "read_landing",
]
