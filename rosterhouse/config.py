"""Business constants of the employee warehouse, kept in one place."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

# Date the data describes; tenure and future-hire checks are measured against it.
SNAPSHOT_DATE = dt.date(2026, 12, 31)

# Text format of hire dates in the raw layer.
HIRE_DATE_FORMAT = "yyyy-MM-dd"

# Age must be at least experience plus this many years.
AGE_OVER_EXPERIENCE = 22

# Days per year used to turn a day count into tenure years.
DAYS_PER_YEAR = Decimal("365.25")

# Salaries above this are reported as outliers by the quality checks.
SALARY_OUTLIER = 1_000_000

# Fact rows younger than this fail the mart sanity check.
MIN_WORKING_AGE = 18

# Names of the code lists in hr_reference_codes.
JOB_LEVEL_LIST = "job_level"
RATING_LIST = "performance_rating"
STATUS_LIST = "status"
WORK_MODE_LIST = "work_mode"

# Status label counted as active in the reports.
ACTIVE_STATUS = "Active"

# Status labels of people who have left.
GONE_STATUSES = ("Resigned", "Terminated")

# Longest label, in characters, that each mart column accepts.
LENGTH_LIMITS = {
    "employee_id": 20,
    "status": 20,
    "work_mode": 20,
    "job_level": 50,
    "performance_rating": 50,
    "department": 100,
    "country": 100,
    "city": 100,
}

# Left-closed tenure band edges in years for the salary-by-tenure report.
TENURE_BAND_EDGES = (2, 5, 10, 15)

# Width in years of the age bands in the age distribution report.
AGE_BAND_WIDTH = 5

# Minimum score for the high performer list.
HIGH_PERFORMER_SCORE = 4

# Size of the scatter-chart sample and its seed.
SAMPLE_SIZE = 10_000
SAMPLE_SEED = 42

# Bins of the profiling histograms.
AGE_BINS = 30
TENURE_BINS = 30
SALARY_BINS = 50

# A dimension or lookup with at most this many rows is broadcast to the join.
BROADCAST_ROW_LIMIT = 1_000_000
