"""Critical-care study datasets from OMOP health records, built with Spark."""

from wardspan.config import StudyConfig
from wardspan.plans.resume import resume_study
from wardspan.plans.study import Study
from wardspan.session import build_session
from wardspan.sources.jdbc import Database
from wardspan.sources.tables import ClinicalTables, Namespace

__all__ = [
    "ClinicalTables",
    "Database",
    "Namespace",
    "Study",
    "StudyConfig",
    "build_session",
    "resume_study",
]
