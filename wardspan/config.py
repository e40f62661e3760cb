"""Study configuration."""

import json
from dataclasses import asdict, dataclass
from datetime import timedelta

CHAIN_MODES = ("previous_end", "running_max")
EARLY_DEATH_RULES = ("full_follow_up", "zero")
# Config overrides that correct the protocol's three known flaws.
CORRECTIONS = {
    "split_stays": {"chain_mode": "running_max"},
    "measurement_counts": {"count_measurements_once": True},
    "early_deaths": {"early_death": "zero"},
}


@dataclass(frozen=True)
class StudyConfig:
    """Configurable study parameters. The defaults follow the study protocol.

    Attributes:
        gap_hours: Maximum gap between two visits of one stay. Negative values are treated as 0.
        rate_min_threshold: Minimum charted minutes per hour for intensive monitoring.
        rate_raw_threshold: Minimum measurement rows per hour for the fallback ICU rule.
        min_types_threshold: Minimum distinct measurement codes required by both rate rules.
        visit_concept_id: Visit type used to build stays; 9201 is inpatient.
        site_range: Inclusive range of site numbers in the study.
        exposure_hours: Length of the first-day window in which insulin and glucose are measured.
        follow_up_days: Length of mortality follow-up after the index time.
        age_year: Reference year for computing ages, fixed so that reruns give the same cohort.
        min_age: Minimum age for a patient to count as an adult.
        normal_glucose: Inclusive normal range in mg/dL.
        plausible_glucose: Inclusive plausible range in mg/dL.
        quantiles: The monitoring quantiles reported for each site.
        histogram_bins: Number of bins in the monitoring histogram.
        preview_rows: Number of ICU stays in the diagnostics preview.
        chain_mode: Whether a visit is compared with the end of the previous visit
            (``previous_end``) or with the latest end so far (``running_max``). With the former,
            a short visit nested in a long one can split a stay.
        count_measurements_once: Count a stay's measurement rows once. The protocol counts them
            once per visit of the stay, which inflates the raw rate.
        early_death: Survival time assigned to a death dated before the index time: the full
            follow-up period (``full_follow_up``) or ``zero``.
    """

    gap_hours: float = 6.0
    rate_min_threshold: float = 1.0
    rate_raw_threshold: float = 2.0
    min_types_threshold: int = 6
    visit_concept_id: int = 9201
    site_range: tuple[int, int] = (1, 13)
    exposure_hours: int = 24
    follow_up_days: int = 28
    age_year: int = 2025
    min_age: int = 18
    normal_glucose: tuple[float, float] = (70.0, 180.0)
    plausible_glucose: tuple[float, float] = (30.0, 1000.0)
    quantiles: tuple[float, ...] = (0.50, 0.75, 0.90)
    histogram_bins: int = 60
    preview_rows: int = 10
    chain_mode: str = "previous_end"
    count_measurements_once: bool = False
    early_death: str = "full_follow_up"

    def __post_init__(self) -> None:
        if self.chain_mode not in CHAIN_MODES:
            raise ValueError(f"chain_mode must be one of {CHAIN_MODES}")
        if self.early_death not in EARLY_DEATH_RULES:
            raise ValueError(f"early_death must be one of {EARLY_DEATH_RULES}")
        for name in ("site_range", "normal_glucose", "plausible_glucose"):
            low, high = getattr(self, name)
            if low > high:
                raise ValueError(f"{name} must be given as (low, high)")
        for name in ("exposure_hours", "follow_up_days", "preview_rows"):
            if getattr(self, name) <= 0:
                raise ValueError(f"{name} must be positive")
        if self.histogram_bins < 2:
            raise ValueError("histogram_bins must be at least 2")
        if not self.quantiles or not all(0 <= p <= 1 for p in self.quantiles):
            raise ValueError("quantiles must be one or more numbers from 0 to 1")

    def as_json(self) -> dict:
        """Return the config after a JSON round trip, for comparison with an earlier run."""
        return json.loads(json.dumps(asdict(self)))

    @property
    def gap(self) -> timedelta:
        """The chaining gap as a duration."""
        return timedelta(hours=max(self.gap_hours, 0))

    @property
    def exposure(self) -> timedelta:
        """The first-day exposure window as a duration."""
        return timedelta(hours=self.exposure_hours)


PROTOCOL_CONFIG = StudyConfig()
