"""Test data builder for synthetic patients. Times are hour offsets from the start of 2024."""

import itertools
from collections import defaultdict
from datetime import date
from pathlib import Path

from tests.support import at, write_source
from wardspan.sources.schemas import INPUT_SCHEMAS

VENTILATION, DOPAMINE, INTRAVENOUS, ORAL, INSULIN, GLUCOSE, DIABETES, SEPSIS = range(
    101, 109
)

_VOCABULARY = {
    "concept": [
        (
            VENTILATION,
            "Mechanical Ventilation",
            "Procedure",
            "SNOMED",
            "Procedure",
            "S",
            None,
        ),
        (DOPAMINE, "DOPamine", "Drug", "RxNorm", "Ingredient", "S", None),
        (INTRAVENOUS, "Intravenous", "Route", "SNOMED", "Route", "S", None),
        (ORAL, "Oral", "Route", "SNOMED", "Route", "S", None),
    ],
    "concept_ancestor": [(DIABETES, DIABETES)],
    "code_list": [
        ("insulin", INSULIN),
        ("glucose", GLUCOSE),
        ("diabetes", DIABETES),
        ("sepsis", SEPSIS),
    ],
}


def _time(hours: float | None):
    return None if hours is None else at(hours)


class Ward:
    """Fluent builder for source records. Events belong to the most recently added patient."""

    def __init__(self):
        self.records = defaultdict(list)
        self.patients: dict[str, int] = {}
        self._ids = itertools.count(1)
        for table, rows in _VOCABULARY.items():
            for row in rows:
                self._row(table, *row)

    def _row(self, table: str, *values) -> "Ward":
        self.records[table].append(dict(zip(INPUT_SCHEMAS[table], values)))
        return self

    def _event(self, table: str, *values) -> "Ward":
        return self._row(table, next(self._ids), len(self.patients), *values)

    def patient(
        self, name: str, born: int | None = 1960, sex: int | None = 8507
    ) -> "Ward":
        self.patients[name] = len(self.patients) + 1
        return self._row("person", self.patients[name], sex, born)

    def visits(
        self, *intervals: tuple, site: str | None = "1", kind: int = 9201
    ) -> "Ward":
        for start, end in intervals:
            self._event("visit_occurrence", kind, _time(start), _time(end), site)
        return self

    def procedure(
        self, hour: float | None, day: date | None = None, code: int = VENTILATION
    ) -> "Ward":
        return self._event("procedure_occurrence", code, day, _time(hour))

    def infusion(
        self, start: float, end: float, route: int | None = INTRAVENOUS
    ) -> "Ward":
        return self._event(
            "drug_exposure", DOPAMINE, route, None, at(start), None, at(end)
        )

    def insulin(self, *hours: float) -> "Ward":
        for hour in hours:
            self._event("drug_exposure", INSULIN, None, None, at(hour))
        return self

    def vitals(self, *hours_and_codes: tuple[float, int]) -> "Ward":
        for hour, code in hours_and_codes:
            self._event("measurement", code, None, at(hour))
        return self

    def glucose(self, *hours_and_values: tuple[float, float | None]) -> "Ward":
        for hour, value in hours_and_values:
            self._event("measurement", GLUCOSE, None, at(hour), value)
        return self

    def measurement(
        self,
        code: int,
        hour: float | None,
        value: float | None = None,
        unit: str | None = None,
        day: date | None = None,
    ) -> "Ward":
        return self._event("measurement", code, day, _time(hour), value, unit)

    def observations(self, *hours: float) -> "Ward":
        for hour in hours:
            self._event("observation", 1, None, at(hour))
        return self

    def diagnosis(self, code: int, day: date | None = None) -> "Ward":
        return self._event("condition_occurrence", code, day)

    def died(self, january_day: int) -> "Ward":
        return self._row("death", len(self.patients), date(2024, 1, january_day))

    def review(self, verdict: str, hour: float | None = 0) -> "Ward":
        """Add a chart review for the most recently added visit."""
        visit_id = self.records["visit_occurrence"][-1]["visit_occurrence_id"]
        return self._row(
            "chart_review", next(self._ids), visit_id, None, _time(hour), verdict
        )

    def descendant(self, ancestor: int, code: int, *attributes: str | None) -> "Ward":
        """Add a descendant of ``ancestor``, plus its concept row if ``attributes`` are given.

        ``attributes`` are the concept column values, starting with the domain.
        """
        if attributes:
            self._row("concept", code, "Some code", *attributes)
        return self._row("concept_ancestor", ancestor, code)

    def write(self, folder: Path) -> str:
        return write_source(folder, **self.records)
