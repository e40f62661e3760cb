"""Generate synthetic patients whose records cover the edge cases that the schemas allow.

Visits and events are sampled from a small set of shared timestamps, so ties, exact boundary values,
sub-minute splits, nested and reversed intervals, and duplicates all occur frequently.
"""

import itertools
import random
from collections import defaultdict
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import make_arrow_table, connect_duckdb
from wardspan.definitions import build_definition_query
from wardspan.operators.intervals import CELLS
from wardspan.sources.schemas import INPUT_SCHEMAS

PERSON_IDS = [-7, -(2**63), 2**63 - 1, *range(1, 38)]
# DST starts on 10 March in the session time zone; the later anchor maps to the same interval cells.
SPRING_DST_ANCHOR = datetime(2024, 3, 8)
ANCHOR_TIMES = [
    SPRING_DST_ANCHOR,
    SPRING_DST_ANCHOR + timedelta(days=CELLS),
    datetime(1969, 12, 29),
]
OPEN_VISIT_DURATION = timedelta(days=2854)
HOUR_OFFSETS = [-30, -7, -1, 0, 0, 0.01, 1, 2, 6, 6, 12, 24, 25, 60, 900]
JITTER_SECONDS = [0, 0, 0, 0, 1e-6, 20, 40, 59.999999, 1800]
MEASUREMENT_VALUES = [
    None,
    float("nan"),
    0.0,
    3.9,
    29.9,
    30.0,
    50.0,
    69.9,
    70.0,
    70.1,
    179.9,
    180.0,
    1000.0,
]


class _EdgeCaseGenerator:
    def __init__(self, sample_dir: Path, seed: int):
        self.random = random.Random(seed)
        self.ids = itertools.count(1)
        self.tables = defaultdict(list)
        conn = connect_duckdb(str(sample_dir))

        def fetch_concept_ids(query: str) -> list[int]:
            return sorted(concept_id for (concept_id,) in conn.sql(query).fetchall())[
                :4
            ]

        code_list_query = "SELECT concept_id FROM code_list WHERE list_name {}"
        self.glucose = fetch_concept_ids(code_list_query.format("= 'glucose'"))
        self.conditions = fetch_concept_ids(
            code_list_query.format("NOT IN ('glucose', 'insulin')")
        )
        self.drugs = fetch_concept_ids(code_list_query.format("= 'insulin'"))
        self.drugs += fetch_concept_ids(
            build_definition_query("vasopressor_concept_set")
        )
        self.procedures = fetch_concept_ids(
            build_definition_query("procedure_concept_set")
        )
        self.routes = fetch_concept_ids(
            "SELECT concept_id FROM concept"
            " WHERE domain_id = 'Route' AND concept_name ILIKE '%intraven%'"
        )

    def pick(self, options):
        return self.random.choice(options)

    def maybe(self, value):
        return None if self.random.random() < 0.08 else value

    def instant(self) -> datetime:
        anchor = self.random.choices(ANCHOR_TIMES, [8, 1, 1])[0]
        return anchor + timedelta(
            hours=2 * self.random.randrange(60), seconds=self.pick(JITTER_SECONDS)
        )

    def span(self) -> tuple[datetime, datetime]:
        start = self.instant()
        if self.random.random() < 0.01:
            return start, start + OPEN_VISIT_DURATION
        return start, start + timedelta(
            hours=self.pick(HOUR_OFFSETS), seconds=self.pick(JITTER_SECONDS)
        )

    def add(self, table: str, *values) -> None:
        """Append a row with a new id, occasionally duplicating it with a new or the same id."""
        for _ in range(self.pick([1] * 9 + [2])):
            record = dict(
                zip(INPUT_SCHEMAS[table], (next(self.ids), *values), strict=True)
            )
            allows_duplicate_ids = table in (
                "measurement",
                "observation",
                "visit_correction",
                "chart_review",
            )
            self.tables[table] += [record] * (
                self.pick([1] * 9 + [3]) if allows_duplicate_ids else 1
            )

    def visit(self, person_id: int) -> tuple:
        recent_ids = [
            row["visit_occurrence_id"] for row in self.tables["visit_occurrence"][-4:]
        ] or [0]
        linked_id = self.pick(
            [None, self.pick(recent_ids), recent_ids[-1] + self.pick([1, 2, 3])]
        )
        site = self.pick(
            ["1", "1", "1", " +01 ", "2", "13", "14", "-1", "99999999999", None]
        )
        return (
            person_id,
            self.maybe(9201),
            *map(self.maybe, self.span()),
            site,
            linked_id,
        )

    def add_patient(self, person_id: int) -> None:
        pick, maybe = self.pick, self.maybe
        person = (
            person_id,
            pick([8507, 8532, 0, None]),
            pick([1900, 1950, 1960, 2007, 2008, None]),
        )
        self.tables["person"].append(dict(zip(INPUT_SCHEMAS["person"], person)))
        for _ in range(pick([0, 0, 1, 3])):
            death_date = maybe(
                (self.instant() + timedelta(days=pick([0, 10, 28]))).date()
            )
            self.tables["death"].append(
                {"person_id": person_id, "death_date": death_date}
            )
        for _ in range(pick([1, 3, 8, 40])):
            self.add("visit_occurrence", *self.visit(person_id))
        for _ in range(pick([0, 20, 400])):
            time, concept_id = self.instant(), pick(
                [*self.glucose, 0, 1, 2, 3, 4, 5, None]
            )
            load_date = maybe((time + timedelta(days=pick([1, 2, 200]))).date())
            unit = pick(["mg/dL", " MMOL/l ", "", None])
            result = maybe(time), pick(MEASUREMENT_VALUES), unit
            self.add(
                "measurement", person_id, concept_id, time.date(), *result, load_date
            )
        for _ in range(pick([0, 60])):
            time = self.instant()
            self.add(
                "observation",
                person_id,
                *map(maybe, (1, time.date(), time)),
                pick(["", "NA"]),
            )
        for _ in range(pick([0, 4, 40])):
            times = (
                maybe(value) for time in self.span() for value in (time.date(), time)
            )
            drug = maybe(pick(self.drugs))
            route = maybe(pick(self.routes))
            self.add("drug_exposure", person_id, drug, route, *times)
        for _ in range(pick([0, 3])):
            time, concept_id = self.instant(), pick(self.procedures)
            self.add(
                "procedure_occurrence", person_id, concept_id, time.date(), maybe(time)
            )
            self.add(
                "condition_occurrence",
                person_id,
                pick(self.conditions),
                maybe(time.date()),
            )

    def add_correction(self) -> None:
        visit_id = self.pick(self.tables["visit_occurrence"][:60])[
            "visit_occurrence_id"
        ]
        person_id, *visit_fields = self.visit(self.pick(PERSON_IDS))
        self.add(
            "visit_correction",
            self.maybe(datetime(2025, 1, self.pick([1, 2]))),
            self.pick(["upsert", "upsert", "delete", "UPSERT", None]),
            self.maybe(self.pick([visit_id, -visit_id])),
            self.maybe(person_id),
            *visit_fields,
        )

    def add_review(self) -> None:
        visit_id = self.pick(self.tables["visit_occurrence"])["visit_occurrence_id"]
        review_time = self.pick([None, datetime(2025, 1, 1), datetime(2025, 1, 2)])
        verdict = self.pick(["yes", " YES ", "no", "No", "\tno", "yes?", "", None])
        self.add(
            "chart_review", self.maybe(visit_id), self.maybe(1), review_time, verdict
        )


def add_edge_case_rows(sample_dir: Path, output_dir: Path, seed: int = 0) -> None:
    """Copy the tables in ``sample_dir`` to ``output_dir``, adding edge-case rows and shuffling."""
    generator = _EdgeCaseGenerator(sample_dir, seed)
    for person_id in PERSON_IDS:
        generator.add_patient(person_id)
    for _ in range(120):
        generator.add_correction()
    for _ in range(400):
        generator.add_review()
    for name in INPUT_SCHEMAS:
        edge_case_table = make_arrow_table(name, generator.tables[name])
        sample_table = pq.read_table(sample_dir / f"{name}.parquet").cast(
            edge_case_table.schema
        )
        table = pa.concat_tables([sample_table, edge_case_table])
        shuffled_indices = generator.random.sample(range(len(table)), len(table))
        pq.write_table(table.take(shuffled_indices), output_dir / f"{name}.parquet")
