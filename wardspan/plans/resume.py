"""Resume a study, rebuilding only the outputs that are missing, incomplete or stale.

Each completed stage writes a manifest with its settings and the fingerprints of its inputs and
output files. The output is reused only if all of these still match. An interrupted stage has either
no manifest or one that no longer matches its files.
"""

import json
import logging
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from wardspan.operators.frames import content_fingerprint, content_fingerprints
from wardspan.plans import outputs
from wardspan.plans.study import Study
from wardspan.sources import files
from wardspan.sources.scratch import scratch_scope

logger = logging.getLogger(__name__)


class Stage(NamedTuple):
    """A stage's build function, output, and inputs (source tables and upstream outputs)."""

    build: Callable[[Study], DataFrame]
    output: str
    inputs: tuple[str, ...]


class StageResult(NamedTuple):
    """A stage's outcome (``built`` or ``reused``) and output row count."""

    stage: str
    outcome: str
    n_rows: int


_SHARED_INPUTS = ("drug_exposure", "measurement", "concept_ancestor")
_CHAIN_INPUTS = (outputs.CHAIN_TABLE,)

STAGES = {
    "chain_markers": Stage(
        Study.build_chain_table,
        outputs.CHAIN_TABLE,
        (
            "visit_occurrence",
            "procedure_occurrence",
            "observation",
            "concept",
            *_SHARED_INPUTS,
        ),
    ),
    "site_summary": Stage(
        Study.build_site_summary, outputs.SITE_SUMMARY, _CHAIN_INPUTS
    ),
    "site_thresholds": Stage(
        Study.build_site_thresholds, outputs.SITE_THRESHOLDS, _CHAIN_INPUTS
    ),
    "site_histogram": Stage(
        Study.build_site_histogram, outputs.SITE_HISTOGRAM, _CHAIN_INPUTS
    ),
    "icu_cohort": Stage(
        Study.build_cohort,
        outputs.COHORT,
        (
            *_CHAIN_INPUTS,
            "condition_occurrence",
            "person",
            "death",
            "code_list",
            *_SHARED_INPUTS,
        ),
    ),
}


def resume_study(
    study: Study, stages: Iterable[str] = tuple(STAGES)
) -> list[StageResult]:
    """Bring the outputs of the given stages and the upstream chain table up to date."""
    required_stages = {"chain_markers", *stages}
    if unknown := required_stages - set(STAGES):
        raise ValueError(f"Unknown stages: {', '.join(sorted(unknown))}")
    plan = {name: stage for name, stage in STAGES.items() if name in required_stages}
    source_names = {name for stage in plan.values() for name in stage.inputs} - set(
        _CHAIN_INPUTS
    )
    tables = study.tables
    fingerprint_dfs = {
        name: tables.identity(name) for name in source_names if tables.has(name)
    }
    settings, results = study.config.as_json(), []
    manifests = {name: _read_record(study, _record_path(study, name)) for name in plan}
    # Fingerprint potentially reusable outputs in the same Spark job as the sources.
    for name, stage in plan.items():
        path = study.path(stage.output)
        build_spec = manifests[name].get("recipe") or {}
        if build_spec.get("settings") == settings and files.is_complete(
            study.spark, path
        ):
            fingerprint_dfs[stage.output] = files.listing(study.spark, [path])
    fingerprints = content_fingerprints(fingerprint_dfs)
    with scratch_scope():
        for name, stage in plan.items():
            input_fingerprints = {key: fingerprints.get(key) for key in stage.inputs}
            build_spec = {"settings": settings, "inputs": input_fingerprints}
            manifest = manifests[name]
            spec_matches = manifest.get("recipe") == build_spec
            is_reusable = spec_matches and manifest["files"] == fingerprints.get(
                stage.output
            )
            if not is_reusable:
                study = _run_stage(study, stage)
                n_rows = study.rows_written[stage.output]
                manifest = {
                    "recipe": build_spec,
                    "files": _output_fingerprint(study, stage),
                    "rows": n_rows,
                }
                files.write_text(
                    study.spark, _record_path(study, name), json.dumps(manifest)
                )
            fingerprints[stage.output] = manifest["files"]
            results.append(
                StageResult(
                    name, "reused" if is_reusable else "built", manifest["rows"]
                )
            )
            logger.info("Stage %s: %s, %d rows", *results[-1])
    return results


def _run_stage(study: Study, stage: Stage) -> Study:
    """Run a stage and return the study with its chain table materialized for downstream stages."""
    if stage.output == outputs.CHAIN_TABLE:
        return study.with_stored_chains(stage.build(study))
    study = study.with_stored_chains()
    with scratch_scope():
        stage.build(study)
    return study


def _output_fingerprint(study: Study, stage: Stage) -> str | None:
    path = study.path(stage.output)
    if not files.is_complete(study.spark, path):
        return None
    return content_fingerprint(files.listing(study.spark, [path]))


def _record_path(study: Study, stage_name: str) -> str:
    return study.path(f"_stages/{stage_name}.json")


def _read_record(study: Study, path: str) -> dict:
    if not files.exists(study.spark, path):
        return {}
    try:
        return json.loads(files.read_text(study.spark, path))
    except json.JSONDecodeError:
        logger.warning("Ignoring the unfinished record %s", path)
        return {}
