"""Test that de-identified exports pseudonymize IDs and source extracts reproduce the cohort."""

import hmac

import pytest
from pyspark.sql.functions import lit, raise_error

from tests.support import assert_same_rows, collect_rows
from tests.ward import Ward
from wardspan import ClinicalTables
from wardspan.cohort.assembly import build_final_cohort
from wardspan.exports import queries
from wardspan.exports.extracts import write_extract
from wardspan.exports.pseudonyms import make_hmac_sha256


@pytest.fixture
def ward_source(tmp_path):
    ward = Ward().patient("member", born=1920).visits((0, 10)).procedure(1)
    ward.glucose((1, 99), (900, float("nan"))).patient("other").visits((0, 5)).glucose(
        (1, 99)
    )
    return ward.write(tmp_path / "source")


# Dummy keys for testing only.
@pytest.mark.parametrize("key", ["kéy", "k" * 64, "k" * 65])
def test_hmac_digests_match_standard_library(spark, key):
    (actual,) = spark.range(1).select(make_hmac_sha256(key)(lit("pérson:1"))).first()
    assert actual == hmac.new(key.encode(), "pérson:1".encode(), "sha256").hexdigest()


def test_deidentified_cohort_requires_key_and_omits_identifiers(
    spark, ward_source, tmp_path
):
    output_dir = tmp_path / "out"
    for missing_key in (None, ""):
        with pytest.raises(ValueError, match="secret key"):
            queries.deidentified_cohort(
                spark, ward_source, missing_key, output=str(output_dir)
            )
    assert not output_dir.exists()
    (stay,) = queries.deidentified_cohort(
        spark, ward_source, "made-up", output=str(output_dir)
    ).collect()
    assert (
        stay.age == 90 and (stay.chain_end - stay.chain_start).total_seconds() == 36_000
    )
    output_bytes = b"".join(
        path.read_bytes() for path in output_dir.rglob("*") if path.is_file()
    )
    assert stay.stay_pseudonym.encode() in output_bytes
    assert not any(
        sensitive_value in output_bytes
        for sensitive_value in (b"made-up", b"1-1-1", b"2024-01")
    )


def test_extract_reproduces_cohort_and_is_readable_only_when_complete(
    spark, ward_source, tmp_path
):
    output_dir = str(tmp_path / "extract")
    tables = ClinicalTables(spark, ward_source)
    queries.cohort_source_extract(spark, ward_source, output=output_dir)
    extract = ClinicalTables(spark, output_dir)
    assert_same_rows(
        collect_rows(build_final_cohort(extract)),
        collect_rows(build_final_cohort(tables)),
    )
    assert (
        extract.read("measurement", keep_nan=True)
        .filter("isnan(value_as_number)")
        .count()
        == 1
    )

    other_person_df = spark.range(2, 3).toDF("person_id")
    for source, target in (tables, ward_source), (extract, output_dir):
        with pytest.raises(FileExistsError):
            write_extract(source, other_person_df, target)
    failing_df = tables.read("person").filter(raise_error(lit("lost")).isNull())
    with pytest.raises(Exception, match="lost"):
        write_extract(tables.replacing(person=failing_df), other_person_df, output_dir)
    with pytest.raises(FileNotFoundError, match="never completely written"):
        ClinicalTables(spark, output_dir).read("death")
    write_extract(tables, other_person_df, output_dir)
    assert collect_rows(
        ClinicalTables(spark, output_dir).read("measurement", "person_id")
    ) == [(2,)]
