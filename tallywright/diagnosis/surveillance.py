"""Ingestion of the regional flu surveillance series from previously downloaded JSON responses.

Invalid responses are skipped with a warning so that they do not block clinic reporting.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallywright.functions.dates import epiweek_start
from tallywright.functions.labels import case_when
from tallywright.functions.parsing import integer, iso_date, real
from tallywright.functions.text import blank_to_null, trim_lower
from tallywright.operators.duplicates import get_first_per_key
from tallywright.operators.frames import project
from tallywright.session import run_in_parallel
from tallywright.sources.releases import ReleaseLog
from tallywright.sources.scratch import write_and_read_back

log = logging.getLogger(__name__)

# Read fields as strings and cast them later, so that one malformed value does not invalidate the whole response.
_RECORD_FIELDS = "region epiweek issue ili wili num_ili num_patients num_providers release_date".split()
_RECORD_SCHEMA = f"STRUCT<{', '.join(f'{name}: STRING' for name in _RECORD_FIELDS)}>"
RESPONSE_SCHEMA = (
    f"STRUCT<result: STRING, message: STRING, epidata: ARRAY<{_RECORD_SCHEMA}>>"
)

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'damage')"


def read_responses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each ``*.json`` file in a directory as one row of ``code`` (the file name) and ``body``."""
    files = spark.read.text(input_dir, wholetext=True, pathGlobFilter="*.json")
    return project(files, code="_metadata.file_name", body="value")


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each response into ``code``, ``message`` and ``records``, with a ``skip_reason`` if it is invalid."""
    # Spark stops parsing after the first JSON value, so append a sentinel field to detect trailing content.
    wrapped_json = """concat('{"response":', body, ',"closed":true}')"""
    schema = f"response {RESPONSE_SCHEMA}, closed BOOLEAN, damage STRING"
    # Use a generator so the JSON is parsed once in full, rather than once per referenced field.
    parse_expr = f"inline_outer(array(from_json({wrapped_json}, '{schema}', {_STRICT_JSON_OPTIONS})))"
    has_keys = f"{blank_to_null('r.region')} IS NOT NULL AND {integer('r.epiweek')} BETWEEN 100000 AND 999999"
    skip_rules = {
        "the response is empty": "body IS NULL",
        "the response is not valid JSON of the expected shape": "damage IS NOT NULL OR closed IS NULL",
        "the service did not report success": f"{real('response.result')} IS DISTINCT FROM 1",
        "a record has no region or six-digit week": f"exists(response.epidata, r -> ({has_keys}) IS NOT TRUE)",
    }
    return project(
        responses.selectExpr("code", "body", parse_expr),
        "code",
        message="response.message",
        records="response.epidata",
        skip_reason=case_when(skip_rules, None),
    )


def weekly_series(parsed: DataFrame) -> DataFrame:
    """Return one row per region and week, keeping the record from the latest issue."""
    valid_records = parsed.filter("skip_reason IS NULL").selectExpr(
        "code", "posexplode(records) AS (record_no, r)"
    )
    typed_records = project(
        valid_records,
        "code",
        "record_no",
        region=trim_lower("r.region"),
        epiweek=integer("r.epiweek"),
        week_start=epiweek_start("epiweek"),
        ili_pct=real("r.ili"),
        wili_pct=real("r.wili"),
        ili_share="ili_pct / 100",
        num_ili=integer("r.num_ili"),
        num_patients=integer("r.num_patients"),
        num_providers=integer("r.num_providers"),
        release_date=iso_date("r.release_date"),
        issue=integer("r.issue"),
    )
    latest_records = get_first_per_key(
        typed_records,
        ["region", "epiweek"],
        ["issue DESC", "code DESC", "record_no DESC"],
    )
    return latest_records.drop("code", "record_no")


def skipped_responses(parsed: DataFrame) -> DataFrame:
    """Return the skipped responses with the skip reason and the API message."""
    return parsed.filter("skip_reason IS NOT NULL").selectExpr(
        "code", "skip_reason", "message"
    )


def log_skipped_responses(skipped: DataFrame) -> None:
    """Log one warning per skipped response."""
    for response in skipped.toLocalIterator():
        log.warning(
            "Skipped surveillance response %s: %s", response.code, response.skip_reason
        )


def ingest(responses: DataFrame, output_dir: str) -> DataFrame:
    """Publish the weekly series (even if empty) and the skipped responses, then return the series."""
    release_log = ReleaseLog(responses.sparkSession, output_dir)
    run_dir = release_log.new_run()
    parsed = parse_responses(responses)
    builders = {
        "surveillance_weeks": weekly_series,
        "skipped_responses": skipped_responses,
    }
    series, skipped = run_in_parallel(
        responses.sparkSession,
        lambda name: write_and_read_back(builders[name](parsed), f"{run_dir}/{name}"),
        builders,
    )
    log_skipped_responses(skipped)
    release_log.publish({name: f"{run_dir}/{name}" for name in builders})
    return series
