"""Run settings: defaults, overrides and validation."""

import json
import uuid
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.functions.text import strip
from postlake.plans.keywords import with_list_status

try:
    from yaml import safe_load as parse_settings
except ImportError:
    parse_settings = json.loads

DEFAULT_SETTINGS = {
    "keywords_path": "config/keywords.txt",
    "per_keyword_limit": 100,
    "max_workers": 4,
}

# Maximum number of posts the services return per search.
MAX_LIMIT = 100

_INT_MAX = 2**31 - 1


def read_settings_file(path: str) -> dict:
    """Read the recognized settings from a YAML file, or from a JSON file if PyYAML is not installed."""
    settings = parse_settings(Path(path).read_text(encoding="utf-8")) or {}
    if not isinstance(settings, dict):
        raise ValueError(f"{path} must map setting names to values.")
    return {
        name: settings[name]
        for name in DEFAULT_SETTINGS
        if settings.get(name) is not None
    }


def create_run_settings(
    spark: SparkSession, job_id: str | None = None, **settings: str | int | None
) -> DataFrame:
    """Create a single-row ``run_settings`` DataFrame. Pass the ``job_id`` of an earlier run to resume it."""
    null_columns = [f"string(NULL) AS {name}" for name in DEFAULT_SETTINGS]
    run = spark.range(1).select(F.lit(job_id or str(uuid.uuid4())).alias("job_id"))
    return override_settings(
        run.selectExpr("job_id", "current_timestamp() AS requested_at", *null_columns),
        **settings,
    )


def override_settings(settings: DataFrame, **overrides: str | int | None) -> DataFrame:
    """Apply the overrides to every run's settings, ignoring those that are None."""
    unknown_keys = overrides.keys() - DEFAULT_SETTINGS.keys()
    if unknown_keys:
        raise TypeError(f"Unknown settings: {', '.join(sorted(unknown_keys))}.")
    return settings.withColumns(
        {
            name: F.lit(str(value))
            for name, value in overrides.items()
            if value is not None
        }
    )


def validate_runs(settings: DataFrame, keyword_lines: DataFrame) -> DataFrame:
    """Validate each requested run independently, reporting a rejected run's first error in ``problem``.

    ``effective_limit``, ``total_keywords`` and ``max_workers`` are populated for accepted runs only.
    """
    settings_with_defaults = settings.fillna(
        {name: str(value) for name, value in DEFAULT_SETTINGS.items()}
    )
    parsed_settings = settings_with_defaults.withColumns(
        {
            name: _parse_positive_int(name)
            for name in ("per_keyword_limit", "max_workers")
        }
    )
    problem_sql = """
        CASE WHEN max_workers IS NULL THEN 'bad_max_workers'
             WHEN per_keyword_limit IS NULL THEN 'bad_limit'
             ELSE list_problem END"""
    return (
        with_list_status(parsed_settings, keyword_lines)
        .withColumn("problem", F.expr(problem_sql))
        .selectExpr(
            "job_id",
            "keywords_path",
            "problem IS NULL AS accepted",
            "problem",
            f"if(problem IS NULL, least(per_keyword_limit, {MAX_LIMIT}), NULL) AS effective_limit",
            "if(problem IS NULL, total_keywords, NULL) AS total_keywords",
            "if(problem IS NULL, max_workers, NULL) AS max_workers",
            "requested_at",
        )
    )


def get_accepted_runs(settings: DataFrame, keyword_lines: DataFrame) -> DataFrame:
    return (
        validate_runs(settings, keyword_lines)
        .where("accepted")
        .drop("accepted", "problem")
    )


def _parse_positive_int(column: str) -> Column:
    """Parse a string column as a positive integer, clamped to ``_INT_MAX``. Invalid values become null."""
    stripped = strip(column)
    is_positive = stripped.rlike(r"\A\+?0*[1-9][0-9]*\z")
    return F.when(is_positive, F.coalesce(stripped.try_cast("int"), F.lit(_INT_MAX)))
