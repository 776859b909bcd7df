"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them."""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Every ``<name>.sql`` in this folder and the envelope queries, keyed by job name."""
    from concord.plans.sql.drift import SCHEMA_DRIFT_REPORT
    from concord.plans.sql.mappings import SUGGEST_MAPPINGS
    from concord.plans.sql.onboarding import ONBOARDING_PROFILE_RUN

    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    out["suggest_mappings"] = SUGGEST_MAPPINGS
    out["schema_drift_report"] = SCHEMA_DRIFT_REPORT
    out["onboarding_profile_run"] = ONBOARDING_PROFILE_RUN
    # The default user-written rule finds orphans by absence.
    out["sql_rule"] = out["orphan_by_absence"]
    return out
