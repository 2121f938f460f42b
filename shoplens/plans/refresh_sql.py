"""The same results stated in SQL (DuckDB dialect), used to test the marketing refresh."""

from shoplens.plans import marts_sql

_PUBLISHED = {
    "cohort_retention": marts_sql.COHORT_RETENTION_SQL,
    "conversion_funnel": marts_sql.CONVERSION_FUNNEL_SQL,
    "rfm_segments": marts_sql.RFM_SEGMENTS_SQL,
    "abc_analysis": marts_sql.ABC_ANALYSIS_SQL,
    "sales_dynamics": marts_sql.SALES_DYNAMICS_SQL,
    "ltv_features": marts_sql.LTV_FEATURES_SQL,
}

MARKETING_MARTS_REFRESH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, (SELECT COUNT(*) FROM ({sql})) AS rows" for name, sql in _PUBLISHED.items()
)
