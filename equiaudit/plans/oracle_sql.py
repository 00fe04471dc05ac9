"""DuckDB SQL stating what each query returns, over views named after the tables.

Only queries whose result SQL can state exactly have an entry; randomised
or learned results are checked by their laws instead.
"""

from __future__ import annotations

from equiaudit.plans import (
    census_sql, configs_sql, credit_sql, decisions_sql, preparation_sql, screenings_sql, streams_sql,
    uploads_sql,
)


def expected_sql() -> dict[str, str]:
    return {
        "config_audit_job": configs_sql.CONFIG_AUDIT,
        "decision_stream_dedup": streams_sql.DEDUPLICATED_LOG,
        "decision_stream_monitor": streams_sql.DAILY_DECLINES,
        "impute": preparation_sql.IMPUTED_SCREENINGS,
        "label_encode": preparation_sql.LABEL_ENCODED_SCREENINGS,
        "standardize": preparation_sql.STANDARDIZED_SCREENINGS,
        "encode_target": preparation_sql.ENCODED_SCORE_TEXT,
        "binarize_label": preparation_sql.BINARIZED_SCREENINGS,
        "feature_maps": preparation_sql.CREDIT_FEATURE_MAPS,
        "profile_table": preparation_sql.CENSUS_PROFILE,
        "preprocess": preparation_sql.PREPROCESSED_SCREENINGS,
        "guess_target": preparation_sql.TARGET_GUESSES,
        "analyze_upload_job": preparation_sql.ANALYZED_UPLOADS,
        "detect_task": preparation_sql.CREDIT_TASK_DETECTION,
        "prepare_income": census_sql.PREPARED_INCOME,
        "outcome_rates": census_sql.INCOME_RATES_BY_RACE,
        "statistical_parity": census_sql.INCOME_PARITY_BY_RACE,
        "disparate_impact": census_sql.INCOME_IMPACT_BY_RACE,
        "mutual_information": census_sql.INCOME_MUTUAL_INFORMATION,
        "ifs_score": census_sql.INCOME_IFS,
        "ifs_breakdown": census_sql.INCOME_IFS_BREAKDOWN,
        "impact_vs_best": census_sql.INCOME_IMPACT_VS_BEST,
        "group_counts": census_sql.INCOME_GROUP_COUNTS_BY_RACE,
        "filter_min_group": census_sql.INCOME_ROWS_IN_LARGE_GROUPS,
        "reweigh": census_sql.INCOME_REWEIGHING,
        "intersect_groups": census_sql.CENSUS_GROUP_LABELS,
        "representation_shift": census_sql.WAVE_REPRESENTATION_SHIFT,
        "outcome_rate_shift": census_sql.WAVE_OUTCOME_RATE_SHIFT,
        "fairness_profile": census_sql.WAVE_FAIRNESS_PROFILE,
        "wave_drift_job": census_sql.WAVE_METRIC_DRIFT,
        "decision_outcomes": decisions_sql.AUDITED_DECISIONS,
        "decision_model_audit": decisions_sql.MODEL_GROUP_AUDIT,
        "group_performance": decisions_sql.GROUP_PERFORMANCE_M03,
        "demographic_parity": decisions_sql.DEMOGRAPHIC_PARITY_BY_MODEL,
        "equal_opportunity": decisions_sql.EQUAL_OPPORTUNITY_BY_MODEL,
        "classification_metrics": decisions_sql.CLASSIFICATION_METRICS_BY_MODEL,
        "regression_metrics": decisions_sql.SCORE_REGRESSION_METRICS,
        "model_audit": decisions_sql.MODEL_AUDIT_WITH_FLOOR,
        "model_ifs": decisions_sql.MODEL_PREDICTION_IFS,
        "model_frontier": decisions_sql.MODEL_FAIRNESS_FRONTIER,
        "monthly_parity_trend": decisions_sql.MONTHLY_PARITY,
        "pareto_frontier": decisions_sql.MONTH_MODEL_FRONTIER,
        "branch_disparity": decisions_sql.BRANCH_SEX_DISPARITY,
        "champion_challenger_report": decisions_sql.CHAMPION_CHALLENGER,
        "report_summary": decisions_sql.MITIGATION_REPORT_SUMMARY,
        "report_subgroups": decisions_sql.MITIGATION_REPORT_SUBGROUPS,
        "report_verdict": decisions_sql.MITIGATION_REPORT_VERDICT,
        "threshold_sweep": decisions_sql.THRESHOLD_PAIR_SWEEP,
    }
