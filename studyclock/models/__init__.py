"""Statistical models for risk prediction, forecasting, segmentation and root cause analysis."""

from studyclock.models.effects import site_reader_tat_effects
from studyclock.models.explain import explain_breach_change
from studyclock.models.forecast import forecast_site_volume
from studyclock.models.outcomes import status_outcome_odds
from studyclock.models.risk import (
    predict_qc_rejection,
    predict_tat_breach,
    predict_tat_minutes,
)
from studyclock.models.segments import site_segments

__all__ = [
    "explain_breach_change",
    "forecast_site_volume",
    "predict_qc_rejection",
    "predict_tat_breach",
    "predict_tat_minutes",
    "site_reader_tat_effects",
    "site_segments",
    "status_outcome_odds",
]
