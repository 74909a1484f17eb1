"""Feature engineering, classification and model evaluation jobs."""

from signalyard.plans.models.answers import answer_bleu, answer_overlap_scores
from signalyard.plans.models.features import (
    feature_engineering_job,
    part_price_volatility,
    price_history_profile,
)
from signalyard.plans.models.risk import (
    classifier_evaluation,
    forest_feature_importance,
    logistic_baseline,
    risk_model_ensemble,
)
from signalyard.plans.models.texts import language_detection, text_label_classifier

__all__ = [
    "answer_bleu",
    "answer_overlap_scores",
    "classifier_evaluation",
    "feature_engineering_job",
    "forest_feature_importance",
    "language_detection",
    "logistic_baseline",
    "part_price_volatility",
    "price_history_profile",
    "risk_model_ensemble",
    "text_label_classifier",
]
