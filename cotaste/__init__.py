"""Item-based collaborative filtering on Spark: from ratings to co-occurrence, scores and recommendations."""

from cotaste.operators.scoring import LEGACY_BOUNDS, IdBounds
from cotaste.plans.file_jobs import JobOptions
from cotaste.plans.recommender import Recommender
from cotaste.plans.staged_run import StagedRun
from cotaste.plans.stored_recommender import StoredRecommender

__all__ = [
    "LEGACY_BOUNDS",
    "IdBounds",
    "JobOptions",
    "Recommender",
    "StagedRun",
    "StoredRecommender",
]
