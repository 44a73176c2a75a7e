"""Build cohorts and labelled training sets from longitudinal patient records with Spark."""

from prodrome.errors import InputError
from prodrome.spec import FIBROSIS_STUDY, Disease, StudySpec

__all__ = ["FIBROSIS_STUDY", "Disease", "InputError", "StudySpec"]
