"""Clean, profile and model patient cohorts with a rare binary outcome, on Spark."""

from rarecast.session import build_session
from rarecast.settings import DEFAULTS, Settings

__all__ = ["DEFAULTS", "Settings", "build_session"]
