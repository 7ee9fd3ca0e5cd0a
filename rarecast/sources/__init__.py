"""Reading inputs and writing outputs: tables, CSV files, stages and saved models."""

from rarecast.sources.appends import read_appended
from rarecast.sources.outputs import read_published
from rarecast.sources.upserts import read_upserted

__all__ = ["read_appended", "read_published", "read_upserted"]
