"""Factories for the writable resources that queries build from a read-only data folder."""

from starsift.enrichment.recorded import RecordedModel
from starsift.ingest.daily import Ingest
from starsift.operators.lineage import work_folder
from starsift.sources.landed import DataFolder
from starsift.sources.marker import RefreshMarker
from starsift.sources.store import ReviewStore


def create_working_store(data: DataFolder) -> ReviewStore:
    """Create a store initialized with the data folder's stored reviews."""
    return ReviewStore(
        data.spark, work_folder(data.spark, "store"), data.table("review_store")
    )


def create_working_marker(data: DataFolder) -> RefreshMarker:
    """Create a refresh marker initialized from the data folder's marker."""
    path = work_folder(data.spark, "marker")
    return RefreshMarker(data.spark, path, initial=data.table("refresh_marker"))


def load_recorded_model(data: DataFolder) -> RecordedModel:
    """Return a model that replays LLM responses from the data folder's call log."""
    return RecordedModel(data.table("model_calls"))


def create_working_ingest(data: DataFolder) -> Ingest:
    """Create an ingest job with a working store, a working marker and the recorded model."""
    return Ingest(
        create_working_store(data),
        create_working_marker(data),
        load_recorded_model(data),
    )
