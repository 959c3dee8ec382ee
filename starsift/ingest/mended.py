"""Reingestion of fetch files that were repaired after they, or their lines, were quarantined."""

from dataclasses import replace

from starsift.ingest.daily import Ingest
from starsift.ingest.sightings import first_sightings
from starsift.sources.fetch_files import FetchQuarantine


def reingest_quarantined_files(ingest: Ingest) -> None:
    """Reread quarantined files and append the reviews whose ids are missing from the store.

    A stream never rereads a file, and a batch ingest would scan the whole landing folder. Repaired
    entries leave the quarantine only after their reviews are stored, so an interruption loses none.
    """
    ingest = replace(ingest, marker=ingest.marker.forward_only())
    with FetchQuarantine(ingest.store.spark, ingest.store.path).reread() as records_df:
        ingest.by_id(records_df, first_sightings)
