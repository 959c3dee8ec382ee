"""Translation and topic classification of complaints using a caller-supplied language model."""
